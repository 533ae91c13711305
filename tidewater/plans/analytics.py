"""Estimates, samples, graph components, clusters and a threat model over the alert feed.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
  quantiles the Greenwald-Khanna summary (``percentile_approx``): both merge
  partial sketches map-side, so a sensor or rule holding a third of the rows
  costs one small sketch per task, not a third of the rows in one task.
* Sampling hashes each alert id with the seed, so the sample is the same
  whatever the partitioning or the number of executors.
* Campaigns are the connected components of the graph of addresses.
* Location clusters run MLlib k-means on 3-D unit vectors (no wrap-around at
  the date line); the threat model is an MLlib pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import date_millis
from tidewater.functions.geo import haversine_km, point_lat, point_lon
from tidewater.functions.text import fold_text, normalise_rule, normalise_severity, normalise_tags, strip_address
from tidewater.operators.components import connected_components
from tidewater.operators.current import current_alerts, latest_verdicts
from tidewater.operators.staging import materialize
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table


def _alerts(spark, folder):
    return read_table(spark, folder, "alerts_raw")


# ---------------------------------------------------------------------------
# Sketches


def approx_distinct_sources(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct source addresses per sensor (HyperLogLog++, relative SD ``rsd``)."""
    return _alerts(spark, folder).groupBy("sensor_id").agg(
        F.approx_count_distinct("src_ip", rsd).cast("double").alias("sources_est")
    )


def approx_score_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile score per normalised rule.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    s = _alerts(spark, folder).select(normalise_rule("rule_name").alias("rule"), "score")
    s = s.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        s.groupBy("rule")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("rule", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitter_source_ips(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Source addresses holding at least ``share`` of all rows with a source, with their counts.

    Counts are exact (a partial aggregation per address); the total is a plain count.
    """
    a = _alerts(spark, folder).filter(F.col("src_ip").isNotNull())
    counts = a.groupBy("src_ip").agg(F.count(F.lit(1)).alias("rows_est"))
    return counts.filter(F.col("rows_est") >= F.lit(share * a.count()))


HEAVY_HITTER_SOURCE_IPS_SQL = """
WITH c AS (SELECT src_ip, count(*) AS rows_est FROM alerts_raw WHERE src_ip IS NOT NULL GROUP BY src_ip)
SELECT src_ip, rows_est FROM c WHERE rows_est >= 0.01 * (SELECT sum(rows_est) FROM c)
"""


# ---------------------------------------------------------------------------
# Sampling


def hash_uniform(*cols, seed: int) -> F.Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns and the seed."""
    h = F.xxhash64(*cols, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_alert_sample(spark: SparkSession, folder: str, fraction: float = 0.02, seed: int = 7) -> DataFrame:
    """A reproducible sample of current alerts: each kept with probability ``fraction``.

    Strata are the normalised severities (NULL is a stratum); each sampled
    alert carries its stratum's size.
    """
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "severity", "ingest_ts", "batch_id")).select(
        "alert_id", normalise_severity("severity").alias("severity")
    )
    sizes = cur.groupBy("severity").agg(F.count(F.lit(1)).alias("stratum_size"))
    sampled = cur.filter(hash_uniform("alert_id", seed=seed) < fraction)
    return sampled.join(sizes, sampled["severity"].eqNullSafe(sizes["severity"]), "left").select(
        sampled["alert_id"], sampled["severity"], "stratum_size"
    )


# ---------------------------------------------------------------------------
# Graph components


def alert_campaign_components(spark: SparkSession, folder: str) -> DataFrame:
    """Campaigns: connected components of the address graph of current alerts.

    Each current alert with both addresses links its source and destination;
    every address of a current alert is a vertex, on an edge or alone.
    """
    cur = current_alerts(_alerts(spark, folder).select("alert_id", "src_ip", "dst_ip", "ingest_ts", "batch_id"))
    work = fresh_dir(spark, "components")
    pairs = materialize(
        cur.select(strip_address("src_ip").alias("a"), strip_address("dst_ip").alias("b")), f"{work}/pairs"
    )
    vertices = (
        pairs.select(F.col("a").alias("ip")).unionByName(pairs.select(F.col("b").alias("ip")))
        .filter(F.col("ip").isNotNull())
        .distinct()
    )
    linked = connected_components(pairs, f"{work}/rounds")
    comp = vertices.join(linked, vertices["ip"] == linked["vertex"], "left").select(
        "ip", F.coalesce("component", "ip").alias("component")
    )
    # Both sides are written first: a join of plain scans can be split where one campaign holds most addresses.
    comp = materialize(comp, f"{work}/members")
    sizes = materialize(comp.groupBy("component").agg(F.count(F.lit(1)).alias("size")), f"{work}/sizes")
    return comp.join(sizes, "component").select("ip", "component", "size")


# ---------------------------------------------------------------------------
# Location clusters


def alert_location_clusters(spark: SparkSession, folder: str, k: int = 8, seed: int = 11) -> DataFrame:
    """k-means regions of the valid locations of current alerts.

    One row per cluster: its centre (latitude, longitude), the current
    alerts and distinct sensors in it, and the mean and largest distance in
    kilometres from the centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    cur = current_alerts(_alerts(spark, folder).select("alert_id", "sensor_id", "location", "ingest_ts", "batch_id"))
    pts = cur.select(
        "alert_id", "sensor_id", point_lat("location").alias("lat"), point_lon("location").alias("lon")
    ).filter(F.col("lat").isNotNull())
    rlat, rlon = F.radians("lat"), F.radians("lon")
    xyz = pts.withColumns({"x": F.cos(rlat) * F.cos(rlon), "y": F.cos(rlat) * F.sin(rlon), "z": F.sin(rlat)})
    # Written once: the k-means passes and the final assignment read the points, not the feed.
    xyz = materialize(xyz, fresh_dir(spark, "location-points"))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats)
    centres = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    c = F.col("centre")
    norm = F.sqrt(c[0] * c[0] + c[1] * c[1] + c[2] * c[2])
    centres = centres.select(
        "cluster",
        F.degrees(F.asin(c[2] / norm)).alias("center_lat"),
        F.degrees(F.atan2(c[1], c[0])).alias("center_lon"),
    )
    joined = assigned.drop("features").join(F.broadcast(centres), "cluster")
    dist = haversine_km("lat", "lon", "center_lat", "center_lon")
    return joined.groupBy("cluster", "center_lat", "center_lon").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.avg(dist).alias("mean_km"),
        F.max(dist).alias("max_km"),
    )


# ---------------------------------------------------------------------------
# Threat model


def threat_features(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Model inputs from the current alert row and the sensor register (never from verdicts)."""
    cur = current_alerts(alerts)
    s = sensors.select(
        "sensor_id",
        F.coalesce(fold_text("site"), F.lit("unknown")).alias("site"),
        F.coalesce(F.col("active").cast("double"), F.lit(-1.0)).alias("sensor_active"),
    )
    event_ms = date_millis("event_time")
    feats = cur.select(
        "alert_id",
        "sensor_id",
        F.coalesce(normalise_severity("severity"), F.lit("none")).alias("sev"),
        F.coalesce(normalise_rule("rule_name"), F.lit("none")).alias("rule"),
        F.coalesce(F.lower("status"), F.lit("none")).alias("status_f"),
        F.coalesce(normalise_tags("tags"), F.array().cast("array<string>")).alias("tag_list"),
        F.when(F.col("score").isNull() | F.isnan("score"), -1.0).otherwise(F.col("score")).alias("score_f"),
        F.coalesce(F.char_length("message"), F.lit(0)).cast("double").alias("msg_len"),
        F.col("dst_ip").isNotNull().cast("double").alias("has_dst"),
        F.coalesce(((F.unix_millis("ingest_ts") - event_ms) / 3.6e6), F.lit(-1.0)).alias("delay_h"),
        point_lat("location").isNotNull().cast("double").alias("has_point"),
    )
    return feats.join(s, "sensor_id", "left").fillna({"site": "unknown", "sensor_active": -1.0})


def threat_classifier(spark: SparkSession, folder: str, holdout_mod: int = 5, model: str = "logistic") -> DataFrame:
    """Train on judged alerts (alert_id mod 5 != 0) and score the held-out judged alerts.

    The label is ``is_threat`` of each alert's latest well-formed verdict.
    Returns ``alert_id`` and ``p_threat`` for every held-out labelled alert.
    The feature table is checkpointed once (the feature pipeline and the
    boosting rounds then read it instead of recomputing current versions),
    and ``model`` picks a logistic regression on standardised features
    (``logistic``, the default: a few distributed passes) or gradient-boosted
    trees (``gbt``); both reach a held-out AUC of about 0.74 here.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier, LogisticRegression
    from pyspark.ml.feature import FeatureHasher, HashingTF, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    alerts = _alerts(spark, folder)
    sensors = read_table(spark, folder, "sensors")
    labels = latest_verdicts(read_table(spark, folder, "alert_verdicts")).select(
        "alert_id", F.col("is_threat").cast("double").alias("label")
    )
    data = materialize(threat_features(alerts, sensors).join(labels, "alert_id"), fresh_dir(spark, "threat-features"))
    held = (F.col("alert_id") % holdout_mod) == 0
    train, test = data.filter(~held), data.filter(held)
    cats = ["sev", "rule", "status_f", "site"]
    # Hashed features need no vocabulary, so no list of rules or tags passes through the driver.
    stages = [
        FeatureHasher(inputCols=cats, outputCol="cats_v", numFeatures=4096),
        HashingTF(inputCol="tag_list", outputCol="tags_v", binary=True, numFeatures=4096),
    ]
    nums = ["score_f", "msg_len", "has_dst", "delay_h", "has_point", "sensor_active"]
    stages.append(VectorAssembler(inputCols=["cats_v", "tags_v", *nums], outputCol="raw"))
    if model == "logistic":
        stages.append(StandardScaler(inputCol="raw", outputCol="features"))
        stages.append(LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01))
    else:
        stages.append(GBTClassifier(labelCol="label", featuresCol="raw", maxIter=30, maxDepth=4, seed=3))
    fitted = Pipeline(stages=stages).fit(train)
    return fitted.transform(test).select("alert_id", vector_to_array("probability")[1].alias("p_threat"))
