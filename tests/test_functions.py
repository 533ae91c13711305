"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.dates import date_is_bad, date_millis, millis_to_date, millis_to_text
from tidewater.functions.geo import haversine_km, normalise_point, point_is_bad, point_lat, point_lon
from tidewater.functions.text import normalise_rule, normalise_severity, normalise_tags, clean_message
from tidewater.operators.files import glob_to_regex


DATES = [
    ("2024-01-01 00:00:07", 1704067207000),
    ("1704067207179", 1704067207179),
    ("2024", 2024),
    ("-5", -5),
    ("1969-12-31 23:59:59", -1000),
    ("2024-01-01", None),
    ("2024-01-01T00:00:07", None),
    ("2024-01-01 00:00:07.179", None),
    ("2026-02-30 00:00:00", None),
    ("2026-13-01 00:00:00", None),
    ("2026-03-01 24:00:00", None),
    (" 2024-01-01 00:00:07", None),
    ("2024-01-01 00:00:07\n", None),
    ("12345678901234567890", None),
    ("1234567890123456", None),
    ("", None),
    ("N/A", None),
]


def test_date_millis(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES] + [(None,)], "t string")
    got = {r["t"]: (r["ms"], r["bad"]) for r in df.select("t", date_millis("t").alias("ms"), date_is_bad("t").alias("bad")).collect()}
    for text, ms in DATES:
        assert got[text] == (ms, ms is None), text
    assert got[None] == (None, False)


def test_dates_ignore_session_zone(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:07",), ("1704067207179",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(date_millis("t").alias("ms"), millis_to_text(date_millis("t")).alias("txt"), millis_to_date(date_millis("t")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["ms"] for r in rows] == [1704067207000, 1704067207179]
    assert [r["txt"] for r in rows] == ["2024-01-01 00:00:07", "2024-01-01 00:00:07"]
    assert [str(r["d"]) for r in rows] == ["2024-01-01", "2024-01-01"]


def test_render_then_parse_round_trip(spark):
    df = spark.range(-3, 3).select((F.col("id") * 86_399_999_937).alias("ms"))
    back = df.select("ms", date_millis(millis_to_text("ms")).alias("again")).collect()
    for r in back:
        assert r["again"] == r["ms"] - (r["ms"] % 1000)


POINTS = [
    ("1.3, 103.8", (1.3, 103.8), "1.300000,103.800000"),
    ("-90,180", (-90.0, 180.0), "-90.000000,180.000000"),
    ("0.0001,0", (0.0001, 0.0), "0.000100,0.000000"),
    ("53.809624 ,  -133.673439", (53.809624, -133.673439), "53.809624,-133.673439"),
    ("91,0", None, None),
    ("0,181", None, None),
    ("1", None, None),
    ("1,2,3", None, None),
    ("NaN,0", None, None),
    ("1d,2", None, None),
    ("1e2,3", None, None),
    ("n/a", None, None),
    ("", None, None),
    (" 1,2", None, None),
    ("+1,2", None, None),
]


def test_points(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in POINTS] + [(None,)], "t string")
    rows = df.select(
        "t", point_lat("t").alias("lat"), point_lon("t").alias("lon"), point_is_bad("t").alias("bad"), normalise_point("t").alias("p")
    ).collect()
    got = {r["t"]: r for r in rows}
    for text, latlon, rendered in POINTS:
        r = got[text]
        if latlon is None:
            assert (r["lat"], r["lon"], r["bad"], r["p"]) == (None, None, True, None), text
        else:
            assert (r["lat"], r["lon"], r["bad"], r["p"]) == (latlon[0], latlon[1], False, rendered), text
    assert got[None]["bad"] is False and got[None]["p"] is None


def test_haversine(spark):
    r = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert r["d"] == pytest.approx(111.195, abs=0.01)


def test_text_folding(spark):
    df = spark.createDataFrame(
        [
            ("  Ssh   Brute\tForce ", " High ", ["Network", " network", "", None, "DNS"], "  hello  "),
            ("", "unknown", [], "   "),
            (None, None, None, None),
            ("ÉCOLE", "CRITICAL", ["Ünï"], "x"),
        ],
        "rule string, sev string, tags array<string>, msg string",
    )
    rows = df.select(
        normalise_rule("rule").alias("r"), normalise_severity("sev").alias("s"), normalise_tags("tags").alias("t"), clean_message("msg").alias("m")
    ).collect()
    assert rows[0] == ("ssh brute force", "high", ["dns", "network"], "hello")
    assert rows[1] == (None, None, [], None)
    assert rows[2] == (None, None, None, None)
    assert rows[3] == ("école", "critical", ["ünï"], "x")


@pytest.mark.parametrize(
    "glob,yes,no",
    [
        ("part-0000[0-4]*", ["part-00003-x.parquet", "part-00000"], ["part-00005", "xpart-00001"]),
        ("dt=2026-03-1?", ["dt=2026-03-10", "dt=2026-03-19"], ["dt=2026-03-1", "dt=2026-03-100"]),
        ("{a,b}*.txt", ["a1.txt", "b.txt"], ["c.txt", "a.txtx"]),
        ("[^a]x", ["bx"], ["ax", "x"]),
        ("[!a]x", ["bx"], ["ax"]),
        ("a.b", ["a.b"], ["axb"]),
    ],
)
def test_glob_to_regex(spark, glob, yes, no):
    rx = "^" + glob_to_regex(glob) + "$"
    df = spark.createDataFrame([(n,) for n in yes + no], "n string")
    matched = {r["n"] for r in df.filter(F.col("n").rlike(rx)).collect()}
    assert matched == set(yes)
