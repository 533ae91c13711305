"""Property tests: staging keeps rows, rendering then parsing returns the value."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.functions.dates import date_millis, millis_to_text
from tidewater.functions.geo import point_lat, point_lon, render_point
from tidewater.operators.staging import stage

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-(2**40), 2**40), st.one_of(st.none(), st.text(max_size=20))), max_size=40
    ),
    st.integers(0, 5),
    st.integers(0, 7),
)
def test_stage_preserves_rows(spark, scratch, rows, partitions, cap):
    df = spark.createDataFrame(rows, "k bigint, s string")
    out = stage(df, os.path.join(scratch, f"prop-{uuid.uuid4().hex[:8]}"), partitions or None, cap or None)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, rows), key=repr)


# The text form has four-digit years, so the round trip holds for years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


@SETTINGS
@given(st.lists(st.integers(FIRST_MS, LAST_MS), min_size=1, max_size=30))
def test_date_text_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms bigint")
    for r in df.select("ms", date_millis(millis_to_text("ms")).alias("back")).collect():
        assert r.back == r.ms - (r.ms % 1000)


@SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-90_000_000, 90_000_000), st.integers(-180_000_000, 180_000_000)), min_size=1, max_size=30
    )
)
def test_point_render_round_trip(spark, pairs):
    df = spark.createDataFrame([(a / 1e6, b / 1e6) for a, b in pairs], "lat double, lon double")
    rendered = df.select("lat", "lon", render_point("lat", "lon").alias("p"))
    for r in rendered.select("lat", "lon", point_lat("p").alias("la"), point_lon("p").alias("lo")).collect():
        assert abs(r.la - r.lat) < 5e-7 and abs(r.lo - r.lon) < 5e-7
