"""Streaming jobs over a landing folder, with a stop, and a restart."""

import datetime as dt
import os
import tempfile

from conftest import rows_of

from turnstile.operators.stats import current_stats
from turnstile.sources.tables import read_versioned
from turnstile.streaming import feeds

T0 = dt.datetime(2024, 4, 1)
SCHEMA = ("team string, season string, player_id bigint, minutes bigint, points bigint, "
          "reported_at timestamp")


def _deliver(spark, rows, landing):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_stats_upsert_survives_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "ckpt"))
    first = [("A", "2020-21", 1, 100, 10, T0), ("A", "2020-21", 2, 50, 5, T0), ("A", "2020-21", None, 9, 9, T0)]
    late = [("A", "2020-21", 1, 120, 12, T0 + dt.timedelta(days=9)),       # a correction
            ("A", "2020-21", 2, 999, 99, T0 - dt.timedelta(days=1)),       # older than stored: no effect
            ("B", "2019-20", 3, 70, 7, T0)]
    _deliver(spark, first, landing)
    feeds.start_stats_upsert(spark, landing, table, ckpt).awaitTermination()
    _deliver(spark, late, landing)
    feeds.start_stats_upsert(spark, landing, table, ckpt).awaitTermination()
    # a replayed run with nothing new changes nothing
    feeds.start_stats_upsert(spark, landing, table, ckpt).awaitTermination()
    got = read_versioned(spark, table)
    want = current_stats(spark.createDataFrame(first + late, SCHEMA))
    assert rows_of(got) == rows_of(want)
    assert {(r.player_id, r.minutes) for r in got.collect()} == {(1, 120), (2, 50), (3, 70)}


CAPTURES = ("page_id bigint, team string, season string, attempt int, url string, fetched_at timestamp, "
            "html string")


def _page(names):
    rows = "".join(f"<tr><td>{n}</td><td>6-1</td></tr>" for n in names)
    return f"<table><tr><th>Name</th><th>Ht.</th></tr>{rows}</table>"


def test_capture_stream_prefers_the_lowest_usable_attempt(spark):
    from turnstile.plans.rosters import rosters_from_captures
    base = tempfile.mkdtemp(prefix="capstream-")
    landing, state, ckpt = (os.path.join(base, p) for p in ("landing", "state", "ckpt"))
    later = [(1, "A", "2020-21", 3, "u", T0, _page(["Third Try"])),
             (2, "B", "2020-21", 1, "u", T0, None)]
    earlier = [(3, "A", "2020-21", 2, "u", T0 + dt.timedelta(days=1), _page(["Second Try", "Other"])),
               (4, "A", "2020-21", 1, "u", T0 + dt.timedelta(days=2), "<p>no table</p>"),
               (5, "B", "2020-21", 2, "u", T0 + dt.timedelta(days=2), _page(["Bo"]))]
    spark.createDataFrame(later, CAPTURES).coalesce(1).write.mode("append").parquet(landing)
    feeds.start_capture_rosters(spark, landing, state, ckpt).awaitTermination()
    first = feeds.read_rosters(spark, state)
    assert [r.player_name for r in first.collect()] == ["Third Try"]
    spark.createDataFrame(earlier, CAPTURES).coalesce(1).write.mode("append").parquet(landing)
    feeds.start_capture_rosters(spark, landing, state, ckpt).awaitTermination()
    final = feeds.read_rosters(spark, state)
    batch = rosters_from_captures(spark.createDataFrame(later + earlier, CAPTURES))
    assert rows_of(final) == rows_of(batch)
    assert sorted(r.player_name for r in final.collect()) == ["Bo", "Other", "Second Try"]
