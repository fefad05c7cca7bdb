"""Deliveries that come in parts, late or twice give the same tables as one delivery."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivepulse import schema as S
from drivepulse.operators.readings import ingest, quarantine
from drivepulse.plans.readings import ingest_readings
from drivepulse.sources import files, tables
from drivepulse.streaming.closed_windows import report_closed_windows
from drivepulse.streaming.delivery_intake import take_in_deliveries
from drivepulse.streaming.drive_files import check_readings_stream, take_in_drive_files, take_in_readings
from drivepulse.streaming.vault_failures import run_vault_failure_stream
from tests.frames import data_dir, rows_of_spark


def reading(spark, rows):
    """Readings with the given (day of 2023, drive, failure, delivery); all values null."""
    start = datetime(2023, 1, 1, tzinfo=timezone.utc)
    full = [(start + timedelta(days=d), s, "m", f, 7, *[None] * len(S.FEATURES), b) for d, s, f, b in rows]
    return spark.createDataFrame(full, S.READINGS_SCHEMA)


@pytest.fixture(scope="module")
def envelopes(spark):
    return tables.drive_batches(spark, data_dir("odd")).orderBy("seq_id").limit(7).cache()


def land(frame, source, name):
    frame.coalesce(1).write.parquet(f"{source}/{name}")


def test_two_ingests_equal_one(spark, scratch):
    raw = tables.drive_readings(spark, data_dir("odd"))
    for part in ("ingest_batch % 3 <> 0", "ingest_batch % 3 = 0"):
        stored = ingest_readings(spark, raw.where(part), f"{scratch}/clean", f"{scratch}/bad")
    keys = ["serial_number", "date", "ingest_batch"]
    assert rows_of_spark(stored.select(keys)) == rows_of_spark(ingest(raw).select(keys))


def test_no_part_of_a_delivery_pushes_bad_rows_out(spark, scratch):
    raw = tables.drive_readings(spark, data_dir("odd"))
    bad = quarantine(raw)
    parts = F.pmod(F.xxhash64(*raw.columns), F.lit(2))
    for part in (0, 1, 1, 0):
        ingest_readings(spark, raw.where(parts == part), f"{scratch}/clean", f"{scratch}/bad")
    assert bad.count() > 100
    assert rows_of_spark(spark.read.parquet(f"{scratch}/bad").select(bad.columns).distinct()) == rows_of_spark(bad.distinct())


def test_drive_files_are_taken_in_once(spark, scratch):
    raw = tables.drive_readings(spark, data_dir("odd")).limit(400).cache()
    odd_texts = spark.createDataFrame(
        [(None, text, text, 0, None, *[2**53 + 1] * len(S.FEATURES), 3) for text in ("", " a, \"b\"\n\u00e9 ", None)], S.READINGS_SCHEMA)
    whole = raw.union(odd_texts)
    parts = F.pmod(F.xxhash64("serial_number", "date"), F.lit(2))

    def take_in():
        return take_in_drive_files(spark, f"{scratch}/in/*", f"{scratch}/table", f"{scratch}/checkpoint", files_at_once=1)

    for part in (0, 1):
        files.write_readings_csv(whole.where(parts == part), f"{scratch}/in/{part}")
        got = take_in()
        assert got.count() == whole.where(parts <= part).count()
    assert rows_of_spark(take_in()) == rows_of_spark(whole)


def test_other_streams_are_refused_before_the_start(spark, scratch):
    readings = tables.drive_readings(spark, data_dir("odd"))
    with pytest.raises(ValueError, match="not a stream"):
        check_readings_stream(readings)
    land(readings.limit(1), f"{scratch}/in", "a")
    stream = spark.readStream.schema(S.READINGS_SCHEMA).parquet(f"{scratch}/in/*")
    assert check_readings_stream(stream) is stream
    with pytest.raises(ValueError, match="vault_id"):
        take_in_readings(stream.withColumn("vault_id", F.col("vault_id").cast("string")), f"{scratch}/table", f"{scratch}/checkpoint")
    with pytest.raises(ValueError, match="order"):
        check_readings_stream(stream.select(*reversed(stream.columns)))


def test_each_window_is_reported_once_when_it_closes(spark, scratch):
    def run(name, rows):
        land(reading(spark, rows), f"{scratch}/in", name)
        return report_closed_windows(spark, f"{scratch}/in/*", f"{scratch}/table", f"{scratch}/checkpoint").collect()

    assert run("a", [(1, "x", 1, 1), (5, "y", 1, 1), (20, "healthy", 0, 1)]) == []
    # Day 40 - 31 = 9: the windows from day -28 to -21 end by then.
    early = run("b", [(5, "y", 1, 2), (10, "z", 1, 2), (40, "healthy", 0, 2)])
    assert [r["total_failures"] for r in sorted(early, key=lambda r: r["window_start"])] == [1, 1, 1, 1, 2, 2, 2, 2]
    # Day 80 - 31 = 49 closes all others.
    late = run("c", [(12, "x2", 1, 3), (80, "healthy", 0, 3)])
    assert set(early) < set(late)
    assert len({(r["vault_id"], r["window_start"]) for r in late}) == len(late)
    assert sum(r["total_failures"] for r in late) == 30 * 4


def test_healthy_readings_close_windows_for_late_failures(spark, scratch):
    def run(name, rows):
        land(reading(spark, rows), f"{scratch}/in", name)
        return run_vault_failure_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/checkpoint")

    run("a", [(1, "healthy", 0, 1), (100, "healthy", 0, 1)])
    counter = run("b", [(50, "late", 1, 2), (2, "far too late", 1, 2)])
    assert counter.current().count() == 11
    assert [r["rows_dropped"] for r in counter.late.read().orderBy("epoch").collect()] == [0, 1]
    counter = run("c", [(50, "late", 1, 3), (101, "now", 1, 3)])
    assert counter.current().count() == 11 + 30
    assert {r["total_failures"] for r in counter.current().collect()} == {1}


def test_intake_goes_on_after_a_stop(spark, scratch):
    folder = data_dir("odd")
    readings = tables.drive_readings(spark, folder).where("ingest_batch % 9 = 0")
    land(readings, f"{scratch}/whole", "all")
    whole = take_in_deliveries(spark, folder, f"{scratch}/whole/*", f"{scratch}/unbroken")
    middle = readings.agg(F.percentile_approx("ingest_batch", 0.5)).first()[0]
    land(readings.where(F.col("ingest_batch") <= middle), f"{scratch}/in", "a")
    take_in_deliveries(spark, folder, f"{scratch}/in/*", f"{scratch}/stopped")
    land(readings.where(F.col("ingest_batch") > middle), f"{scratch}/in", "b")
    parts = take_in_deliveries(spark, folder, f"{scratch}/in/*", f"{scratch}/stopped")
    for table in ("deliveries", "drives", "recent_failures"):
        assert rows_of_spark(getattr(parts, table)()) == rows_of_spark(getattr(whole, table)())
    bad, clean = parts.bad.read().count(), parts.readings.read().count()
    log = parts.deliveries().agg(F.sum("rows"), F.sum("bad"), F.sum("added")).first()
    assert tuple(log) == (readings.count(), bad, clean)
    # The same rows delivered once more bring nothing new.
    again = readings.where(F.col("ingest_batch") == middle).withColumn("ingest_batch", F.lit(10**9))
    land(again, f"{scratch}/in", "c")
    last = take_in_deliveries(spark, folder, f"{scratch}/in/*", f"{scratch}/stopped").deliveries().where("ingest_batch = 1000000000").first()
    assert last["rows"] == last["bad"] + last["repeats"] and last["added"] == last["new_drives"] == last["moved_drives"] == 0
