"""Take in deliveries of drive readings and keep the tables that depend on them up to date.

Deliveries are told by their ``ingest_batch`` number and arrive in its order,
each one whole within a trigger; a trigger may hold several.  The first good
row of a drive and day enters the clean readings, later ones are repeats.  Each
trigger adds its own rows to the tables below, under its own number.  A trigger
run again after a stop replaces just those rows, so nothing is lost or repeated.

* ``readings``: clean readings with their nearest centroid
* ``bad``: rows that cannot enter, each with a reason
* ``drives``: each drive's latest reading and number of readings
* ``failures``: failures by vault and day
* ``deliveries``: what each delivery changed
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivepulse.functions.scaling import collect_ranges
from drivepulse.functions.time import day_number
from drivepulse.operators import clustering as CL
from drivepulse.operators import readings as R
from drivepulse.schema import READINGS_COLUMNS, READINGS_SCHEMA
from drivepulse.session import new_work_dir
from drivepulse.sources import tables
from drivepulse.streaming.common import EpochLog, file_stream, run_until_caught_up, table_source

RECENT_DAYS = 30


class DeliveryIntake:
    """The step of one trigger, with its tables below ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, bounds: dict[str, tuple[float, float]], centers: CL.Centers):
        self.bounds, self.centers = bounds, centers
        placed = T.StructType([*READINGS_SCHEMA.fields, T.StructField("cluster", T.IntegerType())])
        self.readings = EpochLog(spark, f"{out_dir}/readings", placed)
        self.bad = EpochLog(
            spark, f"{out_dir}/bad", "serial_number string, date timestamp, vault_id int, ingest_batch bigint, reason string")
        self.drive_log = EpochLog(
            spark, f"{out_dir}/drives",
            "serial_number string, latest struct<date: timestamp, vault_id: int, cluster: int>, readings bigint")
        self.failures = EpochLog(spark, f"{out_dir}/failures", "ingest_batch bigint, vault_id int, day bigint, n bigint")
        self.delivery_log = EpochLog(
            spark, f"{out_dir}/deliveries",
            "ingest_batch bigint, rows bigint, bad bigint, added bigint, new_drives bigint, moved_drives bigint, latest_day bigint")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        known = self.readings.read(before=epoch).select("serial_number", "date")
        fresh = R.ingest(batch).join(known, ["serial_number", "date"], "left_anti")
        assigned = CL.assign(CL.with_scaled_values(fresh, self.bounds), self.centers)
        self.readings.write(assigned.select(*READINGS_COLUMNS, "cluster"), epoch)
        self.bad.write(R.quarantine(batch), epoch)

        added = self.readings.read(before=epoch + 1).where(F.col("epoch") == epoch)
        failed = added.where("failure = 1").groupBy("ingest_batch", "vault_id", day_number("date").alias("day"))
        self.failures.write(failed.agg(F.count("*").alias("n")), epoch)

        latest = F.max(F.struct("date", "vault_id", "cluster")).alias("latest")
        steps = added.groupBy("serial_number", "ingest_batch").agg(latest, F.count("*").alias("readings"))
        self.delivery_log.write(self._changes(batch, steps, self._drive_states(before=epoch)), epoch)
        self.drive_log.write(steps.groupBy("serial_number").agg(F.max("latest").alias("latest"), F.sum("readings").alias("readings")), epoch)

    def _drive_states(self, before: int | None = None) -> DataFrame:
        """A newer reading replaces the latest one; an older one only adds to the count."""
        log = self.drive_log.read(before)
        return log.groupBy("serial_number").agg(F.max("latest").alias("latest"), F.sum("readings").alias("readings"))

    def _changes(self, batch: DataFrame, steps: DataFrame, states: DataFrame) -> DataFrame:
        """One row for each delivery of a trigger.

        ``steps`` holds each drive's latest added reading by delivery; its state
        before the trigger goes in front of them.
        """
        path = steps.unionByName(states.withColumn("ingest_batch", F.lit(None).cast("bigint")))
        earlier = Window.partitionBy("serial_number").orderBy("ingest_batch").rowsBetween(Window.unboundedPreceding, -1)
        path = path.withColumn("before", F.max("latest").over(earlier)).where("ingest_batch is not null")
        moved = F.expr("latest.date > before.date and latest.cluster <> before.cluster")
        changed = path.groupBy("ingest_batch").agg(
            F.sum("readings").alias("added"), F.count_if(F.col("before").isNull()).alias("new_drives"),
            F.count_if(moved).alias("moved_drives"), F.max(day_number("latest.date")).alias("latest_day"))
        arrived = batch.groupBy("ingest_batch").agg(F.count("*").alias("rows"), F.count_if(R.bad_reason().isNotNull()).alias("bad"))
        return arrived.join(changed, "ingest_batch", "left").fillna(0, ["added", "new_drives", "moved_drives"])

    def drives(self) -> DataFrame:
        """Each drive's latest reading day, vault and cluster, and its number of readings."""
        return self._drive_states().select(
            "serial_number", F.col("latest.date").alias("last_date"), "latest.vault_id", "latest.cluster", "readings")

    def recent_failures(self) -> DataFrame:
        """Failures of each vault in the 30 days before the latest reading."""
        latest = self.delivery_log.read().agg(F.max("latest_day").alias("latest"))
        recent = F.col("day").between(F.col("latest") - RECENT_DAYS, F.col("latest") - 1)
        return self.failures.read().join(F.broadcast(latest), recent).groupBy("vault_id").agg(F.sum("n").alias("failures"))

    def deliveries(self) -> DataFrame:
        """What each delivery brought and changed, with the failures of the 30 days before the latest reading so far."""
        # One row for each delivery: a small table, scanned in order.
        so_far = Window.orderBy("ingest_batch").rowsBetween(Window.unboundedPreceding, 0)
        log = self.delivery_log.read().withColumn("latest_day", F.max("latest_day").over(so_far))
        days = self.failures.read().groupBy(F.col("ingest_batch").alias("since"), "day").agg(F.sum("n").alias("n"))
        counted = days.select("since", "n", F.explode(F.sequence(F.col("day") + 1, F.col("day") + RECENT_DAYS)).alias("latest_day"))
        failures = log.join(counted, "latest_day").where("since <= ingest_batch").groupBy("ingest_batch").agg(F.sum("n").alias("failures"))
        return log.join(failures, "ingest_batch", "left").select(
            "ingest_batch", "rows", "bad", (F.col("rows") - F.col("bad") - F.col("added")).alias("repeats"), "added",
            "new_drives", "moved_drives", F.coalesce("failures", F.lit(0)).alias("failures"))


def take_in_deliveries(spark: SparkSession, tables_dir: str, source: str, work: str, name_glob: str | None = None) -> DeliveryIntake:
    """Take in what arrived in ``source`` since the last call with the same ``work`` folder.

    ``tables_dir`` holds the feature ranges and the centroids.
    """
    bounds = collect_ranges(tables.feature_ranges(spark, tables_dir))
    centers = CL.collect_centers(CL.centroid_table(tables.initial_centroids(spark, tables_dir)))
    intake = DeliveryIntake(spark, f"{work}/tables", bounds, centers)
    readings = file_stream(spark, source, READINGS_SCHEMA, name_glob)
    run_until_caught_up(readings.writeStream.foreachBatch(intake), f"{work}/checkpoint")
    return intake


def drive_current_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drive: latest reading day, its vault and nearest centroid, number of readings."""
    folder, name = table_source(spark, tables_dir, "drive_readings")
    return take_in_deliveries(spark, tables_dir, folder, new_work_dir(spark, "drive-states"), name).drives()
