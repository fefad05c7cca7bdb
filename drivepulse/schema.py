"""Fixed schemas of the telemetry tables and messages.

Readings are never typed by inference: SMART raw values exceed 2**31 - 1,
so all 34 of them are 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 SMART attributes, in the order of the reading columns, of the
# positional ``readings`` list in batch envelopes and of centroid vectors.
FEATURES: list[str] = [
    "s1_read_error_rate", "s2_throughput_performance", "s3_spin_up_time",
    "s4_start_stop_count", "s5_reallocated_sector_count", "s7_seek_error_rate",
    "s8_seek_time_performance", "s9_power_on_hours", "s10_spin_retry_count",
    "s12_power_cycle_count", "s173_wear_leveling_count",
    "s174_unexpected_power_loss_count", "s183_sata_downshift_count",
    "s187_reported_uncorrectable_errors", "s188_command_timeout",
    "s189_high_fly_writes", "s190_airflow_temperature_cel",
    "s191_g_sense_error_rate", "s192_power_off_retract_count",
    "s193_load_unload_cycle_count", "s194_temperature_celsius",
    "s195_hardware_ecc_recovered", "s196_reallocated_event_count",
    "s197_current_pending_sector", "s198_offline_uncorrectable",
    "s199_udma_crc_error_count", "s200_multi_zone_error_rate", "s220_disk_shift",
    "s222_loaded_hours", "s223_load_retry_count", "s226_load_in_time",
    "s240_head_flying_hours", "s241_total_lbas_written", "s242_total_lbas_read",
]

N_FEATURES = len(FEATURES)

KEY_COLUMNS = ["date", "serial_number", "model", "failure", "vault_id"]

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("serial_number", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("failure", T.IntegerType()),
        T.StructField("vault_id", T.IntegerType()),
    ]
    + [T.StructField(f, T.LongType()) for f in FEATURES]
    + [T.StructField("ingest_batch", T.LongType())]
)

READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

STATE_TYPE = T.StructType(
    [
        T.StructField("date", T.StructType([T.StructField("seconds", T.LongType())])),
        T.StructField("serial_number", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("failure", T.BooleanType()),
        T.StructField("vault_id", T.IntegerType()),
        T.StructField("readings", T.ArrayType(T.LongType())),
    ]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("last", T.BooleanType()),
        T.StructField("day_end", T.BooleanType()),
        T.StructField("vault_ids", T.ArrayType(T.IntegerType())),
        T.StructField("cluster_ids", T.ArrayType(T.IntegerType())),
        T.StructField("states", T.ArrayType(STATE_TYPE)),
    ]
)

CENTROIDS_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    + [T.StructField("_c35", T.StringType())]
)

RANGES_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("min", T.DoubleType()),
        T.StructField("max", T.DoubleType()),
    ]
)

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

CREDITS_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("credits", T.IntegerType())]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("serial_number", T.StringType()),
        T.StructField("since", T.TimestampType()),
        T.StructField("capacity_bytes", T.LongType()),
        T.StructField("firmware", T.StringType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("weight", T.DoubleType()),
    ]
)

Q1_ENTRY = T.StructType(
    [T.StructField("vault_id", T.IntegerType()), T.StructField("failures", T.IntegerType())]
)
Q2_ENTRY = T.StructType(
    [T.StructField("cluster_id", T.IntegerType()), T.StructField("size", T.IntegerType())]
)
