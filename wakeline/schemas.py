"""Column names, types and value lists shared across the library."""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that a delivered file uses for "missing"; compared exactly,
# case-sensitively, after no trimming.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "None", "nan", "null", "n/a", "#N/A", "<NA>", "NaN", "-nan"]

RAW_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("MMSI", T.LongType()),
        T.StructField("BaseDateTime", T.StringType()),
        T.StructField("LAT", T.DoubleType()),
        T.StructField("LON", T.DoubleType()),
        T.StructField("SOG", T.DoubleType()),
        T.StructField("COG", T.DoubleType()),
        T.StructField("Heading", T.DoubleType()),
        T.StructField("VesselName", T.StringType()),
        T.StructField("IMO", T.StringType()),
        T.StructField("CallSign", T.StringType()),
        T.StructField("VesselType", T.DoubleType()),
        T.StructField("Status", T.DoubleType()),
        T.StructField("Length", T.DoubleType()),
        T.StructField("Width", T.DoubleType()),
        T.StructField("Draft", T.DoubleType()),
        T.StructField("Cargo", T.DoubleType()),
        T.StructField("TransceiverClass", T.StringType()),
    ]
)
#: The raw table; a file's name is text even if it looks like a number.
RAW_TABLE_SCHEMA = T.StructType(
    RAW_REPORT_SCHEMA.fields + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)
REPORT_COLUMNS = [f.name for f in RAW_REPORT_SCHEMA.fields]
TEXT_COLUMNS = [f.name for f in RAW_REPORT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
DOUBLE_COLUMNS = [f.name for f in RAW_REPORT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

CLEANED_COLUMNS = [
    "mmsi", "base_datetime", "lat", "lon", "sog", "cog", "heading", "vessel_name", "call_sign",
    "imo", "vessel_type", "status", "length", "width", "draft", "cargo", "transceiver_class",
    "flag_reason", "duplicate_count", "location_point", "processed_at",
]

TRACK_COLUMNS = [
    "mmsi", "vessel_name", "imo", "vessel_type", "position_timestamp", "lat", "lon",
    "location_point", "position_sequence", "sog", "cog", "heading", "prev_position_timestamp",
    "hours_since_prev_position", "distance_km_from_prev", "calculated_speed_knots",
    "course_change_degrees", "speed_difference_knots", "cumulative_distance_km",
    "total_positions_in_track", "avg_speed_last_5_positions", "track_continuity",
    "movement_classification", "position_quality_score", "running_track_quality_score",
    "has_potential_anomaly", "track_processed_at", "dbt_run_timestamp",
]

ANOMALY_COLUMNS = ["mmsi", "position_timestamp", "anomaly_type", "details", "created_at"]

# Anomaly rule names.
HIGH_SPEED = "high_speed"
COG_JUMP = "cog_jump"
DUPLICATE_MMSI_TIMESTAMP = "duplicate_mmsi_timestamp"
ANOMALY_TYPES = [HIGH_SPEED, COG_JUMP, DUPLICATE_MMSI_TIMESTAMP]

# Data-quality flags, in the order they are joined into flag_reason.
FLAG_LABELS = ["zero_position", "missing_non_critical", "exact_duplicate", "same_time_diff_position"]

# Track label sets.
CONTINUITY_LABELS = [
    "first_position", "data_gap", "high_frequency", "normal_frequency", "low_frequency",
    "daily_report", "large_gap",
]
MOVEMENT_LABELS = [
    "initial", "stationary_or_gap", "anchored", "slow_movement", "normal_transit",
    "fast_transit", "high_speed", "anomalous_speed",
]

# Valid MMSI range (nine digits), inclusive.
MMSI_MIN = 100000000
MMSI_MAX = 999999999
