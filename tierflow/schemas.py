"""Column layouts of the landing, bronze, silver, change-feed, fact, dimension and
quarantine tables.

Every column is nullable. Column order matters: CSV files bind columns by
position, and tables are compared column by column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 landing columns, in file order.
LANDING_FIELDS = [
    ("post_id", T.StringType()),
    ("title", T.StringType()),
    ("author", T.StringType()),
    ("score", T.IntegerType()),
    ("upvote_ratio", T.DoubleType()),
    ("comments", T.IntegerType()),
    ("flair", T.StringType()),
    ("is_video", T.StringType()),
    ("is_self", T.StringType()),
    ("domain", T.StringType()),
    ("url", T.StringType()),
    ("created_utc", T.StringType()),
    ("selftext", T.StringType()),
    ("extracted_time", T.TimestampType()),
]

LANDING_COLUMNS = [name for name, _ in LANDING_FIELDS]
LANDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LANDING_FIELDS])

# Bronze keeps every landing column as landed and adds the load stamp.
BRONZE_COLUMNS = LANDING_COLUMNS + ["load_time"]
BRONZE_SCHEMA = T.StructType(LANDING_SCHEMA.fields + [T.StructField("load_time", T.TimestampType(), True)])

# Silver: flags become booleans, created_utc a timestamp, plus the merge stamp.
SILVER_FIELDS = [
    ("post_id", T.StringType()),
    ("title", T.StringType()),
    ("author", T.StringType()),
    ("score", T.IntegerType()),
    ("upvote_ratio", T.DoubleType()),
    ("comments", T.IntegerType()),
    ("flair", T.StringType()),
    ("is_video", T.BooleanType()),
    ("is_self", T.BooleanType()),
    ("domain", T.StringType()),
    ("url", T.StringType()),
    ("created_utc", T.TimestampType()),
    ("selftext", T.StringType()),
    ("extracted_time", T.TimestampType()),
    ("load_time", T.TimestampType()),
    ("update_time", T.TimestampType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SILVER_FIELDS])

# Change feed: the row image, then what happened, in which commit, and when.
CHANGE_META_FIELDS = [
    ("_change_type", T.StringType()),
    ("_commit_version", T.LongType()),
    ("_commit_timestamp", T.TimestampType()),
]
CHANGE_COLUMNS = SILVER_COLUMNS + [name for name, _ in CHANGE_META_FIELDS]
CHANGE_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField(n, t, True) for n, t in CHANGE_META_FIELDS]
)

INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"

# Fact table of the star schema.
FACT_COLUMNS = [
    "post_id", "title", "author", "score", "upvote_ratio", "comments", "flair", "domain",
    "format", "url", "created_utc", "selftext", "extracted_time", "update_time",
]

# Dimensions keyed by their natural value.
DIMENSIONS = ("author", "flair", "domain")

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("gx_batch_id", T.StringType(), True),
    T.StructField("violated_rules", T.StringType(), True),
    T.StructField("raw_data", T.StringType(), True),
    T.StructField("ingestion_time", T.TimestampType(), True),
])
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE_SCHEMA.fields]

# The metrics whose change makes the silver merge replace a row.
METRIC_COLUMNS = ("score", "comments", "upvote_ratio")

KEY = "post_id"
ORDER_COLUMN = "extracted_time"
