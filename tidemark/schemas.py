"""Column layouts of the tables the pipeline reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.sinks.partitioning import Partitioning

# Keys of the two landing and bronze tables.
QUOTE_KEYS = ["symbol"]
BAR_KEYS = ["symbol", "date"]

# Daily-bar tables are partitioned by month of the trading date: merges
# rewrite only the months their changes touch (late deliveries reach back a
# few months at most) and date filters prune whole folders.
BAR_PARTITIONING = Partitioning("date", "month")

QUOTE_COLUMNS = ["symbol", "name", "currency", "price", "range_52w", "quoted_at"]
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]

# Change metadata, under the names of the Delta Lake change data feed so a
# real change feed can be passed in unchanged.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_METADATA = [CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP]

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
