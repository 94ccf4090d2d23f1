"""Declared layouts of the three raw feeds of the bookkeeping app.

Each export arrives as a header CSV (here also as Parquet with the same
cells): the ledger and the account log carry a JSON object in their ``data``
column; the device analytics feed is flat. Reading with these declared
schemas avoids an inference pass over the data, and the JSON schemas let
``from_json`` decode every cell in one pass without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER = "ledger_feed"
ACCOUNTS = "account_log"
ANALYTICS = "app_analytics"
FEEDS = (LEDGER, ACCOUNTS, ANALYTICS)

# The raw ledger and account log: document id, time text, JSON object text.
JSON_FEED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

ANALYTICS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("device_language", T.StringType()),
        T.StructField("city_geoIp", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("device_model", T.StringType()),
        T.StructField("platform", T.StringType()),
    ]
)

_SECONDS = T.StructType(
    [
        T.StructField("_seconds", T.LongType()),
        T.StructField("_nanoseconds", T.LongType()),
    ]
)
_POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

# The JSON text that a ledger entry's ``meta`` may hold.
META_SCHEMA = T.StructType([T.StructField("sync", T.StringType()), T.StructField("retries", T.LongType())])

# Keys of a ledger entry. The app writes ``amount`` as a JSON number or as text,
# and a VARIANT keeps which it was and the exact decimal.
LEDGER_DATA_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("amount", T.VariantType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField(
            "customer",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("phone", T.StringType()),
                ]
            ),
        ),
        T.StructField("note", T.StringType()),
        T.StructField(
            "created_by",
            T.StructType(
                [
                    T.StructField("device", T.StringType()),
                    T.StructField("app_version", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "attachments",
            T.ArrayType(
                T.StructType(
                    [T.StructField("kb", T.LongType()), T.StructField("kind", T.StringType())]
                )
            ),
        ),
        T.StructField("payment_mode", T.StringType()),
        T.StructField("meta", T.StringType()),
        T.StructField("edited", T.BooleanType()),
    ]
)

# Keys of an account snapshot. Times are {_seconds, _nanoseconds} objects.
ACCOUNT_DATA_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "rating",
            T.StructType(
                [
                    T.StructField("stars", T.LongType()),
                    T.StructField("rated_timestamp", _SECONDS),
                ]
            ),
        ),
        T.StructField("user_last_activity", _SECONDS),
        T.StructField("user_signup_date", _SECONDS),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("our_logs", T.ArrayType(_POINT)),
                    T.StructField("past_logs", T.ArrayType(_POINT)),
                ]
            ),
        ),
        T.StructField(
            "business",
            T.StructType(
                [T.StructField("name", T.StringType()), T.StructField("category", T.StringType())]
            ),
        ),
        T.StructField("phone", T.StringType()),
        T.StructField("app_language", T.StringType()),
    ]
)

RAW_SCHEMAS = {LEDGER: JSON_FEED_SCHEMA, ACCOUNTS: JSON_FEED_SCHEMA, ANALYTICS: ANALYTICS_SCHEMA}
DATA_SCHEMAS = {LEDGER: LEDGER_DATA_SCHEMA, ACCOUNTS: ACCOUNT_DATA_SCHEMA}


def feed_path(folder: str, feed: str) -> str:
    """Location of a feed's Parquet export inside an extract folder."""
    return f"{folder.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one raw feed export (Parquet) from ``folder`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[feed]).parquet(feed_path(folder, feed))
