"""Stage the raw feeds as flat, typed tables.

Staging keeps every feed row (repeats included), decodes the JSON cell with
the feed's declared schema, reads the time text as a UTC instant and types the
amount. Each function is a single narrow projection: no shuffle, so it scales
with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.jsontext import json_number_to, text_as_written
from tallyspark.functions.timetext import parse_feed_time
from tallyspark.operators.normalize import find_text_parents, normalize_json
from tallyspark.sources.feeds import ACCOUNT_DATA_SCHEMA, LEDGER_DATA_SCHEMA

# Columns the account snapshot's flattening makes that the staged table does
# not keep: the location logs, and the parents' own non-object values.
ACCOUNT_LEFTOVER_COLUMNS = (
    "data_location_our_logs",
    "data_location_past_logs",
    "data_user_signup_date",
    "data_rating_rated_timestamp",
    "data_user_last_activity",
)

# The four ledger fields the transaction features read.
ENTRY_FIELDS = ("data_user_id", "data_amount", "data_transaction_type")

# Holds a row's JSON text while its columns are made.
CELL = "_cell"


def decode_ledger(raw: DataFrame, leaves: Sequence[str] | None = None) -> DataFrame:
    """Ledger rows with ``data`` decoded to flat columns; amount stays text.

    The amount is a JSON number as the cell writes it (``2739``, ``1234.50``)
    or the content of a JSON string (``12.50``).
    """
    if leaves is not None and "data_amount" not in leaves:
        return normalize_json(raw, "data", LEDGER_DATA_SCHEMA, leaves=leaves)
    out = normalize_json(raw.withColumn(CELL, F.col("data")), "data", LEDGER_DATA_SCHEMA, leaves=leaves)
    return out.withColumn("data_amount", text_as_written("data_amount", CELL, "amount")).drop(CELL)


def stage_ledger(
    raw: DataFrame,
    leaves: Sequence[str] | None = None,
    bad_data: str | None = None,
    amount_type: str = "float",
) -> DataFrame:
    """Staged ledger entries: ``timestamp`` an instant, ``data_amount`` a number.

    ``amount_type`` names the number's type; take a decimal such as
    ``decimal(18,2)`` where amounts have to add up to the cent.

    ``leaves`` limits decoding to the named ``data_`` columns, which keeps the
    JSON reader from materialising fields a query does not use.
    """
    out = normalize_json(raw, "data", LEDGER_DATA_SCHEMA, leaves=leaves, bad_data=bad_data)
    out = out.withColumn("timestamp", parse_feed_time("timestamp"))
    if "data_amount" in out.columns:
        out = out.withColumn("data_amount", json_number_to("data_amount", amount_type))
    return out


def ledger_entries(raw: DataFrame) -> DataFrame:
    """The fields the transaction features use: time, user, amount and type."""
    return stage_ledger(raw, leaves=ENTRY_FIELDS).select("timestamp", *ENTRY_FIELDS)


def flatten_accounts(raw: DataFrame, text_parents: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Account snapshots with ``data`` flattened to one column per leaf.

    ``doc_id`` and ``timestamp`` are kept as text. A parent that holds text in
    some rows (``user_last_activity: "n/a"``) also keeps a text column; when
    ``text_parents`` is None those parents are found with one pass over the
    data.
    """
    if text_parents is None:
        text_parents = find_text_parents(raw, "data", ACCOUNT_DATA_SCHEMA)
    return normalize_json(raw, "data", ACCOUNT_DATA_SCHEMA, text_parents=text_parents)


def stage_accounts(raw: DataFrame, bad_data: str | None = None) -> DataFrame:
    """Staged account snapshots: user key aligned to ``user_id``, time an instant."""
    out = normalize_json(raw, "data", ACCOUNT_DATA_SCHEMA, bad_data=bad_data)
    out = out.withColumnRenamed("data_id", "user_id").drop(*ACCOUNT_LEFTOVER_COLUMNS)
    return out.withColumn("timestamp", parse_feed_time("timestamp"))


def account_fields(raw: DataFrame) -> DataFrame:
    """The fields the account features use: time, user, stars, activity and signup."""
    leaves = (
        "data_id",
        "data_rating_stars",
        "data_user_last_activity__seconds",
        "data_user_signup_date__seconds",
    )
    out = normalize_json(raw, "data", ACCOUNT_DATA_SCHEMA, leaves=leaves)
    return out.select(
        "doc_id",
        parse_feed_time("timestamp").alias("timestamp"),
        F.col("data_id").alias("user_id"),
        *leaves[1:],
    )


def stage_analytics(raw: DataFrame) -> DataFrame:
    """The flat analytics feed, unchanged: no column holds only JSON numbers."""
    return raw
