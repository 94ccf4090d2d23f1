"""The nightly jobs: extract, transform and load, and all three in order.

* extract: the three raw feeds become three staged Parquet tables, and the
  rows whose JSON cell is malformed are written to a quarantine table with
  their raw cells. Rows are neither dropped nor deduplicated.
* transform: the staged tables become the 19-column profile table.
* load: the profile table is published to a JDBC table.

Every write replaces its target (``overwrite``), so rerunning a job after a
stop at any step leaves one complete copy of each output. The run's ``as_of``
instant is fixed once and passed down, so all clock columns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.timetext import to_utc_datetime
from tallyspark.operators.discovery import apply_scalar_types, normalize_discovered, scalar_types
from tallyspark.operators.normalize import malformed_rows
from tallyspark.operators.projection import cast_columns, drop_columns, rename_columns
from tallyspark.plans import profile as prof
from tallyspark.plans import staging
from tallyspark.sources.feeds import (
    ACCOUNTS,
    ANALYTICS,
    DATA_SCHEMAS,
    LEDGER,
    RAW_SCHEMAS,
    read_feed,
)
from tallyspark.sources.files import read_csv_export, read_parquet, replace_parquet
from tallyspark.sources.jdbc import read_jdbc, write_jdbc

# Staged table name per feed, as the transform step reads them.
STAGED_NAMES = {LEDGER: "transaction", ACCOUNTS: "user", ANALYTICS: "analytics"}
PROFILE_TABLE = "public.etl_data"

# Marks malformed cells while a feed is staged; not written.
MALFORMED = "_malformed"


@dataclass(frozen=True)
class ExtractResult:
    folder: str
    paths: dict[str, str]
    rows: dict[str, int]


def staged_path(folder: str, staged: str) -> str:
    return f"{folder.rstrip('/')}/{staged}.parquet"


def write_staged(feed: str, raw: DataFrame, path: str, malformed_path: str | None = None) -> int:
    """Write a raw feed's staged table, and its rows with a malformed JSON cell beside it; the number of rows.

    Rows and malformed cells are counted while the table is written, and only
    a feed that has malformed cells is read again for them.
    """
    if feed not in DATA_SCHEMAS:
        return _write_counted(staging.stage_analytics(raw), path, F.lit(False))[0]
    stage = staging.stage_ledger if feed == LEDGER else staging.stage_accounts
    staged = stage(raw, bad_data=MALFORMED)
    rows, malformed = _write_counted(staged, path, F.col(MALFORMED).isNotNull(), MALFORMED)
    found = malformed_rows(raw, "data") if malformed else raw.sparkSession.createDataFrame([], raw.schema)
    replace_parquet(found.withColumnRenamed("data", "bad_data"), malformed_path)
    return rows


def _write_counted(table: DataFrame, path: str, malformed: Column, *unwritten: str) -> tuple[int, int]:
    counts = Observation()
    counted = table.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(malformed).alias("malformed"))
    replace_parquet(counted.drop(*unwritten), path)
    return counts.get["rows"], counts.get["malformed"]


def read_csv_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One raw feed from its CSV export in ``folder``, a record per line."""
    return read_csv_export(spark, f"{folder.rstrip('/')}/{feed}.csv", RAW_SCHEMAS[feed])


def extract(
    spark: SparkSession,
    feeds_folder: str,
    out_folder: str,
    read: Callable[[SparkSession, str, str], DataFrame] = read_feed,
) -> ExtractResult:
    """Stage the three feeds of ``feeds_folder`` as Parquet tables in ``out_folder``.

    The feeds are Parquet exports; give :func:`read_csv_feed` as ``read`` for
    CSV exports.

    Malformed JSON cells are written, raw, to ``quarantine_<feed>.parquet``
    beside the staged tables, and the job carries on.
    """
    paths, rows = {}, {}
    for feed, staged in STAGED_NAMES.items():
        raw = read(spark, feeds_folder, feed)
        path = staged_path(out_folder, staged)
        rows[staged] = write_staged(feed, raw, path, staged_path(out_folder, f"quarantine_{feed}"))
        paths[staged] = path
    return ExtractResult(out_folder, paths, rows)


def extract_discovered(
    feeds: Mapping[str, DataFrame],
    out_folder: str,
    casts: Mapping[str, str] | None = None,
    keep_text: Sequence[str] = (),
    renames: Mapping[str, str] | None = None,
    drops: Sequence[str] = (),
) -> DataFrame:
    """Stage ``feeds`` of unknown layout, keyed by the staged table's name, and list their columns.

    Columns and types come from all rows: the keys of JSON objects in a
    ``data`` column, and the numbers and booleans that other text columns
    hold. ``casts`` sets the type of a column (by its name before renaming)
    and ``keep_text`` lists columns that stay text. Malformed cells go to
    ``quarantine_<table>.parquet``. The result has a row per staged column:
    ``staged, column_name, data_type, filled``, the last being its non-NULL cells.
    """
    casts = casts or {}
    listed = []
    for staged, raw in feeds.items():
        typed = apply_scalar_types(raw, scalar_types(raw, keep_text=[*keep_text, *casts, "data"]))
        if "data" in raw.columns:
            replace_parquet(malformed_rows(raw, "data"), staged_path(out_folder, f"quarantine_{staged}"))
            typed = normalize_discovered(typed, "data", as_variant=casts)
        typed = cast_columns(typed, {name: kind for name, kind in casts.items() if name in typed.columns})
        typed = drop_columns(rename_columns(typed, renames or {}), drops)
        path = staged_path(out_folder, staged)
        replace_parquet(typed, path)
        table = read_parquet(raw.sparkSession, path)
        types = F.create_map(*[F.lit(text) for name_and_type in table.dtypes for text in name_and_type])
        filled = table.agg(*[F.count(F.col(f"`{name}`")).alias(name) for name in table.columns])
        columns = filled.unpivot([], [F.col(f"`{name}`") for name in table.columns], "column_name", "filled")
        listed.append(columns.select(F.lit(staged).alias("staged"), "column_name", types[F.col("column_name")].alias("data_type"), "filled"))
    return reduce(DataFrame.unionByName, listed)


def extract_report(spark: SparkSession, result: ExtractResult) -> DataFrame:
    """One row per staged table: its name and the number of rows written."""
    return spark.createDataFrame(
        [(name, count) for name, count in result.rows.items()], "staged string, rows bigint"
    )


def transform(
    spark: SparkSession, staged_folder: str, out_folder: str, as_of=None
) -> str:
    """Compute the profile from the staged tables and write it as Parquet.

    The three monthly columns are written with the published dotted names
    (``calculated_fields.months_transacting``). Returns the table's path.
    """
    as_of = to_utc_datetime(as_of)
    entries = read_parquet(spark, staged_path(staged_folder, "transaction"))
    accounts = read_parquet(spark, staged_path(staged_folder, "user"))
    events = read_parquet(spark, staged_path(staged_folder, "analytics"))
    profile = prof.user_profile(entries, accounts, events, as_of)
    path = staged_path(out_folder, "final")
    replace_parquet(prof.with_dotted_names(profile), path)
    return path


def load(
    spark: SparkSession,
    profile_path: str,
    url: str,
    properties: Mapping[str, str] | None = None,
    table: str = PROFILE_TABLE,
    **options,
) -> None:
    """Publish the profile table to ``table``, replacing the rows it held."""
    write_jdbc(read_parquet(spark, profile_path), url, table, properties, **options)


def run_etl(
    spark: SparkSession,
    feeds_folder: str,
    out_folder: str,
    url: str,
    properties: Mapping[str, str] | None = None,
    table: str = PROFILE_TABLE,
    as_of=None,
) -> DataFrame:
    """Extract, transform and load in order; returns the published table."""
    as_of = to_utc_datetime(as_of)
    extracted = extract(spark, feeds_folder, out_folder)
    profile_path = transform(spark, extracted.folder, out_folder, as_of)
    load(spark, profile_path, url, properties, table)
    return read_jdbc(spark, url, table, properties)
