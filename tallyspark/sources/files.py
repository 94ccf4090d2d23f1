"""CSV and Parquet readers and writers for feed exports and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.session import run_folder
from tallyspark.sources.feeds import JSON_FEED_SCHEMA


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = JSON_FEED_SCHEMA,
    multi_line: bool = False,
) -> DataFrame:
    """Read a header CSV export with every column as text.

    ``"`` is both the quote and the escape, so a doubled quote inside a cell
    is a literal quote and JSON cells survive. With ``multi_line`` off a
    record ends at every line break, even inside quotes, which keeps large
    files splittable; ``multi_line=True`` keeps quoted line breaks inside the
    cell but reads each file in one task. Empty cells read as NULL.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", multi_line).option("mode", "PERMISSIVE")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a header CSV export: every cell quoted, NULL as an empty cell."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def replace_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as the Parquet table at ``path``, replacing what it held."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a staged or final Parquet table back as it was written."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def written(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` into a new shared folder and read it back.

    This computes it once and fixes what it holds, so that later steps agree
    on it and a lost executor costs no more than the step it was in.
    """
    folder = run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
