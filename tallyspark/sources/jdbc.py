"""Publish a table to a JDBC database.

Connection settings are arguments; nothing here carries credentials. The
default replaces the rows of an existing table while keeping its definition
(``overwrite`` with ``truncate``), so a rerun leaves one copy of the data and
grants, indexes and column types set up by the database owner survive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    *,
    batch_size: int | None = None,
    num_partitions: int | None = None,
) -> dict[str, str]:
    """Writer options for a JDBC table."""
    options = {"url": url, "dbtable": table, **(properties or {})}
    if batch_size:
        options["batchsize"] = str(batch_size)
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    return options


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    *,
    mode: str = "overwrite",
    truncate: bool = True,
    batch_size: int | None = None,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table``; by default replace its rows, keep the table.

    ``num_partitions`` caps the number of concurrent connections: Spark opens
    one per partition being written, and the database, not the cluster, is
    usually the limit.
    """
    options = jdbc_options(
        url, table, properties, batch_size=batch_size, num_partitions=num_partitions
    )
    writer = df.write.format("jdbc").options(**options).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", str(truncate).lower())
    writer.save()


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a JDBC table back."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, properties)).load()
