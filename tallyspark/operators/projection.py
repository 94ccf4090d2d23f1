"""Column-level operators: casts, renames, drops, projections, type filters.

Each is a single narrow transformation that Catalyst folds into the
neighbouring projection, so it costs nothing beyond the expressions it adds.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.jsontext import decimal_text_to, json_number_to, variant_text
from tallyspark.functions.timetext import parse_feed_time


def convert(column: Column, target: T.DataType | str, source: T.DataType = T.StringType()) -> Column:
    """Convert a column of type ``source`` to ``target``; values that do not convert give NULL.

    Text becomes a timestamp by the feed time rules (UTC unless an offset is
    given) and a float or a decimal by rounding its decimal text once, as do
    numbers and texts in a VARIANT; other targets use Spark's ``try_cast``.
    Nothing raises on bad input.
    """
    if isinstance(target, str):
        target = T.StructType.fromDDL(f"value {target}")["value"].dataType
    is_number = isinstance(target, (T.FloatType, T.DecimalType))
    if isinstance(source, T.VariantType):
        if is_number:
            return json_number_to(column, target)
        column, source = variant_text(column), T.StringType()
    if isinstance(target, T.TimestampType):
        return parse_feed_time(column.cast("string"))
    if is_number and isinstance(source, T.StringType):
        return decimal_text_to(column, target)
    return column.try_cast(target)


def cast_columns(df: DataFrame, casts: Mapping[str, T.DataType | str]) -> DataFrame:
    """Cast columns in place from a name-to-type map, in one projection."""
    return df.withColumns({name: convert(F.col(name), target, df.schema[name].dataType) for name, target in casts.items()})


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns; names that are absent are ignored."""
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns; names that are absent are ignored."""
    return df.drop(*names)


def select_columns(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """Project columns and aliased expressions."""
    return df.select(*columns)


def filter_by_type(
    df: DataFrame, kinds: Iterable[str] = ("credit", "debit"), column: str = "data_transaction_type"
) -> DataFrame:
    """Keep rows whose type equals one of ``kinds`` exactly (case and spaces count)."""
    return df.where(F.col(column).isin(list(kinds)))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows of a table, for a quick look; all rows if fewer."""
    return df.limit(n)
