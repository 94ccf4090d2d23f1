"""Discover the columns and types held in JSON text, and type plain text.

Discovery reads every row and parses each cell once, into a map of its keys
and VARIANT values. ``schema_of_variant_agg`` merges the values' types per key.
It combines partially on every task, so one type per task and key is shuffled
and one per key reaches the driver, however long the table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.jsontext import (
    END_KEY,
    JSON_BOOLEAN_PATTERN,
    JSON_INTEGER_PATTERN,
    JSON_NUMBER_PATTERN,
    STRICT_JSON_OPTIONS,
    allow_repeated_keys,
)
from tallyspark.operators.normalize import normalize_json


def single_object_map(text: Column) -> Column:
    """The keys and VARIANT values of a cell holding one strict JSON object, else NULL."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END_KEY}":true}}]'))
    parsed = F.from_json(wrapped, "array<map<string,variant>>", STRICT_JSON_OPTIONS)
    ended = F.map_contains_key(F.get(parsed, F.lit(1)), END_KEY)
    return F.when((F.size(parsed) == 2) & ended, F.get(parsed, F.lit(0)))


def _variant_type(spark: SparkSession, schema_text: str | None) -> T.DataType | None:
    """Spark type for a ``schema_of_variant`` result (OBJECT read as STRUCT)."""
    if not schema_text:
        return None
    ddl = schema_text.replace("OBJECT<", "STRUCT<")
    return spark.createDataFrame([], f"v {ddl}").schema["v"].dataType


def type_name(dtype: T.DataType) -> str | None:
    """Lower-case Spark name of a discovered leaf type; None when only NULLs.

    Integers give bigint, numbers with a fraction double, a mix of numbers
    and text (VARIANT) string; objects inside arrays become structs with
    their fields sorted by name.
    """
    if isinstance(dtype, T.NullType):
        return None
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    if isinstance(dtype, T.DecimalType):
        # Integers come as bigint, so a decimal was written with a fraction, as in 5.0.
        return "double"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "double"
    if isinstance(dtype, (T.StringType, T.VariantType)):
        return "string"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.ArrayType):
        inner = type_name(dtype.elementType) or "string"
        return f"array<{inner}>"
    if isinstance(dtype, T.StructType):
        fields = [(f.name, type_name(f.dataType) or "string") for f in dtype.fields]
        return "struct<" + ",".join(f"{n}:{t}" for n, t in sorted(fields)) + ">"
    return dtype.simpleString()


def json_keys(df: DataFrame, column: str) -> DataFrame:
    """``key, value`` for every key of the JSON objects in ``column``, values as VARIANT.

    Each cell is parsed once; a key that a cell repeats gives a row each time,
    and cells that are not one strict JSON object give none.
    """
    allow_repeated_keys(df.sparkSession)
    return df.select(F.explode(single_object_map(F.col(column))).alias("key", "value"))


def _value_types(values: DataFrame) -> list[tuple[tuple[str, ...], T.DataType | None, T.DataType | None]]:
    """Per ``path``, the merged type of its object values and that of its other values."""
    is_object = F.schema_of_variant("value").startswith("OBJECT")
    types = values.groupBy("path").agg(
        F.schema_of_variant_agg(F.when(is_object, F.col("value"))).alias("objects"),
        F.schema_of_variant_agg(F.when(~is_object, F.col("value"))).alias("others"),
    )
    spark = values.sparkSession
    return [(tuple(r.path), _variant_type(spark, r.objects), _variant_type(spark, r.others)) for r in types.collect()]


def discover_json_columns(
    df: DataFrame, column: str = "data", prefix: str | None = None
) -> list[tuple[str, str, tuple[str, ...]]]:
    """``(flat column name, type name, key path)`` of every leaf in the cells.

    Malformed cells and NULL values count for nothing; a key seen in any row
    is reported. One pass reads the cells; another follows only for keys
    below the top that hold objects in some rows and other values in others.
    """
    values = json_keys(df, column).select(F.array("key").alias("path"), "value")
    found: list[tuple[tuple[str, ...], str]] = []
    while values is not None:
        mixed: list[tuple[str, ...]] = []

        def leaves(path: tuple[str, ...], dtype: T.DataType | None) -> None:
            if isinstance(dtype, T.StructType):
                for field in dtype.fields:
                    leaves((*path, field.name), field.dataType)
            elif isinstance(dtype, T.VariantType):
                mixed.append(path)
            elif dtype is not None and type_name(dtype):
                found.append((path, type_name(dtype)))

        for path, objects, others in _value_types(values):
            leaves(path, objects)
            if others is not None and type_name(others):
                found.append((path, type_name(others)))
        values = _values_at(df, column, mixed) if mixed else None
    prefix = prefix or column
    return [("_".join((prefix, *path)), name, path) for path, name in sorted(found)]


def _values_at(df: DataFrame, column: str, paths: Sequence[Sequence[str]]) -> DataFrame:
    """``path, value`` of the values at ``paths`` inside the cells' objects."""
    found = []
    for path in paths:
        key, rest = path[0], path[1:]
        values = json_keys(df, column).where(F.col("key") == F.lit(key)).select("value")
        for name in rest:
            # As a map, an object gives up any key, whatever characters are in it.
            values = values.select(F.try_variant_get("value", "$", "map<string,variant>")[name].alias("value"))
        found.append(values.select(F.array(*map(F.lit, path)).alias("path"), "value"))
    return reduce(DataFrame.unionByName, found)


def normalize_discovered(df: DataFrame, column: str = "data", as_variant: Collection[str] = ()) -> DataFrame:
    """Replace a JSON text column by the columns that its cells are found to hold.

    A key that holds objects in some rows and other values in others keeps
    the other values in a column of its own. The columns ``as_variant`` are
    left as VARIANT, for a cast that needs their exact numbers.
    """
    columns = discover_json_columns(df, column)
    parents = {path[:n] for _, _, path in columns for n in range(1, len(path))}
    tree: dict = {}
    for name, kind, path in columns:
        if path not in parents:
            kind = "variant" if name in as_variant else kind
            level = tree
            for key in path[:-1]:
                level = level.setdefault(key, {})
            level[path[-1]] = T.StructType.fromDDL(f"value {kind}")["value"].dataType

    def schema(level: dict) -> T.StructType:
        return T.StructType([T.StructField(k, schema(v) if isinstance(v, dict) else v) for k, v in level.items()])

    mixed = {name: (kind, path) for name, kind, path in columns if path in parents}
    flat = normalize_json(df, column, schema(tree), text_parents=[path for _, path in mixed.values()])
    return flat.withColumns({name: F.col(name).try_cast(kind) for name, (kind, _) in mixed.items() if kind != "string"})


def discover_json_schema(
    df: DataFrame, column: str = "data", prefix: str | None = None
) -> DataFrame:
    """Discovered flat columns of a JSON text column as ``column_name, data_type``."""
    rows = [(name, kind) for name, kind, _ in discover_json_columns(df, column, prefix)]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def discover_json_schema_sampled(
    df: DataFrame, fraction: float = 0.4, seed: int = 17, column: str = "data"
) -> DataFrame:
    """Discovery over a seeded random sample of the rows."""
    return discover_json_schema(df.sample(fraction=fraction, seed=seed), column)


def scalar_types(df: DataFrame, keep_text: Sequence[str] = (), null_literal: bool = False) -> dict[str, str]:
    """The type each column gets from the JSON scalars its text cells hold.

    A text column becomes bigint when every non-NULL cell is a JSON integer
    literal (but stays text if one has more than 64 bits), double when every cell is a JSON number and not all are
    integers, boolean when every cell is true or false, else it stays
    string; a column with no non-NULL cell stays string, and so do those
    named in ``keep_text``, such as ids made of digits. With ``null_literal``
    a cell holding the text ``null`` counts as NULL. Other columns keep their
    type. One aggregate computes every column's counts.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in keep_text]
    aggs = []
    for i, name in enumerate(text_cols):
        c = F.col(name)
        present = c.isNotNull() & (c != F.lit("null")) if null_literal else c.isNotNull()
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & c.rlike(JSON_INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(present & c.rlike(JSON_NUMBER_PATTERN)).alias(f"d{i}"),
            F.count_if(present & c.rlike(JSON_BOOLEAN_PATTERN)).alias(f"b{i}"),
            F.count_if(present & c.rlike(JSON_INTEGER_PATTERN) & c.try_cast("bigint").isNull()).alias(f"w{i}"),
        ]
    counts = df.agg(*aggs).first() if aggs else None
    types: dict[str, str] = {}
    for field in df.schema.fields:
        if field.name not in text_cols:
            types[field.name] = field.dataType.simpleString()
            continue
        i = text_cols.index(field.name)
        n, ints, nums, bools, wide = (counts[f"{k}{i}"] for k in "nidbw")
        if n == 0 or wide:
            types[field.name] = "string"
        elif ints == n:
            types[field.name] = "bigint"
        elif nums == n:
            types[field.name] = "double"
        elif bools == n:
            types[field.name] = "boolean"
        else:
            types[field.name] = "string"
    return types


def scalar_type_table(df: DataFrame) -> DataFrame:
    """:func:`scalar_types` as rows of ``column_name, data_type``."""
    rows = list(scalar_types(df).items())
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def apply_scalar_types(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Convert text columns to the types :func:`scalar_types` picks."""
    types = types or scalar_types(df)
    changes = {}
    for field in df.schema.fields:
        target = types.get(field.name)
        if isinstance(field.dataType, T.StringType) and target and target != "string":
            changes[field.name] = F.col(field.name).try_cast(target)
    return df.withColumns(changes) if changes else df


def decode_nested_text(
    df: DataFrame, max_depth: int = 2, columns: Sequence[str] | None = None
) -> DataFrame:
    """Decode string columns whose text is one strict JSON object, then flatten.

    Applied to a table already flattened from its JSON (depth 1), each pass
    finds the string columns holding JSON objects (one aggregate for all of
    them), discovers their keys, and replaces each such column ``c`` by
    ``c_<key path>`` columns. Cells that are not one strict JSON object give
    NULL there. Passes repeat until ``max_depth``; other text stays text.
    """
    spark = df.sparkSession
    for _ in range(max_depth - 1):
        candidates = [
            f.name
            for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns)
        ]
        if not candidates:
            break
        as_object = lambda c: F.to_variant_object(single_object_map(F.col(c)))
        aggs = [F.schema_of_variant_agg(as_object(c)).alias(f"s{i}") for i, c in enumerate(candidates)]
        row = df.agg(*aggs).first()
        replaced = {}
        for i, c in enumerate(candidates):
            dtype = _variant_type(spark, row[f"s{i}"])
            if isinstance(dtype, T.StructType) and dtype.fields:
                replaced[c] = _decodable(dtype)
        if not replaced:
            break
        for c, schema in replaced.items():
            df = normalize_json(df, c, schema)
        columns = None
    return df


def _decodable(dtype: T.DataType) -> T.DataType:
    """A discovered type made readable by ``from_json``: mixed values as text."""
    if isinstance(dtype, T.StructType):
        return T.StructType(
            [
                T.StructField(f.name, _decodable(f.dataType))
                for f in dtype.fields
                if not isinstance(f.dataType, T.NullType)
            ]
        )
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_decodable(dtype.elementType))
    if isinstance(dtype, (T.VariantType, T.NullType)):
        return T.StringType()
    if isinstance(dtype, T.DecimalType):
        return T.DoubleType()
    return dtype
