"""Normalise JSON-in-text columns into flat, typed columns.

A feed row such as ``doc_id, timestamp, data='{"customer": {"id": ..}}'``
becomes ``doc_id, timestamp, data_customer_id, ...``: nested objects are
flattened into one column per leaf, named by the key path joined with ``_``
(so a key ``_seconds`` gives a double underscore); arrays stay whole.

All of it is one projection over the table: the cell is decoded once with
``from_json`` and every leaf is a field access on the decoded struct.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.jsontext import is_malformed, with_decoded

DECODED = "__decoded"


def flat_leaves(
    schema: T.StructType, prefix: str, sep: str = "_"
) -> list[tuple[str, tuple[str, ...], T.DataType]]:
    """``(column name, key path, type)`` for every leaf of a struct schema.

    Structs are descended; arrays, maps and scalars are leaves. Two leaves
    whose names differ only in case would collide in a flat table, so that
    raises ``ValueError`` naming the column.
    """
    leaves: list[tuple[str, tuple[str, ...], T.DataType]] = []

    def walk(struct: T.StructType, name: str, path: tuple[str, ...]) -> None:
        for field in struct.fields:
            child_name = f"{name}{sep}{field.name}"
            child_path = path + (field.name,)
            if isinstance(field.dataType, T.StructType):
                if field.dataType.fields:
                    walk(field.dataType, child_name, child_path)
            else:
                leaves.append((child_name, child_path, field.dataType))

    walk(schema, prefix, ())
    seen: dict[str, str] = {}
    for name, _, _ in leaves:
        key = name.lower()
        if key in seen:
            raise ValueError(f"flattened column {name} collides with {seen[key]}")
        seen[key] = name
    return leaves


def prune_schema(schema: T.StructType, keep: set[tuple[str, ...]]) -> T.StructType:
    """The part of ``schema`` that holds the given leaf paths (and parents)."""

    def walk(struct: T.StructType, path: tuple[str, ...]) -> T.StructType:
        fields = []
        for field in struct.fields:
            child = path + (field.name,)
            if isinstance(field.dataType, T.StructType):
                sub = walk(field.dataType, child)
                if sub.fields or child in keep:
                    fields.append(T.StructField(field.name, sub, field.nullable))
            elif child in keep:
                fields.append(field)
        return T.StructType(fields)

    return walk(schema, ())


def struct_paths(schema: T.StructType) -> list[tuple[str, ...]]:
    """Key paths of every struct-typed field (the parents of leaves)."""
    paths: list[tuple[str, ...]] = []

    def walk(struct: T.StructType, path: tuple[str, ...]) -> None:
        for field in struct.fields:
            if isinstance(field.dataType, T.StructType):
                paths.append(path + (field.name,))
                walk(field.dataType, path + (field.name,))

    walk(schema, ())
    return paths


def _field(decoded: Column, path: Iterable[str]) -> Column:
    return reduce(lambda c, key: c.getField(key), path, decoded)


def _json_path(path: Sequence[str]) -> str:
    return "$" + "".join(f"['{key}']" for key in path)


def parent_text(text: Column, decoded: Column, path: Sequence[str]) -> Column:
    """JSON text of a parent key whose value is not an object (``"n/a"``).

    NULL where the parent is an object, NULL or missing, and for malformed
    cells. The cell is only re-read for rows where the object is absent.
    """
    return F.when(
        decoded.isNotNull() & _field(decoded, path).isNull(),
        F.get_json_object(text, _json_path(path)),
    )


def find_text_parents(df: DataFrame, column: str, schema: T.StructType) -> list[tuple[str, ...]]:
    """Parents that hold a non-object value in at least one row.

    One aggregate over the table returns a flag per parent, so only a
    handful of booleans reach the driver.
    """
    paths = struct_paths(schema)
    if not paths:
        return []
    text = F.col(column)
    decoded = F.col(DECODED)
    flags = [
        F.max(parent_text(text, decoded, path).isNotNull().cast("int")).alias(f"p{i}")
        for i, path in enumerate(paths)
    ]
    row = with_decoded(df, column, schema, DECODED).select(*flags).first()
    return [path for i, path in enumerate(paths) if row is not None and row[f"p{i}"] == 1]


def normalize_json(
    df: DataFrame,
    column: str = "data",
    schema: T.StructType | None = None,
    *,
    prefix: str | None = None,
    text_parents: Sequence[Sequence[str]] = (),
    bad_data: str | None = None,
    leaves: Sequence[str] | None = None,
) -> DataFrame:
    """Replace a JSON text column by one typed column per leaf of ``schema``.

    ``text_parents`` lists parents (key paths) that also keep a text column
    for rows where they hold a non-object value; it follows the parent's
    children. ``bad_data``, when given, names a column that keeps the raw
    text of malformed cells (NULL otherwise). ``leaves`` restricts the output
    to the named flat columns. Other columns keep their place and values.
    """
    if schema is None:
        raise ValueError("a JSON schema is required")
    prefix = prefix or column
    text = F.col(column)
    decoded = F.col(DECODED)
    parents = {tuple(p) for p in text_parents}

    flat: list[Column] = []
    emitted_parents: set[tuple[str, ...]] = set()
    all_leaves = flat_leaves(schema, prefix)
    if leaves is not None:
        wanted = {path for name, path, _ in all_leaves if name in leaves}
        wanted |= {p for p in parents if prefix + "_" + "_".join(p) in leaves}
        schema = prune_schema(schema, wanted)
    for i, (name, path, _) in enumerate(all_leaves):
        if leaves is None or name in leaves:
            flat.append(_field(decoded, path).alias(name))
        # A text parent's column goes after the last of its children.
        for parent in sorted(parents - emitted_parents, key=len, reverse=True):
            is_child = path[: len(parent)] == parent
            next_path = all_leaves[i + 1][1] if i + 1 < len(all_leaves) else ()
            if is_child and next_path[: len(parent)] != parent:
                pname = prefix + "_" + "_".join(parent)
                if leaves is None or pname in leaves:
                    flat.append(parent_text(text, decoded, parent).alias(pname))
                emitted_parents.add(parent)
    if bad_data:
        flat.append(F.when(is_malformed(text, decoded), text).alias(bad_data))

    out: list[Column] = []
    for name in df.columns:
        out.extend(flat if name == column else [F.col(name)])
    return with_decoded(df, column, schema, DECODED).select(*out)


def malformed_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL JSON cell is not one strict JSON object, unchanged."""
    # No field is decoded: only the end of the cell matters.
    decoded = with_decoded(df, column, T.StructType([]), DECODED)
    return decoded.where(is_malformed(F.col(column), F.col(DECODED))).select(*df.columns)


Step = Callable[[DataFrame], DataFrame]


def normalize_tolerant(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Run a replaceable chain of DataFrame steps over a feed.

    Each step is a function from DataFrame to DataFrame (for example a
    ``normalize_json`` with ``bad_data`` set, then a projection). Steps are
    expressed as column transformations, so a row whose JSON fails is kept,
    with NULL decoded values and its raw text, instead of stopping the job.
    """
    return reduce(lambda acc, step: acc.transform(step), steps, df)
