"""JSON decoding, flattening, typing and time parsing on hand-written cells."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.jsontext import decimal_text_to_float, decode_object, json_number_to
from tallyspark.functions.timetext import parse_feed_time
from tallyspark.operators import discovery as disc
from tallyspark.operators.normalize import find_text_parents, flat_leaves, normalize_json
from tallyspark.plans import staging
from tallyspark.sources.feeds import JSON_FEED_SCHEMA

SCHEMA = T.StructType(
    [
        T.StructField("a", T.LongType()),
        T.StructField("t", T.StructType([T.StructField("_seconds", T.LongType())])),
    ]
)


def cells(spark, values):
    return spark.createDataFrame([(v,) for v in values], "data string")


def test_strict_json(spark):
    values = [
        '{"a": 1}',
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1} trailing',
        '{"a": 1}{"a": 2}',
        '{\n "a": 3\n}',
        None,
        "[1]",
    ]
    got = [r[0] for r in cells(spark, values).select(decode_object("data", SCHEMA).a).collect()]
    assert got == [1, None, None, None, None, 3, None, None]


def test_flatten_names_and_text_parents(spark):
    df = cells(spark, ['{"a": 1, "t": {"_seconds": 5}}', '{"t": "n/a"}', '{"t": null}', "{bad"])
    parents = find_text_parents(df, "data", SCHEMA)
    assert parents == [("t",)]
    out = normalize_json(df, "data", SCHEMA, text_parents=parents, bad_data="bad")
    assert out.columns == ["data_a", "data_t__seconds", "data_t", "bad"]
    assert [tuple(r) for r in out.collect()] == [
        (1, 5, None, None),
        (None, None, "n/a", None),
        (None, None, None, None),
        (None, None, None, "{bad"),
    ]


def test_colliding_names_raise():
    schema = T.StructType(
        [
            T.StructField("a_b", T.LongType()),
            T.StructField("a", T.StructType([T.StructField("B", T.LongType())])),
        ]
    )
    with pytest.raises(ValueError, match="data_a_B"):
        flat_leaves(schema, "data")


def test_amount_text_to_float(spark):
    values = ["12.5", "1,250", "16777217", "-3", "Rs 500", "1.74621035E7", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(decimal_text_to_float("t")).collect()]
    # As text an exponent is no decimal number; a JSON number may have one.
    assert got == [12.5, None, 16777216.0, -3.0, None, None, None]
    numbers = spark.createDataFrame([('{"amount":1.74621035E7}',)], "data string")
    decoded = decode_object("data", T.StructType([T.StructField("amount", T.VariantType())]))
    assert numbers.select(json_number_to(decoded["amount"], "float")).first()[0] == 17462104.0


def test_feed_times(spark):
    values = [
        "2020-01-11 05:35:21",
        "2021-08-01T10:40:04.937Z",
        "2022-03-17 21:15:54+05:00",
        "not a date",
        "0000-00-00 00:00:00",
        "11/03/2021 10:00",
        "",
        "2022-03-17",
    ]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_feed_time("t")).collect()]
    assert got == [
        dt.datetime(2020, 1, 11, 5, 35, 21),
        dt.datetime(2021, 8, 1, 10, 40, 4, 937000),
        dt.datetime(2022, 3, 17, 16, 15, 54),
        None,
        None,
        None,
        None,
        None,
    ]


def test_scalar_typing(spark):
    df = spark.createDataFrame(
        [("1", "007", "1.5", "true", "2.10", None), ("2", "12", "2", "false", "2.1.0", None),
         ("null", None, None, None, None, None)],
        "a string, b string, c string, d string, e string, f string",
    )
    assert disc.scalar_types(df)["a"] == "string"
    assert disc.scalar_types(df, keep_text=["c"], null_literal=True)["c"] == "string"
    types = disc.scalar_types(df, null_literal=True)
    assert types == {
        "a": "bigint",
        "b": "string",
        "c": "double",
        "d": "boolean",
        "e": "string",
        "f": "string",
    }
    typed = disc.apply_scalar_types(df, types)
    assert typed.schema["a"].dataType == T.LongType()
    assert [r.a for r in typed.collect()] == [1, 2, None]


def test_discovery_widens_and_splits_mixed_parents(spark):
    df = cells(
        spark,
        [
            '{"amount": 5, "t": {"_seconds": 1}}',
            '{"amount": 5.25, "late": 1, "t": "n/a"}',
            '{"amount": "12.50", "e": {}, "n": null}',
            "{'bad': 1}",
        ],
    )
    found = {name: kind for name, kind, _ in disc.discover_json_columns(df)}
    assert found == {
        "data_amount": "string",
        "data_late": "bigint",
        "data_t": "string",
        "data_t__seconds": "bigint",
    }


def test_nested_text_decodes_at_depth_two(spark):
    df = spark.createDataFrame(
        [('{"sync": "offline", "retries": 2}',), ("plain",), (None,)], "data_meta string"
    )
    one = disc.decode_nested_text(df, max_depth=1)
    assert one.columns == ["data_meta"]
    two = disc.decode_nested_text(df, max_depth=2)
    assert two.columns == ["data_meta_retries", "data_meta_sync"]
    assert [tuple(r) for r in two.collect()] == [(2, "offline"), (None, None), (None, None)]


def test_numbers_keep_the_text_they_are_written_as(spark):
    # Each cell is made up for the test.
    cases = {
        '{"amount": 17462103.5}': "17462103.5",
        '{"amount":-17462103.5, "note": "x"}': "-17462103.5",
        '{"amount" :\n 1234.50}': "1234.50",
        '{"amount": 1e-10}': "1e-10",
        '{"amount": 1.5E7}': "1.5E7",
        '{"amount": 0.0001}': "0.0001",
        '{"amount": 2739}': "2739",
        '{"amount": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"amount": "1.5E7"}': "1.5E7",
        '{"amount": "12.50"}': "12.50",
        '{"amount": "1,250"}': "1,250",
        '{"amount": ""}': "",
        '{"customer": {"amount": 3.0}, "amount": 7.10}': "7.10",
        '{"customer": {"amount": 3.0}, "amount": null}': None,
        '{"amount": 3.0': None,
    }
    rows = [(str(i), None, cell) for i, cell in enumerate(cases)]
    decoded = staging.decode_ledger(spark.createDataFrame(rows, JSON_FEED_SCHEMA))
    assert "_cell" not in decoded.columns
    got = {int(r.doc_id): r.data_amount for r in decoded.collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
