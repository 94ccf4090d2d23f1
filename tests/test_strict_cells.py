"""Cells that look right but are not: expected values written by hand. All cells are made up for the tests."""

import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import catalog
from tallyspark.functions.jsontext import decimal_text_to_float, decode_object
from tallyspark.functions.timetext import epoch_seconds_to_timestamp, epoch_seconds_to_utc_date, parse_feed_time
from tallyspark.operators.discovery import discover_json_schema, scalar_types
from tallyspark.operators.normalize import malformed_rows
from tallyspark.plans import staging
from tallyspark.session import job_folder
from tallyspark.sources.files import read_csv_export, write_csv_export


def values(spark, cells, use, kind="string"):
    frame = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], f"i int, cell {kind}")
    return [r.out for r in frame.select("i", use(F.col("cell")).alias("out")).orderBy("i").collect()]


SCHEMA = T.StructType([T.StructField("a", T.StringType())])


def test_text_after_the_object_makes_a_cell_malformed(spark):
    good = ['{"a":"1"}', ' {"a":"1"}\n', '{"a":"1","b":[1]}']
    bad = ['{"a":"1"}] junk', '{"a":"1"}],[{"a":"2"}', '{"a":"1"},{"a":"2"}', '{"a":"1"} x', '{"a":"1"', "{'a':'1'}", "[]", "1", "null", ""]
    assert values(spark, good + bad, lambda c: decode_object(c, SCHEMA)["a"]) == ["1"] * 3 + [None] * len(bad)
    cells = spark.createDataFrame([(c,) for c in [*good, *bad, None]], "data string")
    assert {r.data for r in malformed_rows(cells, "data").collect()} == set(bad)


def test_a_trailing_line_break_is_other_text(spark):
    assert values(spark, ["12.5", "12.5\n", "1,250", ".5", "5.", "1e3"], decimal_text_to_float) == [12.5] + [None] * 5
    assert values(spark, ["2021-08-01T10:40:04Z\n", "2021-08-01 10:40:04\n"], parse_feed_time) == [None, None]


def test_seconds_outside_the_calendar_are_null(spark):
    seconds = [10**15, -(10**15), None]
    assert values(spark, seconds, epoch_seconds_to_utc_date, "bigint") == [None] * 3
    assert values(spark, seconds, epoch_seconds_to_timestamp, "bigint") == [None] * 3


def test_csv_cells_keep_their_spaces(spark, scratch):
    cells = [" a ", '"b" ', "\tc", "d"]
    write_csv_export(spark.createDataFrame([(c,) for c in cells], "cell string"), scratch + "/export")
    assert sorted(r.cell for r in read_csv_export(spark, scratch + "/export", "cell string").collect()) == sorted(cells)


def test_nested_values_of_another_type_are_null(spark, scratch):
    metas = ['{\\"sync\\":\\"ok\\",\\"retries\\":2}', '{\\"sync\\":\\"ok\\",\\"retries\\":\\"two\\"}', '\\n{\\"retries\\":2.5}', "plain"]
    rows = [(str(i), None, f'{{"meta":"{m}"}}') for i, m in enumerate(metas)]
    spark.createDataFrame(rows, "doc_id string, timestamp string, data string").write.parquet(scratch + "/ledger_feed.parquet")
    found = {r.doc_id: (r.data_meta_sync, r.data_meta_retries) for r in catalog.json_decode_nested(spark, scratch).collect()}
    assert found == {"0": ("ok", 2), "1": ("ok", None), "2": (None, None), "3": (None, None)}


def test_staging_replaces_its_tables_and_keeps_malformed_cells(spark, scratch):
    rows = [("1", None, '{"amount":"12.5"}'), ("2", None, "{broken")]
    spark.createDataFrame(rows, "doc_id string, timestamp string, data string").write.parquet(scratch + "/ledger_feed.parquet")
    for _ in range(2):
        staged = catalog.stage_transactions(spark, scratch)
        assert {r.doc_id: r.data_amount for r in staged.collect()} == {"1": 12.5, "2": None}
    malformed = spark.read.parquet(job_folder(spark, "stage-transactions", scratch) + "/malformed")
    assert [r.bad_data for r in malformed.collect()] == ["{broken"]


#: An amount in a cell, its 32-bit float and its exact money value.
AMOUNTS = {
    '{"amount":1e3}': (1000.0, "1000.00"),
    '{"amount":"1E3"}': (None, None),
    '{"amount":"1e3"}': (None, None),
    '{"amount":1e39}': (None, None),
    '{"amount":"+12.50","x":{"amount":13.5}}': (12.5, "12.50"),
    '{"amount":1234567890123456.78}': (1234567948140544.0, "1234567890123456.78"),
    '{"amount":"0.00499999999999999999"}': (0.005, "0.00"),
    '{"amount":0.00499999999999999999}': (0.005, "0.00"),
    '{"amount":-2.345}': (-2.345, "-2.35"),
    '{"amount":true}': (None, None),
    '{"amount":{"a":{"b":1,"b":2}},"user_id":"u"}': (None, None),
    '{"amount":[12]}': (None, None),
    '{"amount":"1\\"2"}': (None, None),
    '{"amount":null}': (None, None),
    '{"amount":"١٢"}': (None, None),
}


def test_amounts_are_converted_once_and_alike(spark, scratch):
    rows = [(str(i), None, cell) for i, cell in enumerate(AMOUNTS)]
    spark.createDataFrame(rows, "doc_id string, timestamp string, data string").write.parquet(scratch + "/ledger_feed.parquet")
    floats = [None if f is None else struct.unpack("f", struct.pack("f", f))[0] for f, _ in AMOUNTS.values()]
    for query in (catalog.stage_transactions, catalog.cast_columns, catalog.ledger_current):
        found = {r.doc_id: r.data_amount for r in query(spark, scratch).collect()}
        assert [found[str(i)] for i in range(len(rows))] == floats, query.__name__
    exact = staging.stage_ledger(catalog.parquet_scan(spark, scratch), amount_type="decimal(18,2)").collect()
    found = {r.doc_id: None if r.data_amount is None else str(r.data_amount) for r in exact}
    assert [found[str(i)] for i in range(len(rows))] == [money for _, money in AMOUNTS.values()]
    assert {r.data_user_id for r in exact} == {None, "u"}
    assert catalog.json_decode(spark, scratch).filter("doc_id = '4'").first().data_amount == "+12.50"


def test_results_for_two_folders_stand_side_by_side(spark, scratch):
    for name in ("a", "b"):
        rows = [(name, None, '{"amount":1}')]
        spark.createDataFrame(rows, "doc_id string, timestamp string, data string").write.parquet(f"{scratch}/{name}/ledger_feed.parquet")
    first, second = (catalog.stage_transactions(spark, f"{scratch}/{name}") for name in ("a", "b"))
    assert [r.doc_id for r in first.collect() + second.collect()] == ["a", "b"]


def test_repeated_keys_below_the_top_hide_no_column(spark):
    cells = spark.createDataFrame([('{"n":{"x":1,"x":2},"late":true}',), ('{"a":1',)], "data string")
    assert {tuple(r) for r in discover_json_schema(cells).collect()} == {("data_n_x", "bigint"), ("data_late", "boolean")}


def test_integers_of_more_than_64_bits_stay_text(spark):
    table = spark.createDataFrame([("12345678901234567890", "1"), ("1", "2")], "wide string, narrow string")
    assert scalar_types(table) == {"wide": "string", "narrow": "bigint"}
