"""Plan shape and whole-extract checks of the main queries."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark import catalog

from .conftest import extract_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_three_scans_without_python(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(catalog.user_profile(spark, extract_folder("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan parquet") == 3
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") <= 4


def test_feature_scan_reads_only_needed_columns(spark):
    plan = _plan(catalog.transaction_features(spark, extract_folder("sf0.01")))
    assert "ReadSchema: struct<timestamp:string,data:string>" in plan


def test_schema_discovery_finds_every_ledger_key(spark):
    rows = catalog.schema_discovery(spark, extract_folder("sf0.01")).collect()
    assert {(r.column_name, r.data_type) for r in rows} == {
        ("data_user_id", "string"),
        ("data_amount", "string"),
        ("data_transaction_type", "string"),
        ("data_customer_id", "string"),
        ("data_customer_name", "string"),
        ("data_customer_phone", "string"),
        ("data_note", "string"),
        ("data_created_by_device", "string"),
        ("data_created_by_app_version", "string"),
        ("data_attachments", "array<struct<kb:bigint,kind:string>>"),
        ("data_payment_mode", "string"),
        ("data_meta", "string"),
        ("data_edited", "boolean"),
    }


def test_preview_rows_come_from_the_table(spark):
    folder = extract_folder("sf0.01")
    rows = catalog.preview(spark, folder).collect()
    assert len(rows) == 20
    table = {tuple(r) for r in catalog.parquet_scan(spark, folder).collect()}
    assert all(tuple(r) in table for r in rows)


def test_sampled_discovery_is_a_subset(spark):
    folder = extract_folder("sf0.01")
    sampled = {tuple(r) for r in catalog.schema_discovery_sampled(spark, folder).collect()}
    assert ("data_id", "string") in sampled
    assert ("data_user_last_activity__seconds", "bigint") in sampled


def test_discovered_extract_finds_the_declared_ledger_columns(spark):
    folder = extract_folder("odd")
    found = {r.column_name: (r.data_type, r.filled) for r in catalog.extract_discovered(spark, folder).collect() if r.staged == "transaction"}
    staged = catalog.stage_transactions(spark, folder)
    filled = staged.select([F.count(name).alias(name) for name in staged.columns]).first().asDict()
    types = dict(staged.dtypes) | {"data_amount": "decimal(18,2)"}
    assert found == {name: (types[name], filled[name]) for name in staged.columns}


def test_calendar_profile_reads_each_feed_once(spark):
    plan = _plan(catalog.user_profile_calendar(spark, extract_folder("sf0.01")))
    assert plan.count("FileScan parquet") == 3
