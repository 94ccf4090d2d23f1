"""DuckDB checks for the named queries, keyed by query name.

Each value is a complete DuckDB query over the raw tables registered as
views under their own names (``ledger_feed``, ``account_log``,
``app_analytics``). Tests run both engines and compare the rows.
"""

from __future__ import annotations

from tallyspark.operators import feature_sql as fs
from tallyspark.plans import ledger_sql as ls
from tallyspark.plans import profile_sql as ps
from tallyspark.plans import staging_sql as ss
from tallyspark.plans.feed_sql import FEED_CTES

_BODIES = {
    "amount_of_credits": fs.AMOUNT_OF_CREDITS_SQL,
    "amount_of_debits": fs.AMOUNT_OF_DEBITS_SQL,
    "no_of_credits": fs.NO_OF_CREDITS_SQL,
    "no_of_debits": fs.NO_OF_DEBITS_SQL,
    "amount_of_total_transactions": fs.AMOUNT_OF_TOTAL_TRANSACTIONS_SQL,
    "no_of_transactions": fs.NO_OF_TRANSACTIONS_SQL,
    "monthly_gmv": fs.MONTHLY_GMV_SQL,
    "monthly_trans": fs.MONTHLY_TRANS_SQL,
    "median_gmv_per_month": fs.MEDIAN_GMV_PER_MONTH_SQL,
    "median_trans_per_month": fs.MEDIAN_TRANS_PER_MONTH_SQL,
    "months_transacting": fs.MONTHS_TRANSACTING_SQL,
    "month_of_year": fs.MONTH_OF_YEAR_SQL,
    "transaction_features": fs.TRANSACTION_FEATURES_SQL,
    "calendar_month_features": fs.CALENDAR_MONTH_FEATURES_SQL,
    "rating": fs.RATING_SQL,
    "user_last_activity": fs.USER_LAST_ACTIVITY_SQL,
    "earliest_signup": fs.EARLIEST_SIGNUP_SQL,
    "distinct_users": fs.DISTINCT_USERS_SQL,
    "days_since_last_activity": fs.DAYS_SINCE_LAST_ACTIVITY_SQL,
    "days_since_signup": fs.DAYS_SINCE_SIGNUP_SQL,
    "created_at": fs.CREATED_AT_SQL,
    "user_features": fs.USER_FEATURES_SQL + " where r.user_id is not null",
    "epoch_to_timestamp": fs.EPOCH_TO_TIMESTAMP_SQL,
    "epoch_to_date": fs.EPOCH_TO_DATE_SQL,
    "device_profile": fs.DEVICE_PROFILE_SQL,
    "user_profile": ps.USER_PROFILE_SQL,
    "user_profile_left": ps.USER_PROFILE_LEFT_SQL,
    "user_profile_subset": ps.USER_PROFILE_SUBSET_SQL,
    "user_profile_credit_first": ps.USER_PROFILE_CREDIT_FIRST_SQL,
    "user_profile_calendar": ps.USER_PROFILE_CALENDAR_SQL,
    "stage_transactions": ss.STAGE_TRANSACTIONS_SQL,
    "stage_users": ss.STAGE_USERS_SQL,
    "stage_analytics": ss.STAGE_ANALYTICS_SQL,
    "json_decode": ss.JSON_DECODE_SQL,
    "json_decode_nested": ss.JSON_DECODE_NESTED_SQL,
    "cast_columns": ss.CAST_COLUMNS_SQL,
    "select_columns": ss.SELECT_COLUMNS_SQL,
    "filter_by_type": ss.FILTER_BY_TYPE_SQL,
    "normalize_tolerant": ss.NORMALIZE_TOLERANT_SQL,
    "rename_columns": ss.RENAME_COLUMNS_SQL,
    "parquet_scan": ss.PARQUET_SCAN_SQL,
    "flatten_nested": ss.FLATTEN_NESTED_SQL,
    "drop_columns": ss.DROP_COLUMNS_SQL,
    "json_scalar_typing": ss.JSON_SCALAR_TYPING_SQL,
    "extract_job": ss.EXTRACT_JOB_SQL,
    "transform_job": ps.USER_PROFILE_SQL,
    "feed_quality_report": ss.FEED_QUALITY_REPORT_SQL,
    "stream_stage_transactions": ss.STAGE_TRANSACTIONS_SQL,
    "stream_quarantine": ss.STREAM_QUARANTINE_SQL,
    "stream_transaction_features": fs.TRANSACTION_FEATURES_SQL,
    "stream_monthly_gmv": fs.MONTHLY_GMV_SQL,
    "stream_user_activity": fs.USER_FEATURES_SQL + " where r.user_id is not null",
    "stream_device_profile": fs.DEVICE_PROFILE_SQL,
    "stream_user_profile": ps.USER_PROFILE_SQL,
    "stream_user_profile_calendar": ps.USER_PROFILE_CALENDAR_SQL,
    "stream_feed_quality_report": ss.FEED_QUALITY_REPORT_SQL,
    "ledger_current": ls.LEDGER_CURRENT_SQL,
    "customer_balances": ls.CUSTOMER_BALANCES_SQL,
    "account_history": ls.ACCOUNT_HISTORY_SQL,
    "profile_coverage": ls.PROFILE_COVERAGE_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Full DuckDB SQL per query name, feed decoding included."""
    return {name: _with_ctes(body) for name, body in _BODIES.items()}


def _with_ctes(body: str) -> str:
    """Prefix the feed expressions; a body with its own WITH is kept whole."""
    if body.lstrip().lower().startswith("with "):
        return body
    return FEED_CTES + body


__all__ = ["oracle_queries"]
