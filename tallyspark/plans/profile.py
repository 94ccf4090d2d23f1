"""Assemble the per-user profile from the three feature tables.

The transaction, account and device features are each one aggregate keyed by
user, so each arrives hash-partitioned on ``user_id``; the profile is then two
equi-joins on that key. No join hint is given: all three sides grow with the
number of users, and adaptive execution picks broadcast or sort-merge from the
sizes it measures at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import accounts as acc
from tallyspark.operators import devices as dev
from tallyspark.operators import transactions as tx
from tallyspark.operators.accounts import AsOf

PROFILE_COLUMNS = (
    "user_id",
    *acc.USER_FEATURES,
    *tx.TRANSACTION_FEATURES,
    "language",
    "city",
    "phone_model",
    "app_version",
)

# Column order of the profile kept for every user with a credit.
LEFT_PROFILE_COLUMNS = (
    "user_id",
    "amount_of_credits",
    "no_of_credits",
    "amount_of_debits",
    "no_of_debits",
    "amount_of_total_transactions",
    "no_of_transactions",
    "rating",
    "user_last_activity",
    "created_at",
    "days_since_signup",
    "language",
    "city",
    "phone_model",
    "app_version",
    "calculated_fields_median_gmv_per_month",
    "calculated_fields_median_trans_per_month",
    "calculated_fields_months_transacting",
)

SUBSET_COLUMNS = (
    "user_id",
    "amount_of_credits",
    "no_of_credits",
    "amount_of_debits",
    "amount_of_total_transactions",
    "no_of_transactions",
    "rating",
    "user_last_activity",
    "created_at",
)

MONTHLY_COLUMNS = (
    "calculated_fields_median_gmv_per_month",
    "calculated_fields_median_trans_per_month",
    "calculated_fields_months_transacting",
)


def _known_users(df: DataFrame) -> DataFrame:
    return df.where(F.col("user_id").isNotNull())


def user_profile(
    entries: DataFrame, accounts: DataFrame, events: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """The 19-column profile of users present in all three feeds.

    A user needs a credit and a debit, an account snapshot and an analytics
    event; NULL keys never join.
    """
    return _of_all_feeds(tx.transaction_features(entries), accounts, events, as_of)


def _of_all_feeds(money: DataFrame, accounts: DataFrame, events: DataFrame, as_of: AsOf) -> DataFrame:
    return joined_features(money, acc.user_features(accounts, as_of), dev.device_profile(events))


def joined_features(money: DataFrame, users: DataFrame, devices: DataFrame) -> DataFrame:
    """The profile of users who have transaction, account and device features."""
    devices = _known_users(devices)
    return users.join(money, "user_id").join(devices, "user_id").select(*PROFILE_COLUMNS)


def user_profile_left(
    entries: DataFrame, accounts: DataFrame, events: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """18 columns for every non-NULL user with a credit; absent features NULL.

    Debit columns and the monthly columns are NULL for a user without a
    debit, and the account and device columns for a user absent from those
    feeds.
    """
    summary = tx.transaction_summary(entries).where(
        F.col("user_id").isNotNull() & (F.col("no_of_credits") > 0)
    )
    has_debit = F.col("no_of_debits") > 0
    money = summary.select(
        "user_id",
        "amount_of_credits",
        "no_of_credits",
        "amount_of_debits",
        F.when(has_debit, F.col("no_of_debits")).alias("no_of_debits"),
        "amount_of_total_transactions",
        "no_of_transactions",
        *[F.when(has_debit, F.col(c)).alias(c) for c in MONTHLY_COLUMNS],
    )
    users = acc.user_features(accounts, as_of)
    devices = _known_users(dev.device_profile(events))
    joined = money.join(users, "user_id", "left").join(devices, "user_id", "left")
    return joined.select(*LEFT_PROFILE_COLUMNS)


def user_profile_subset(entries: DataFrame, accounts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Nine columns for users with a credit, a debit and an account snapshot."""
    money = tx.transaction_features(entries)
    users = acc.user_features(accounts, as_of)
    return money.join(users, "user_id").select(*SUBSET_COLUMNS)


def user_profile_credit_first(
    entries: DataFrame, accounts: DataFrame, events: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """The full profile's rows in the left-joined profile's 18-column order."""
    return user_profile(entries, accounts, events, as_of).select(*LEFT_PROFILE_COLUMNS)


def user_profile_calendar(
    entries: DataFrame, accounts: DataFrame, events: DataFrame, as_of: AsOf = None
) -> DataFrame:
    """The profile with its monthly columns computed over calendar months."""
    money = tx.calendar_summary(entries).where(tx.has_credit_and_debit())
    return _of_all_feeds(money, accounts, events, as_of)


def with_dotted_names(profile: DataFrame) -> DataFrame:
    """Rename the monthly columns to the published ``calculated_fields.`` names."""
    return profile.withColumnsRenamed(
        {k: v for k, v in tx.DOTTED_NAMES.items() if k in profile.columns}
    )


def without_dotted_names(profile: DataFrame) -> DataFrame:
    """Inverse of :func:`with_dotted_names`."""
    back = {v: k for k, v in tx.DOTTED_NAMES.items()}
    return profile.withColumnsRenamed({k: v for k, v in back.items() if k in profile.columns})
