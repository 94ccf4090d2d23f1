"""Per-user account features over staged account snapshots.

Input columns: ``user_id``, ``data_rating_stars``,
``data_user_last_activity__seconds`` and ``data_user_signup_date__seconds``.
Every snapshot counts, repeats included; a NULL user is one group. All
features of a user come from one ``groupBy(user).agg(...)``; the run's
``as_of`` instant is a literal, so every row and every action agree on it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timetext import (
    date_literal,
    days_between,
    epoch_seconds_to_timestamp,
    epoch_seconds_to_utc_date,
    timestamp_literal,
)

USER = "user_id"
STARS = "data_rating_stars"
ACTIVITY = "data_user_last_activity__seconds"
SIGNUP = "data_user_signup_date__seconds"

USER_FEATURES = (
    "rating",
    "user_last_activity",
    "days_since_last_activity",
    "days_since_signup",
    "created_at",
)

AsOf = datetime | str | None


def account_aggregates(rows: Column | None = None) -> list[Column]:
    """Aggregate expressions behind :func:`account_summary`.

    ``rows``, when given, limits the aggregates to the rows where it holds.
    """

    def only(name: str) -> Column:
        return F.col(name) if rows is None else F.when(rows, F.col(name))

    return [
        F.avg(only(STARS)).alias("rating"),
        F.max(only(ACTIVITY)).alias("_last_activity_seconds"),
        F.min(only(SIGNUP)).alias("earliest_signup"),
    ]


def finish_accounts(aggregated: DataFrame, as_of: AsOf) -> DataFrame:
    """Turn aggregated seconds into the user features, in their order."""
    return aggregated.select(USER, *account_columns(as_of))


def account_columns(as_of: AsOf) -> list[Column]:
    """The five user features, in their order, from the aggregate columns."""
    today = date_literal(as_of)
    last = F.col("_last_activity_seconds")
    return [
        F.col("rating"),
        epoch_seconds_to_timestamp(last).alias("user_last_activity"),
        days_between(epoch_seconds_to_utc_date(last), today).alias("days_since_last_activity"),
        days_between(epoch_seconds_to_utc_date("earliest_signup"), today).alias(
            "days_since_signup"
        ),
        timestamp_literal(as_of).alias("created_at"),
    ]


def account_summary(accounts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Rating, last activity, day counts and run stamp for every user key."""
    return finish_accounts(accounts.groupBy(USER).agg(*account_aggregates()), as_of)


def user_features(accounts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Account features of every non-NULL user of the account log."""
    return account_summary(accounts, as_of).where(F.col(USER).isNotNull())


def rating(accounts: DataFrame) -> DataFrame:
    """Mean of the non-NULL stars over all of a user's snapshots."""
    return accounts.groupBy(USER).agg(F.avg(STARS).alias("rating"))


def user_last_activity(accounts: DataFrame) -> DataFrame:
    """Latest activity per user, as an instant."""
    return accounts.groupBy(USER).agg(
        epoch_seconds_to_timestamp(F.max(ACTIVITY)).alias("user_last_activity")
    )


def earliest_signup(accounts: DataFrame) -> DataFrame:
    """Smallest signup epoch seconds per user."""
    return accounts.groupBy(USER).agg(F.min(SIGNUP).alias("earliest_signup"))


def distinct_users(accounts: DataFrame) -> DataFrame:
    """One row per distinct user key, exact text, NULL included."""
    return accounts.select(USER).distinct()


def days_since_last_activity(accounts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Calendar days from each user's last activity date to the as_of date."""
    return account_summary(accounts, as_of).select(USER, "days_since_last_activity")


def days_since_signup(accounts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Calendar days from each user's earliest signup date to the as_of date."""
    return account_summary(accounts, as_of).select(USER, "days_since_signup")


def created_at(accounts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Each distinct user stamped with the run's as_of instant."""
    return distinct_users(accounts).select(USER, timestamp_literal(as_of).alias("created_at"))
