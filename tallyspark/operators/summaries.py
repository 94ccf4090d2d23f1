"""Small monthly summaries that answer questions about months without their rows.

A summary has a bounded size however many rows it stands for, and two of them
merge. So late rows add a summary of their own to a month, and years or pairs of
months are answered from what is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timetext import calendar_month

#: A theta sketch keeps up to 2^15 hashes (256 KB), for a standard error of 0.6 % of the users in either month.
USERS_KEPT = 15
#: A KLL sketch of this size is off by less than 0.4 % of rank in 99 of 100 cases.
AMOUNTS_KEPT = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_users(activity: DataFrame) -> DataFrame:
    """``month, users``: a sketch of the users active in each month, from ``user_id, time`` rows."""
    dated = activity.where("user_id IS NOT NULL AND time IS NOT NULL")
    return dated.groupBy(calendar_month("time").alias("month")).agg(F.theta_sketch_agg("user_id", USERS_KEPT).alias("users"))


def retained_users(summaries: DataFrame) -> DataFrame:
    """``month, later_month, users``: about how many users were active in both, for every pair of months.

    ``summaries`` are rows of :func:`monthly_users`, several per month if rows came late.
    """
    months = summaries.groupBy("month").agg(F.theta_union_agg("users", USERS_KEPT).alias("users"))
    later = months.toDF("later_month", "later_users")
    # One row per calendar month on either side, whatever the number of users.
    pairs = months.join(F.broadcast(later), F.col("month") <= F.col("later_month"))
    return pairs.select("month", "later_month", F.theta_sketch_estimate(F.theta_intersection("users", "later_users")).cast("bigint").alias("users"))


def monthly_amounts(entries: DataFrame) -> DataFrame:
    """``transaction_type, month, amounts, sketch`` of the amounts of each type and month, from staged entries."""
    kind = F.col("data_transaction_type")
    known = entries.where(kind.isin("credit", "debit") & F.col("data_amount").isNotNull() & F.col("timestamp").isNotNull())
    amount = F.col("data_amount").cast("double")
    return known.groupBy(kind.alias("transaction_type"), calendar_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("amounts"), F.kll_sketch_agg_double(amount, AMOUNTS_KEPT).alias("sketch")
    )


def amount_quantiles(summaries: DataFrame) -> DataFrame:
    """``transaction_type, period, amounts`` and quantiles, per month (``YYYY-MM``) and year (``YYYY``).

    ``summaries`` are rows of :func:`monthly_amounts`, several per month if rows came late.
    """
    month = F.col("month").cast("string")
    periods: Column = F.explode(F.array(F.left(month, F.lit(7)), F.left(month, F.lit(4)))).alias("period")
    merged = summaries.select("transaction_type", periods, "amounts", "sketch").groupBy("transaction_type", "period")
    merged = merged.agg(F.sum("amounts").alias("amounts"), F.kll_merge_agg_double("sketch", AMOUNTS_KEPT).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    return merged.select("transaction_type", "period", "amounts", *quantiles)
