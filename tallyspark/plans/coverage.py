"""Which feeds know which users: the reasons why users are missing from the profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators import transactions as tx

FLAGS = ("has_credit", "has_debit", "has_snapshot", "has_event")


def profile_coverage(entries: DataFrame, accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Users, ledger entries and amounts per combination of what the users have.

    A user enters the profile with a credit, a debit, an account snapshot and
    an analytics event. Every known user id of the three feeds is counted.
    """
    no, yes = F.lit(False), F.lit(True)

    def seen(rows: DataFrame, user: str, flags: list, entry: int, amount) -> DataFrame:
        named = [flag.alias(name) for flag, name in zip(flags, FLAGS)]
        return rows.select(F.col(user).alias("user_id"), *named, F.lit(entry).alias("entry"), amount.alias("amount"))

    none = F.lit(None).cast("float")
    kinds = [F.coalesce(tx.is_kind(kind), no) for kind in (tx.CREDIT, tx.DEBIT)]
    rows = (
        seen(entries, tx.USER, [*kinds, no, no], 1, F.col(tx.AMOUNT))
        .unionByName(seen(accounts, "user_id", [no, no, yes, no], 0, none))
        .unionByName(seen(events, "user_id", [no, no, no, yes], 0, none))
    )
    users = rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        *[F.max(flag).alias(flag) for flag in FLAGS], F.sum("entry").alias("entries"), F.sum("amount").alias("amount")
    )
    return users.groupBy(*FLAGS).agg(
        F.count(F.lit(1)).alias("users"), F.sum("entries").alias("entries"), F.sum("amount").alias("amount")
    )
