"""Which debits paid which credits, oldest first.

Lay a customer's credits end to end in their order, and the debits likewise:
each entry then covers a stretch of the running total. A debit pays a credit
exactly where their stretches overlap, so matching is a matter of cutting both
lines at every end and reading off who covers each cut. No entry is compared
with another, and no queue is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timetext import date_literal, days_between, utc_date
from tallyspark.operators.accounts import AsOf
from tallyspark.operators.dealing import TASK, dealt, from_other_tasks

CUSTOMER = ["user_id", "customer_id"]


def settle_credits(entries: DataFrame, as_of: AsOf = None) -> DataFrame:
    """``user_id, customer_id, credit_id, debit_id, amount, days``: a row per credit and debit that meet.

    ``entries`` are staged current entries with decimal amounts. Those of type
    credit or debit with a user, a customer and an amount count; a negative
    amount is an entry of the other type. Both types queue by time (missing
    times last), then ``doc_id``, and debits pay credits in that order, each in
    full before the next. What is left of a credit has no ``debit_id``, what is
    left of a debit no ``credit_id``. ``days`` runs from the credit to the
    debit, or to ``as_of`` for what is unpaid.
    """
    kind, amount = F.col("data_transaction_type"), F.col("data_amount")
    queued = entries.where(kind.isin("credit", "debit") & (amount != 0)).select(
        F.col("data_user_id").alias("user_id"),
        F.col("data_customer_id").alias("customer_id"),
        ((kind == "credit") == (amount > 0)).alias("is_credit"),
        "timestamp",
        "doc_id",
        F.abs(amount).alias("amount"),
    )
    ends = _running_ends(queued.dropna(subset=CUSTOMER))
    entry = F.struct("doc_id", "timestamp")
    cuts = ends.groupBy(*CUSTOMER, "end").agg(F.max(F.when(F.col("is_credit"), entry)).alias("credit"), F.max(F.when(~F.col("is_credit"), entry)).alias("debit"))
    return _stretches(cuts).select(
        *CUSTOMER,
        F.col("credit.doc_id").alias("credit_id"),
        F.col("debit.doc_id").alias("debit_id"),
        F.col("amount").cast("decimal(18,2)").alias("amount"),
        _days(as_of).alias("days"),
    )


def _running_ends(queued: DataFrame) -> DataFrame:
    """Each entry with ``end``, the total of its queue up to and including it."""
    queue = [*CUSTOMER, "is_credit"]
    order = [F.col("timestamp").asc_nulls_last(), F.col("doc_id")]
    rows = dealt(queued, [*map(F.col, queue), *order])
    so_far = Window.partitionBy(*queue, TASK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("here", F.sum("amount").over(so_far))
    rows = from_other_tasks(rows, queue, [F.sum("amount").alias("held")], {"before": (F.sum("held"), True)})
    end = F.col("here").cast("decimal(38,2)") + F.coalesce("before", F.lit(0)).cast("decimal(38,2)")
    return rows.select(*queue, "timestamp", "doc_id", end.cast("decimal(38,2)").alias("end"))


def _stretches(cuts: DataFrame) -> DataFrame:
    """The stretch before each cut: its length, and the credit and debit that cover it.

    A stretch is covered by the entry that ends at the cut or, if none does,
    by the next one to end.
    """
    rows = dealt(cuts, [*map(F.col, CUSTOMER), F.col("end")])
    along = Window.partitionBy(*CUSTOMER, TASK).orderBy("end")
    ahead = along.rowsBetween(0, Window.unboundedFollowing)
    following = lambda name: F.first(name, ignorenulls=True)
    rows = rows.withColumns({"start": F.lag("end").over(along), **{n: following(n).over(ahead) for n in ("credit", "debit")}})
    # As the rows now carry the next entry of their task, the first row has the first one.
    held = [F.max("end").alias("last"), *[F.min_by(n, "end").alias(f"first_{n}") for n in ("credit", "debit")]]
    passed = {"earlier": (F.max("last"), True), **{f"next_{n}": (following(f"first_{n}"), False) for n in ("credit", "debit")}}
    rows = from_other_tasks(rows, CUSTOMER, held, passed)
    amount = F.col("end") - F.coalesce("start", "earlier", F.lit(0).cast("decimal(38,2)"))
    return rows.select(*CUSTOMER, amount.alias("amount"), *[F.coalesce(n, f"next_{n}").alias(n) for n in ("credit", "debit")])


def _days(as_of: AsOf) -> Column:
    until = F.when(F.col("debit").isNull(), date_literal(as_of)).otherwise(utc_date("debit.timestamp"))
    return days_between(utc_date("credit.timestamp"), until)
