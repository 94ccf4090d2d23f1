"""Per-user transaction features over staged ledger entries.

Input columns (as staged): ``data_user_id`` (the user), ``data_amount``
(32-bit float), ``data_transaction_type`` and ``timestamp``. Users match by
exact text and a NULL user is one group, as ``GROUP BY`` treats it.

Monthly features bucket entries by month of year (1-12, ignoring the year)
with a thirteenth bucket for entries without a time. Batch queries aggregate
per user and bucket, then per user. Because the bucket set is fixed, the
streaming job can instead keep every feature of a user in one aggregate
(:func:`transaction_aggregates`): each bucket is a trio of conditional
aggregates and the medians are read off a sorted 13-element array, since a
stream cannot chain two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tallyspark.functions.timetext import calendar_month, month_of_year

USER = "data_user_id"
AMOUNT = "data_amount"
KIND = "data_transaction_type"
TIME = "timestamp"

CREDIT = "credit"
DEBIT = "debit"

# Month-of-year buckets: 1..12, then the bucket of entries with no time.
MONTH_BUCKETS = tuple(range(1, 13)) + (None,)

TRANSACTION_FEATURES = (
    "amount_of_credits",
    "amount_of_debits",
    "no_of_credits",
    "no_of_debits",
    "amount_of_total_transactions",
    "no_of_transactions",
    "calculated_fields_median_gmv_per_month",
    "calculated_fields_median_trans_per_month",
    "calculated_fields_months_transacting",
)

# Output names used when the table is written: the source names these three
# with a literal dot after ``calculated_fields`` (they are not struct fields).
DOTTED_NAMES = {
    "calculated_fields_median_gmv_per_month": "calculated_fields.median_gmv_per_month",
    "calculated_fields_median_trans_per_month": "calculated_fields.median_trans_per_month",
    "calculated_fields_months_transacting": "calculated_fields.months_transacting",
}


def is_kind(kind: str) -> Column:
    """Exact type match: ``Credit``, `` debit`` and NULL never match."""
    return F.col(KIND) == F.lit(kind)


def lower_median(values: Column) -> Column:
    """Lower median of an array: position ceil(k/2) of k ascending values.

    NULL elements are skipped; an array with no values gives NULL.
    """
    kept = F.array_sort(F.filter(values, lambda v: v.isNotNull()))
    k = F.size(kept)
    return F.when(k > 0, F.element_at(kept, ((k + 1) / 2).cast("int")))


# Per-row helper columns the aggregates read: the entry's month bucket
# (1-12, 13 for no time, NULL for rows of other feeds) and its amount.
BUCKET = "_month_bucket"


def with_bucket(entries: DataFrame, rows: Column | None = None) -> DataFrame:
    """Add the month-of-year bucket each entry counts in, computed once per row."""
    bucket = F.coalesce(month_of_year(F.col(TIME)), F.lit(len(MONTH_BUCKETS)))
    if rows is not None:
        bucket = F.when(rows, bucket)
    return entries.withColumn(BUCKET, bucket)


def _bucket_aggregates() -> list[Column]:
    aggs = []
    for i in range(len(MONTH_BUCKETS)):
        hit = F.col(BUCKET) == F.lit(i + 1)
        aggs += [
            F.count_if(hit).alias(f"_rows_{i}"),
            F.sum(F.when(hit, F.col(AMOUNT))).alias(f"_gmv_{i}"),
            F.count(F.when(hit, F.col(AMOUNT))).alias(f"_trans_{i}"),
        ]
    return aggs


def _bucket_medians() -> list[Column]:
    """Median gmv and median count over the buckets that hold an entry."""
    present = [F.col(f"_rows_{i}") > 0 for i in range(len(MONTH_BUCKETS))]
    gmv = F.array(*[F.when(p, F.col(f"_gmv_{i}")) for i, p in enumerate(present)])
    trans = F.array(*[F.when(p, F.col(f"_trans_{i}")) for i, p in enumerate(present)])
    return [
        lower_median(gmv).alias("calculated_fields_median_gmv_per_month"),
        lower_median(trans).alias("calculated_fields_median_trans_per_month"),
    ]


def transaction_aggregates(rows: Column | None = None) -> list[Column]:
    """The aggregate expressions behind :func:`transaction_summary`.

    They read the column :func:`with_bucket` adds. ``rows``, when given,
    limits every aggregate to the rows where it holds, so these can share one
    ``groupBy`` with other feeds' aggregates (pass the same ``rows`` to
    :func:`with_bucket`).
    """
    keep = rows if rows is not None else F.lit(True)
    credit, debit = keep & is_kind(CREDIT), keep & is_kind(DEBIT)
    return [
        F.sum(F.when(credit, F.col(AMOUNT))).alias("amount_of_credits"),
        F.sum(F.when(debit, F.col(AMOUNT))).alias("amount_of_debits"),
        F.count_if(credit).alias("no_of_credits"),
        F.count_if(debit).alias("no_of_debits"),
        F.sum(F.when(keep, F.col(AMOUNT))).alias("amount_of_total_transactions"),
        F.count_if(keep).alias("no_of_transactions"),
        F.count(F.when(keep, F.col(TIME))).alias("calculated_fields_months_transacting"),
        *_bucket_aggregates(),
    ]


def summary_columns() -> list[Column]:
    """The nine features, in their order, from the aggregate columns."""
    return [
        *[F.col(c) for c in TRANSACTION_FEATURES[:6]],
        *_bucket_medians(),
        F.col("calculated_fields_months_transacting"),
    ]


def finish_summary(aggregated: DataFrame, user: str = "user_id") -> DataFrame:
    """Turn the aggregate columns into the nine features, in their order."""
    return aggregated.select(user, *summary_columns())


def month_aggregates(rows: Column | None = None) -> list[Column]:
    """Sums and counts of a user's month, enough for all features of the user.

    ``rows`` marks the entries where other rows, which have no amount, type
    or time, share the group.
    """
    credit, debit = is_kind(CREDIT), is_kind(DEBIT)
    return [
        F.sum(F.when(credit, F.col(AMOUNT))).alias("credits"),
        F.sum(F.when(debit, F.col(AMOUNT))).alias("debits"),
        F.count_if(credit).alias("n_credits"),
        F.count_if(debit).alias("n_debits"),
        F.sum(AMOUNT).alias("gmv"),
        F.count_if(F.lit(True) if rows is None else rows).alias("n_rows"),
        F.count(TIME).alias("n_timed"),
        F.count(AMOUNT).alias("trans"),
    ]


def per_month(entries: DataFrame, month: Column, *keys: str) -> DataFrame:
    """The :func:`month_aggregates` of each user, ``month`` and ``keys``."""
    return entries.groupBy(F.col(USER).alias("user_id"), month.alias("month"), *keys).agg(*month_aggregates())


def _median(value: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")


# The six sums and counts of a user, and the column of :func:`per_month` each adds up.
_MONTH_TOTALS = {
    "amount_of_credits": "credits",
    "amount_of_debits": "debits",
    "no_of_credits": "n_credits",
    "no_of_debits": "n_debits",
    "amount_of_total_transactions": "gmv",
    "no_of_transactions": "n_rows",
}


def month_totals() -> list[Column]:
    """The six sums and counts of a user, from the rows of :func:`per_month`."""
    return [F.sum(column).alias(name) for name, column in _MONTH_TOTALS.items()]


def month_medians() -> list[Column]:
    """The three monthly features of a user over months of the year."""
    return [
        _median("gmv").alias("calculated_fields_median_gmv_per_month"),
        _median("trans").cast("bigint").alias("calculated_fields_median_trans_per_month"),
        F.sum("n_timed").alias("calculated_fields_months_transacting"),
    ]


def running_totals(so_far: WindowSpec) -> list[Column]:
    """The features of a user over the :func:`per_month` rows ``so_far``, the medians as a total per month of the year."""
    totals = _MONTH_TOTALS | {"calculated_fields_months_transacting": "n_timed"}
    months = [
        F.sum(F.when(F.col("month").eqNullSafe(month), F.col(value))).over(so_far).alias(f"_{value}_{i}")
        for value in ("gmv", "trans")
        for i, month in enumerate(MONTH_BUCKETS)
    ]
    return [*[F.sum(column).over(so_far).alias(name) for name, column in totals.items()], *months]


def running_medians() -> list[Column]:
    """The two monthly medians from the columns of :func:`running_totals`."""
    return [
        lower_median(F.array(*[f"_{value}_{i}" for i in range(len(MONTH_BUCKETS))])).alias(f"calculated_fields_median_{value}_per_month")
        for value in ("gmv", "trans")
    ]


def transaction_summary(entries: DataFrame) -> DataFrame:
    """All nine transaction features for every user with an entry.

    ``months_transacting`` counts entries that have a time, not distinct
    months; totals cover every type and add debits rather than net them.

    Two aggregates: per user and month bucket (the map side collapses a
    heavy user to at most 13 rows per task), then per user, where sums add
    up and the medians are exact discrete percentiles over at most 13
    values. The second shuffle moves at most 13 small rows per user.
    """
    months = per_month(entries, month_of_year(F.col(TIME)))
    return months.groupBy("user_id").agg(*month_totals(), *month_medians())


def calendar_medians() -> list[Column]:
    """The three monthly features of a user over calendar months; the month NULL doesn't count."""
    dated = "CASE WHEN month IS NOT NULL THEN {} END"
    return [
        _median(dated.format("gmv")).alias("calculated_fields_median_gmv_per_month"),
        _median(dated.format("trans")).cast("bigint").alias("calculated_fields_median_trans_per_month"),
        F.count("month").alias("calculated_fields_months_transacting"),
    ]


def has_dated_entry() -> Column:
    """A user with an entry in some calendar month."""
    return F.col("calculated_fields_months_transacting") > 0


def calendar_summary(entries: DataFrame) -> DataFrame:
    """The nine features of every user with a timed entry, the monthly ones over calendar months.

    Entries without a time count in the totals only.
    """
    months = per_month(entries, calendar_month(F.col(TIME)))
    return months.groupBy("user_id").agg(*month_totals(), *calendar_medians()).where(has_dated_entry())


def has_credit_and_debit() -> Column:
    """A known user with at least one credit and one debit."""
    return F.col("user_id").isNotNull() & (F.col("no_of_credits") > 0) & (F.col("no_of_debits") > 0)


def transaction_features(entries: DataFrame) -> DataFrame:
    """Features of non-NULL users with at least one credit and one debit."""
    return transaction_summary(entries).where(has_credit_and_debit())


def _kind_total(entries: DataFrame, kind: str, name: str) -> DataFrame:
    return (
        entries.where(is_kind(kind))
        .groupBy(F.col(USER).alias("user_id"))
        .agg(F.sum(AMOUNT).alias(name))
    )


def _kind_count(entries: DataFrame, kind: str, name: str) -> DataFrame:
    return (
        entries.where(is_kind(kind))
        .groupBy(F.col(USER).alias("user_id"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def amount_of_credits(entries: DataFrame) -> DataFrame:
    """Sum of credit amounts per user with a credit (NULL if all are NULL)."""
    return _kind_total(entries, CREDIT, "amount_of_credits")


def amount_of_debits(entries: DataFrame) -> DataFrame:
    """Sum of debit amounts per user with a debit (NULL if all are NULL)."""
    return _kind_total(entries, DEBIT, "amount_of_debits")


def no_of_credits(entries: DataFrame) -> DataFrame:
    """Number of credit rows per user, NULL amounts included."""
    return _kind_count(entries, CREDIT, "no_of_credits")


def no_of_debits(entries: DataFrame) -> DataFrame:
    """Number of debit rows per user, NULL amounts included."""
    return _kind_count(entries, DEBIT, "no_of_debits")


def amount_of_total_transactions(entries: DataFrame) -> DataFrame:
    """Gross sum of amounts over every type per user."""
    return entries.groupBy(F.col(USER).alias("user_id")).agg(
        F.sum(AMOUNT).alias("amount_of_total_transactions")
    )


def no_of_transactions(entries: DataFrame) -> DataFrame:
    """Number of rows of every type per user."""
    return entries.groupBy(F.col(USER).alias("user_id")).agg(
        F.count(F.lit(1)).alias("no_of_transactions")
    )


def months_transacting(entries: DataFrame) -> DataFrame:
    """Number of entries with a time per user (rows, not distinct months)."""
    return entries.groupBy(F.col(USER).alias("user_id")).agg(
        F.count(TIME).alias("months_transacting")
    )


def monthly_buckets(entries: DataFrame) -> DataFrame:
    """Per user and month-of-year bucket: ``gmv`` and ``trans``.

    ``gmv`` is the sum of amounts (NULL when all are NULL) and ``trans`` the
    number of non-NULL amounts. Entries without a time form month NULL.
    """
    return entries.groupBy(
        F.col(USER).alias("user_id"), month_of_year(F.col(TIME)).alias("month")
    ).agg(F.sum(AMOUNT).alias("gmv"), F.count(AMOUNT).alias("trans"))


def monthly_gmv(entries: DataFrame) -> DataFrame:
    """Sum of amounts per user and month of year."""
    return monthly_buckets(entries).select("user_id", "month", "gmv")


def monthly_trans(entries: DataFrame) -> DataFrame:
    """Number of entries with an amount per user and month of year."""
    return monthly_buckets(entries).select("user_id", "month", "trans")


def median_gmv_per_month(entries: DataFrame) -> DataFrame:
    """Lower median of each user's monthly gmv values (month of year)."""
    return transaction_summary(entries).select(
        "user_id", F.col("calculated_fields_median_gmv_per_month").alias("median_gmv_per_month")
    )


def median_trans_per_month(entries: DataFrame) -> DataFrame:
    """Lower median of each user's monthly entry counts (month of year)."""
    return transaction_summary(entries).select(
        "user_id",
        F.col("calculated_fields_median_trans_per_month").alias("median_trans_per_month"),
    )


def calendar_month_features(entries: DataFrame) -> DataFrame:
    """Monthly medians and months transacting over calendar months.

    Buckets are (year, month) of the UTC time; entries without a time are
    skipped. The number of buckets is open-ended here, so this is a
    two-level aggregate: per user and month, then per user with exact
    discrete percentiles (the lower median).
    """
    per_month = (
        entries.where(F.col(TIME).isNotNull())
        .groupBy(F.col(USER).alias("user_id"), calendar_month(F.col(TIME)).alias("month"))
        .agg(F.sum(AMOUNT).alias("gmv"), F.count(AMOUNT).alias("trans"))
    )
    return per_month.groupBy("user_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gmv)").alias("median_gmv_per_month"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY trans)")
        .cast("bigint")
        .alias("median_trans_per_month"),
        F.count(F.lit(1)).alias("months_transacting"),
    )
