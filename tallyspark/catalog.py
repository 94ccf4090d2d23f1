"""Named queries over a folder that holds the three feed exports.

Every function here takes a session and the folder of one nightly extract
(``ledger_feed.parquet``, ``account_log.parquet``, ``app_analytics.parquet``)
and returns a DataFrame over the whole feeds. They are thin: the work lives
in :mod:`tallyspark.operators` and :mod:`tallyspark.plans`.

Queries that stamp rows with the run time use :data:`EXTRACT_AS_OF`, the
midnight that closes the extract, so their results are repeatable; pass
``as_of`` to use another instant.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.jsontext import with_decoded
from tallyspark.functions.timetext import (
    epoch_seconds_to_timestamp,
    epoch_seconds_to_utc_date,
    month_of_year as month_of_year_fn,
    parse_feed_time,
)
from tallyspark.operators import accounts as acc
from tallyspark.operators import discovery as disc
from tallyspark.operators import projection as proj
from tallyspark.operators import devices as dev
from tallyspark.operators import summaries
from tallyspark.operators import transactions as tx
from tallyspark.operators.account_history import account_history as account_periods
from tallyspark.operators.current_ledger import current_rows
from tallyspark.operators.current_ledger import customer_balances as balances
from tallyspark.operators.entry_context import entries_in_context
from tallyspark.operators.settlement import settle_credits
from tallyspark.operators.turnover_breaks import turnover_breaks
from tallyspark.plans import coverage, jobs, month_ends, quality, staging
from tallyspark.plans import profile as prof
from tallyspark.plans.user_tables import rows_per_user, store_by_user
from tallyspark.session import ensure_checkpoint_dir, job_folder, run_folder
from tallyspark.streaming import activity
from tallyspark.streaming import jobs as streams
from tallyspark.operators.normalize import normalize_json
from tallyspark.operators.normalize import normalize_tolerant as normalize_tolerant_steps
from tallyspark.sources.feeds import (
    ACCOUNT_DATA_SCHEMA,
    ACCOUNTS,
    ANALYTICS,
    FEEDS,
    LEDGER,
    LEDGER_DATA_SCHEMA,
    META_SCHEMA,
    feed_path,
    read_feed,
)
from tallyspark.sources.files import read_parquet, replace_parquet

EXTRACT_AS_OF = "2022-06-01 00:00:00"

# The midnights that close the months of the feeds' time span.
MONTH_ENDS = [f"{2020 + m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in range(1, 30)]


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, LEDGER)


def _accounts_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, ACCOUNTS)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, ANALYTICS)


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return staging.ledger_entries(_ledger(spark, folder))


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return staging.account_fields(_accounts_raw(spark, folder))


# --- staging -----------------------------------------------------------------


def _staged(spark: SparkSession, job: str, folder: str, feed: str) -> DataFrame:
    """Replace the job's staged table of a feed, and that of its malformed rows; read the first."""
    out = job_folder(spark, job, folder)
    jobs.write_staged(feed, read_feed(spark, folder, feed), f"{out}/staged", f"{out}/malformed")
    return read_parquet(spark, f"{out}/staged")


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as a flat, typed table, one row per feed row."""
    return _staged(spark, "stage-transactions", folder, LEDGER)


def stage_users(spark: SparkSession, folder: str) -> DataFrame:
    """The account log as a flat, typed table, one row per snapshot."""
    return _staged(spark, "stage-users", folder, ACCOUNTS)


def stage_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The analytics feed, unchanged."""
    return _staged(spark, "stage-analytics", folder, ANALYTICS)


# --- transaction features ----------------------------------------------------


def amount_of_credits(spark: SparkSession, folder: str) -> DataFrame:
    return tx.amount_of_credits(_entries(spark, folder))


def amount_of_debits(spark: SparkSession, folder: str) -> DataFrame:
    return tx.amount_of_debits(_entries(spark, folder))


def no_of_credits(spark: SparkSession, folder: str) -> DataFrame:
    return tx.no_of_credits(_entries(spark, folder))


def no_of_debits(spark: SparkSession, folder: str) -> DataFrame:
    return tx.no_of_debits(_entries(spark, folder))


def amount_of_total_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return tx.amount_of_total_transactions(_entries(spark, folder))


def no_of_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return tx.no_of_transactions(_entries(spark, folder))


def monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    return tx.monthly_gmv(_entries(spark, folder))


def monthly_trans(spark: SparkSession, folder: str) -> DataFrame:
    return tx.monthly_trans(_entries(spark, folder))


def median_gmv_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return tx.median_gmv_per_month(_entries(spark, folder))


def median_trans_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return tx.median_trans_per_month(_entries(spark, folder))


def months_transacting(spark: SparkSession, folder: str) -> DataFrame:
    return tx.months_transacting(_entries(spark, folder))


def transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    return tx.transaction_features(_entries(spark, folder))


def calendar_month_features(spark: SparkSession, folder: str) -> DataFrame:
    return tx.calendar_month_features(_entries(spark, folder))


def month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's time and its month of year in UTC."""
    staged = _ledger(spark, folder).select("doc_id", parse_feed_time("timestamp").alias("timestamp"))
    return staged.withColumn("month", month_of_year_fn("timestamp"))


# --- account features --------------------------------------------------------


def rating(spark: SparkSession, folder: str) -> DataFrame:
    return acc.rating(_accounts(spark, folder))


def user_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    return acc.user_last_activity(_accounts(spark, folder))


def earliest_signup(spark: SparkSession, folder: str) -> DataFrame:
    return acc.earliest_signup(_accounts(spark, folder))


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return acc.distinct_users(_accounts(spark, folder))


def days_since_last_activity(
    spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF
) -> DataFrame:
    return acc.days_since_last_activity(_accounts(spark, folder), as_of)


def days_since_signup(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    return acc.days_since_signup(_accounts(spark, folder), as_of)


def created_at(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    return acc.created_at(_accounts(spark, folder), as_of)


def user_features(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    return acc.user_features(_accounts(spark, folder), as_of)


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's last-activity seconds as an instant."""
    return _accounts(spark, folder).select(
        "doc_id", epoch_seconds_to_timestamp(acc.ACTIVITY).alias("user_last_activity")
    )


def epoch_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's signup seconds as a UTC calendar date."""
    return _accounts(spark, folder).select(
        "doc_id", epoch_seconds_to_utc_date(acc.SIGNUP).alias("signup_date")
    )


# --- device features ---------------------------------------------------------


def device_profile(spark: SparkSession, folder: str) -> DataFrame:
    return dev.device_profile(_events(spark, folder))


# --- profiles ----------------------------------------------------------------


def user_profile(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    """The 19-column profile of users present in all three feeds."""
    return prof.user_profile(
        _entries(spark, folder), _accounts(spark, folder), _events(spark, folder), as_of
    )


def user_profile_left(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    return prof.user_profile_left(
        _entries(spark, folder), _accounts(spark, folder), _events(spark, folder), as_of
    )


def user_profile_subset(
    spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF
) -> DataFrame:
    return prof.user_profile_subset(_entries(spark, folder), _accounts(spark, folder), as_of)


def user_profile_credit_first(
    spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF
) -> DataFrame:
    return prof.user_profile_credit_first(
        _entries(spark, folder), _accounts(spark, folder), _events(spark, folder), as_of
    )


def user_profile_calendar(
    spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF
) -> DataFrame:
    return prof.user_profile_calendar(
        _entries(spark, folder), _accounts(spark, folder), _events(spark, folder), as_of
    )



# --- normalisation and projections ---------------------------------------------


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger cells decoded to one column per key path; amount kept as text."""
    return staging.decode_ledger(_ledger(spark, folder)).drop("timestamp")


def json_decode_nested(spark: SparkSession, folder: str) -> DataFrame:
    """JSON text inside decoded ledger JSON decoded once more (depth two)."""
    decoded = staging.decode_ledger(_ledger(spark, folder), leaves=("data_meta",))
    nested = with_decoded(decoded, "data_meta", META_SCHEMA, "meta")
    return nested.select(
        "doc_id", F.col("meta.sync").alias("data_meta_sync"), F.col("meta.retries").alias("data_meta_retries")
    )


def flatten_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Account snapshots flattened to one column per leaf, named by key path."""
    return staging.flatten_accounts(_accounts_raw(spark, folder))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened account log without its five leftover columns."""
    return proj.drop_columns(flatten_nested(spark, folder), staging.ACCOUNT_LEFTOVER_COLUMNS)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds' user keys under the one name ``user_id``."""
    accounts = normalize_json(
        _accounts_raw(spark, folder), "data", ACCOUNT_DATA_SCHEMA, leaves=("data_id",)
    )
    ledger = staging.decode_ledger(_ledger(spark, folder), leaves=("data_user_id",))
    return (
        proj.rename_columns(accounts, {"data_id": "user_id"})
        .select(F.lit(ACCOUNTS).alias("source"), "doc_id", "user_id")
        .unionByName(
            proj.rename_columns(ledger, {"data_user_id": "user_id"}).select(
                F.lit(LEDGER).alias("source"), "doc_id", "user_id"
            )
        )
    )


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger time and amount cast in place; values that do not convert are NULL."""
    decoded = normalize_json(_ledger(spark, folder), "data", LEDGER_DATA_SCHEMA, leaves=("data_amount",))
    casts = {"timestamp": "timestamp", "data_amount": "float"}
    return proj.cast_columns(decoded, casts).select("doc_id", "timestamp", "data_amount")


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The three ledger fields the transaction features use."""
    staged = staging.stage_ledger(_ledger(spark, folder), leaves=staging.ENTRY_FIELDS)
    return proj.select_columns(
        staged,
        [F.col("data_user_id").alias("user_id"), "data_amount", "data_transaction_type"],
    )


def filter_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries whose type is exactly credit or debit."""
    staged = staging.stage_ledger(_ledger(spark, folder), leaves=staging.ENTRY_FIELDS)
    kept = proj.filter_by_type(staged)
    return kept.select(
        "doc_id", F.col("data_user_id").alias("user_id"), "data_amount", "data_transaction_type"
    )


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Any 20 rows of the raw ledger."""
    return proj.preview(_ledger(spark, folder), 20)


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger export read back as stored."""
    return read_parquet(spark, feed_path(folder, LEDGER))


def normalize_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows through a chain of steps, malformed cells kept with raw text."""
    steps = [
        lambda df: normalize_json(
            df,
            "data",
            LEDGER_DATA_SCHEMA,
            leaves=("data_user_id", "data_transaction_type"),
            bad_data="bad_data",
        ),
        lambda df: df.select("doc_id", "data_user_id", "data_transaction_type", "bad_data"),
    ]
    return normalize_tolerant_steps(_ledger(spark, folder), steps)


def schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Flat columns and types found in the ledger's JSON cells, every row read."""
    return disc.discover_json_schema(_ledger(spark, folder), "data")


def schema_discovery_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Flat columns and types of the account log's JSON from a 40% sample."""
    return disc.discover_json_schema_sampled(_accounts_raw(spark, folder), fraction=0.4)


def json_scalar_typing(spark: SparkSession, folder: str) -> DataFrame:
    """The type each analytics column gets from the JSON scalars it holds."""
    return disc.scalar_type_table(_events(spark, folder))


# --- jobs and checks ---------------------------------------------------------


def extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the three feeds, replacing the last run's tables; report rows written per table."""
    result = jobs.extract(spark, folder, job_folder(spark, "extract", folder))
    return jobs.extract_report(spark, result)


def transform_job(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    """Extract, then write the profile table from the staged tables; read it back.

    The written table carries the dotted ``calculated_fields.`` names; the
    returned rows use underscores like the other profile queries.
    """
    out = job_folder(spark, "transform", folder)
    extracted = jobs.extract(spark, folder, out)
    path = jobs.transform(spark, extracted.folder, out, as_of)
    return prof.without_dotted_names(read_parquet(spark, path))


def profile_from_csv(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    """The profile from the three CSV exports in ``folder``, by way of staged tables."""
    out = job_folder(spark, "profile-from-csv", folder)
    extracted = jobs.extract(spark, folder, out, jobs.read_csv_feed)
    return prof.without_dotted_names(read_parquet(spark, jobs.transform(spark, extracted.folder, out, as_of)))


def extract_discovered(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds staged by the columns and types found in them, and a list of those columns."""
    events = _events(spark, folder)
    feeds = {
        "transaction": _ledger(spark, folder),
        "user": _accounts_raw(spark, folder),
        # CSV exports hold the event's id as text.
        "analytics": events.withColumn("event_id", F.col("event_id").cast("string")),
    }
    return jobs.extract_discovered(
        feeds,
        job_folder(spark, "extract-discovered", folder),
        casts={"timestamp": "timestamp", "event_timestamp": "timestamp", "data_amount": "decimal(18,2)"},
        keep_text=["doc_id", "user_id", "event_id", "app_version"],
        renames={"data_id": "user_id"},
        drops=staging.ACCOUNT_LEFTOVER_COLUMNS,
    )


def ledger_current(spark: SparkSession, folder: str) -> DataFrame:
    """The staged ledger with one row per document, repeats and corrections settled."""
    return _replaced(spark, "ledger-current", folder, staging.stage_ledger(current_rows(_ledger(spark, folder))))


def _money_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The current ledger's entries with their customers and exact amounts."""
    fields = (*staging.ENTRY_FIELDS, "data_customer_id")
    return staging.stage_ledger(current_rows(_ledger(spark, folder)), leaves=fields, amount_type="decimal(18,2)")


def customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What stands open between each user and each of their customers, to the cent."""
    return balances(_money_entries(spark, folder))


def credit_settlement(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    """Which of a customer's debits paid which credits, and how long what is unpaid has stood."""
    return settle_credits(_money_entries(spark, folder), as_of)


def tables_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each user has in the staged tables, which are stored by user."""
    out = job_folder(spark, "tables-by-user", folder)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = {
        "entries": (staging.stage_ledger(_ledger(spark, folder)), "data_user_id"),
        "snapshots": (staging.stage_accounts(_accounts_raw(spark, folder)), "user_id"),
        "events": (staging.stage_analytics(_events(spark, folder)), "user_id"),
    }
    return rows_per_user({name: (store_by_user(table, user, f"{out}/{name}", buckets), user) for name, (table, user) in staged.items()})


def _replaced(spark: SparkSession, job: str, folder: str, table: DataFrame) -> DataFrame:
    """Replace the job's table for this folder with ``table`` and read it."""
    path = job_folder(spark, job, folder)
    replace_parquet(table, path)
    return read_parquet(spark, path)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """About how many users were active in both of any two months, from a stored summary per month."""
    entries = _entries(spark, folder).select(F.col(tx.USER).alias("user_id"), F.col(tx.TIME).alias("time"))
    activity = entries.union(_events(spark, folder).select("user_id", parse_feed_time("event_timestamp").alias("time")))
    return summaries.retained_users(_replaced(spark, "monthly-users", folder, summaries.monthly_users(activity)))


def amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """How credit and debit amounts are spread per month and year, from a stored summary per type and month."""
    entries = staging.ledger_entries(current_rows(_ledger(spark, folder)))
    return summaries.amount_quantiles(_replaced(spark, "monthly-amounts", folder, summaries.monthly_amounts(entries)))


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which account details held from when to when, per user."""
    raw = _accounts_raw(spark, folder)
    return account_periods(staging.stage_accounts(raw.withColumn("raw", F.col("data"))).withColumnRenamed("raw", "data"))


def ledger_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """The current ledger with the account details and device each user had at the time of the entry."""
    entries = staging.stage_ledger(current_rows(_ledger(spark, folder)), leaves=staging.ENTRY_FIELDS)
    table = entries_in_context(entries, account_history(spark, folder), _events(spark, folder))
    return _replaced(spark, "ledger-in-context", folder, table)


def gmv_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The months from January 2020 to May 2022 in which a user's turnover moved to a new level."""
    entries = staging.ledger_entries(current_rows(_ledger(spark, folder)))
    return turnover_breaks(entries, date(2020, 1, 1), date(2022, 5, 1))


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many users, entries and how much money lack what the profile needs."""
    return coverage.profile_coverage(_entries(spark, folder), _accounts(spark, folder), _events(spark, folder))


def profile_month_ends(spark: SparkSession, folder: str) -> DataFrame:
    """The profile at every month end from January 2020 to May 2022."""
    return month_ends.profiles_as_of(
        _entries(spark, folder), _accounts(spark, folder), _events(spark, folder), MONTH_ENDS
    )


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each basic rule, per feed and rule; the rows themselves go to a quarantine table."""
    path = job_folder(spark, "feed-quality-report", folder) + "/quarantine"
    replace_parquet(feed_quarantine(spark, folder), path)
    broken = read_parquet(spark, path).select("feed", F.explode("broken_rules").alias("rule"))
    return quality.with_unbroken_rules(broken.groupBy("feed", "rule").agg(F.count(F.lit(1)).alias("rows")), quality.FEEDS_CHECKED)


# --- streams -----------------------------------------------------------------
#
# Each runs its streaming job over the feed as it stands, in a new run folder,
# until every row has been read, and returns the table the job maintains.


def _stream_folder(spark: SparkSession, job: str) -> str:
    ensure_checkpoint_dir(spark)
    return run_folder(spark, job)


def _feed_stream(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return streams.read_feed_stream(spark, feed_path(folder, feed), feed)


def _kept_up_to_date(spark: SparkSession, job: str, features: streams.FeatureStream) -> DataFrame:
    """The features' table once the stream has read everything there is."""
    root = _stream_folder(spark, job)
    streams.run_to_end(features.start(f"{root}/table", f"{root}/checkpoint"))
    return features.table(f"{root}/table").read()


def stream_stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The staged ledger, appended to as entries arrive; malformed cells go to a table beside it."""
    root = _stream_folder(spark, "stream-stage-transactions")
    ledger = _feed_stream(spark, folder, LEDGER)
    running = [
        streams.stage_ledger_stream(ledger, f"{root}/staged", f"{root}/checkpoint-staged"),
        streams.quarantine_stream(ledger, f"{root}/malformed", f"{root}/checkpoint-malformed"),
    ]
    for query in running:
        streams.run_to_end(query)
    return spark.read.parquet(f"{root}/staged")


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries with a malformed JSON cell, set aside as they arrive."""
    root = _stream_folder(spark, "stream-quarantine")
    ledger = _feed_stream(spark, folder, LEDGER)
    streams.run_to_end(streams.quarantine_stream(ledger, f"{root}/malformed", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/malformed")


def stream_transaction_features(spark: SparkSession, folder: str) -> DataFrame:
    features = streams.transaction_features_stream(_feed_stream(spark, folder, LEDGER))
    return _kept_up_to_date(spark, "stream-transaction-features", features)


def stream_monthly_gmv(spark: SparkSession, folder: str) -> DataFrame:
    features = streams.monthly_gmv_stream(_feed_stream(spark, folder, LEDGER))
    return _kept_up_to_date(spark, "stream-monthly-gmv", features)


def stream_user_activity(
    spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF
) -> DataFrame:
    features = streams.user_activity_stream(_feed_stream(spark, folder, ACCOUNTS), as_of)
    return _kept_up_to_date(spark, "stream-user-activity", features)


def stream_device_profile(spark: SparkSession, folder: str) -> DataFrame:
    features = streams.device_profile_stream(_feed_stream(spark, folder, ANALYTICS))
    return _kept_up_to_date(spark, "stream-device-profile", features)


def stream_user_profile(
    spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF
) -> DataFrame:
    union = streams.profile_union(*[_feed_stream(spark, folder, feed) for feed in FEEDS])
    return _kept_up_to_date(spark, "stream-user-profile", streams.user_profile_stream(union, as_of))


def stream_user_profile_calendar(
    spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF
) -> DataFrame:
    """The profile over calendar months, kept up to date from the three feeds."""
    union = streams.profile_union(*[_feed_stream(spark, folder, feed) for feed in FEEDS])
    return _kept_up_to_date(spark, "stream-user-profile-calendar", streams.calendar_profile_stream(union, as_of))


def stream_feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report, kept up to date as rows arrive in the three feeds."""
    report = streams.quality_stream({feed: _feed_stream(spark, folder, feed) for feed in FEEDS})
    return quality.with_unbroken_rules(_kept_up_to_date(spark, "stream-feed-quality-report", report), FEEDS)


def app_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits to the app, kept up to date as events arrive."""
    slots = activity.session_stream(_feed_stream(spark, folder, ANALYTICS))
    return activity.sessions(_kept_up_to_date(spark, "app-sessions", slots))


def inactive_users(spark: SparkSession, folder: str, as_of: acc.AsOf = EXTRACT_AS_OF) -> DataFrame:
    """Users who fell silent for 30 days, and when they returned, from the ledger and the app's events."""
    slots = activity.activity_stream(_feed_stream(spark, folder, LEDGER), _feed_stream(spark, folder, ANALYTICS))
    return activity.inactive_spells(_kept_up_to_date(spark, "inactive-users", slots), as_of)


def entries_after_events(spark: SparkSession, folder: str) -> DataFrame:
    """What each user did in the app in the ten minutes before each ledger entry."""
    steps = activity.entry_steps_stream(_feed_stream(spark, folder, LEDGER), _feed_stream(spark, folder, ANALYTICS))
    return activity.entry_steps(_kept_up_to_date(spark, "entries-after-events", steps))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three feeds that break a quality rule, with their raw cells.

    ``row_key`` is the row's ``doc_id`` (or ``event_id``), ``broken_rules``
    names the rules broken, and ``raw`` holds the row's cells as JSON text.
    """
    parts = []
    for feed in quality.FEEDS_CHECKED:
        raw = read_feed(spark, folder, feed)
        key = "event_id" if feed == ANALYTICS else "doc_id"
        flagged = quality.quarantine(feed, raw)
        parts.append(
            flagged.select(
                F.lit(feed).alias("feed"),
                F.col(key).cast("string").alias("row_key"),
                "broken_rules",
                F.to_json(F.struct(*raw.columns)).alias("raw"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
