"""DuckDB SQL restating each per-user feature, used to check the Spark code.

Each constant is a query over the ``entries``, ``accounts`` and ``events``
expressions of :mod:`tallyspark.plans.feed_sql`. They are written one
feature at a time (no fused aggregate), so a check against them tests the
fusion in :mod:`tallyspark.operators.transactions` rather than repeating it.
Medians use ``quantile_disc(x, 0.5)``, the lower median.
"""

AMOUNT_OF_CREDITS_SQL = """
select user_id, sum(amount)::double as amount_of_credits
from entries where kind = 'credit' group by user_id
"""

AMOUNT_OF_DEBITS_SQL = """
select user_id, sum(amount)::double as amount_of_debits
from entries where kind = 'debit' group by user_id
"""

NO_OF_CREDITS_SQL = """
select user_id, count(*)::bigint as no_of_credits
from entries where kind = 'credit' group by user_id
"""

NO_OF_DEBITS_SQL = """
select user_id, count(*)::bigint as no_of_debits
from entries where kind = 'debit' group by user_id
"""

AMOUNT_OF_TOTAL_TRANSACTIONS_SQL = """
select user_id, sum(amount)::double as amount_of_total_transactions
from entries group by user_id
"""

NO_OF_TRANSACTIONS_SQL = """
select user_id, count(*)::bigint as no_of_transactions from entries group by user_id
"""

MONTHLY_GMV_SQL = """
select user_id, month(ts)::int as month, sum(amount)::double as gmv
from entries group by user_id, month(ts)
"""

MONTHLY_TRANS_SQL = """
select user_id, month(ts)::int as month, count(amount)::bigint as trans
from entries group by user_id, month(ts)
"""

MEDIAN_GMV_PER_MONTH_SQL = f"""
select user_id, quantile_disc(gmv, 0.5)::double as median_gmv_per_month
from ({MONTHLY_GMV_SQL}) group by user_id
"""

MEDIAN_TRANS_PER_MONTH_SQL = f"""
select user_id, quantile_disc(trans, 0.5)::bigint as median_trans_per_month
from ({MONTHLY_TRANS_SQL}) group by user_id
"""

MONTHS_TRANSACTING_SQL = """
select user_id, count(ts)::bigint as months_transacting from entries group by user_id
"""

MONTH_OF_YEAR_SQL = """
select doc_id, ts as timestamp, month(ts)::int as month from entries
"""

TRANSACTION_FEATURES_SQL = f"""
select c.user_id, c.amount_of_credits, d.amount_of_debits, nc.no_of_credits, nd.no_of_debits,
       t.amount_of_total_transactions, n.no_of_transactions,
       g.median_gmv_per_month as calculated_fields_median_gmv_per_month,
       r.median_trans_per_month as calculated_fields_median_trans_per_month,
       m.months_transacting as calculated_fields_months_transacting
from ({AMOUNT_OF_CREDITS_SQL}) c
join ({AMOUNT_OF_DEBITS_SQL}) d using (user_id)
join ({NO_OF_CREDITS_SQL}) nc using (user_id)
join ({NO_OF_DEBITS_SQL}) nd using (user_id)
join ({AMOUNT_OF_TOTAL_TRANSACTIONS_SQL}) t using (user_id)
join ({NO_OF_TRANSACTIONS_SQL}) n using (user_id)
join ({MEDIAN_GMV_PER_MONTH_SQL}) g using (user_id)
join ({MEDIAN_TRANS_PER_MONTH_SQL}) r using (user_id)
join ({MONTHS_TRANSACTING_SQL}) m using (user_id)
"""

CALENDAR_MONTH_FEATURES_SQL = """
select user_id,
       quantile_disc(gmv, 0.5)::double as median_gmv_per_month,
       quantile_disc(trans, 0.5)::bigint as median_trans_per_month,
       count(*)::bigint as months_transacting
from (select user_id, date_trunc('month', ts) as m, sum(amount)::double as gmv,
             count(amount)::bigint as trans
      from entries where ts is not null group by user_id, date_trunc('month', ts))
group by user_id
"""

# The run's as_of instant, fixed for the checks.
AS_OF_SQL = "timestamp '2022-06-01 00:00:00'"

RATING_SQL = """
select user_id, avg(stars)::double as rating from accounts group by user_id
"""

USER_LAST_ACTIVITY_SQL = """
select user_id, to_timestamp(max(activity)) at time zone 'UTC' as user_last_activity
from accounts group by user_id
"""

EARLIEST_SIGNUP_SQL = """
select user_id, min(signup)::bigint as earliest_signup from accounts group by user_id
"""

DISTINCT_USERS_SQL = """
select distinct user_id from accounts
"""

DAYS_SINCE_LAST_ACTIVITY_SQL = f"""
select user_id,
       date_diff('day', cast(user_last_activity as date), cast({AS_OF_SQL} as date))::int
         as days_since_last_activity
from ({USER_LAST_ACTIVITY_SQL})
"""

DAYS_SINCE_SIGNUP_SQL = f"""
select user_id,
       date_diff('day', cast(to_timestamp(earliest_signup) at time zone 'UTC' as date),
                 cast({AS_OF_SQL} as date))::int as days_since_signup
from ({EARLIEST_SIGNUP_SQL})
"""

CREATED_AT_SQL = f"""
select user_id, {AS_OF_SQL} as created_at from ({DISTINCT_USERS_SQL})
"""

USER_FEATURES_SQL = f"""
select r.user_id, r.rating, l.user_last_activity, a.days_since_last_activity,
       s.days_since_signup, c.created_at
from ({RATING_SQL}) r
join ({USER_LAST_ACTIVITY_SQL}) l using (user_id)
join ({DAYS_SINCE_LAST_ACTIVITY_SQL}) a using (user_id)
join ({DAYS_SINCE_SIGNUP_SQL}) s using (user_id)
join ({CREATED_AT_SQL}) c using (user_id)
"""

EPOCH_TO_TIMESTAMP_SQL = """
select doc_id, to_timestamp(activity) at time zone 'UTC' as user_last_activity from accounts
"""

EPOCH_TO_DATE_SQL = """
select doc_id, cast(to_timestamp(signup) at time zone 'UTC' as date) as signup_date from accounts
"""

DEVICE_PROFILE_SQL = """
select user_id, device_language as language, city_geoIp as city, app_version,
       device_model as phone_model
from (select *, row_number() over (partition by user_id
                                   order by ts asc nulls last, event_id) as rn
      from events)
where rn = 1
"""
