"""DuckDB SQL restating the staging and normalisation queries.

Each constant is a query over the ``entries`` / ``accounts`` / ``events``
expressions of :mod:`tallyspark.plans.feed_sql` or over the raw tables. A
decoded leaf is read only when its JSON type fits the column, which is what
the Spark decoder does when a value has the wrong type.
"""

from tallyspark.plans.feed_sql import feed_time_sql

_LEDGER_LEAVES = """
       case when ok then j->>'user_id' end as data_user_id,
       {amount} as data_amount,
       case when ok then j->>'transaction_type' end as data_transaction_type,
       case when ok then j->'customer'->>'id' end as data_customer_id,
       case when ok then j->'customer'->>'name' end as data_customer_name,
       case when ok then j->'customer'->>'phone' end as data_customer_phone,
       case when ok then j->>'note' end as data_note,
       case when ok then j->'created_by'->>'device' end as data_created_by_device,
       case when ok then j->'created_by'->>'app_version' end as data_created_by_app_version,
       case when ok and json_type(j->'attachments') = 'ARRAY'
            then from_json(j->'attachments', '[{{"kb": "BIGINT", "kind": "VARCHAR"}}]') end
         as data_attachments,
       case when ok then j->>'payment_mode' end as data_payment_mode,
       case when ok then j->>'meta' end as data_meta,
       case when ok and json_type(j->'edited') = 'BOOLEAN' then (j->>'edited')::boolean end
         as data_edited
"""

STAGE_TRANSACTIONS_SQL = f"""
select doc_id, ts as timestamp,
{_LEDGER_LEAVES.format(amount="amount")}
from entries
"""

JSON_DECODE_SQL = f"""
select doc_id,
{_LEDGER_LEAVES.format(amount="case when ok then j->>'amount' end")}
from entries
"""

CAST_COLUMNS_SQL = """
select doc_id, ts as timestamp, amount as data_amount from entries
"""

SELECT_COLUMNS_SQL = """
select user_id, amount as data_amount, kind as data_transaction_type from entries
"""

FILTER_BY_TYPE_SQL = """
select doc_id, user_id, amount as data_amount, kind as data_transaction_type
from entries where kind in ('credit', 'debit')
"""

NORMALIZE_TOLERANT_SQL = """
select doc_id, user_id as data_user_id, kind as data_transaction_type,
       case when data is not null and not ok then data end as bad_data
from entries
"""

RENAME_COLUMNS_SQL = """
select 'account_log' as source, doc_id, user_id from accounts
union all
select 'ledger_feed' as source, doc_id, user_id from entries
"""

PARQUET_SCAN_SQL = """
select doc_id, timestamp, data from ledger_feed
"""

# Nested JSON text: meta holds a JSON object as text; depth two decodes it.
JSON_DECODE_NESTED_SQL = """
select doc_id,
       case when mok and json_type(m->'sync') = 'VARCHAR' then m->>'sync' end as data_meta_sync,
       case when mok and json_type(m->'retries') in ('BIGINT', 'UBIGINT')
            then (m->>'retries')::bigint end as data_meta_retries
from (
  select doc_id, m, coalesce(json_type(m) = 'OBJECT', false) as mok
  from (select doc_id,
               case when ok and json_type(j->'meta') = 'VARCHAR' and json_valid(j->>'meta')
                    then (j->>'meta')::json end as m
        from entries)
)
"""

_SECONDS = """
       case when ok and json_type(j->{path}->'_seconds') in ('BIGINT', 'UBIGINT')
            then (j->{path}->>'_seconds')::bigint end as {name}__seconds,
       case when ok and json_type(j->{path}->'_nanoseconds') in ('BIGINT', 'UBIGINT')
            then (j->{path}->>'_nanoseconds')::bigint end as {name}__nanoseconds"""

_POINTS = """case when ok and json_type(j->'location'->'{key}') = 'ARRAY'
            then from_json(j->'location'->'{key}', '[{{"lat": "DOUBLE", "lng": "DOUBLE"}}]') end"""

_ACCOUNT_SOURCE = """
from (
  select *, coalesce(json_type(j) = 'OBJECT', false) as ok
  from (select doc_id, timestamp, data, case when json_valid(data) then data::json end as j
        from account_log)
)
"""

_ACCOUNT_HEAD = """
       case when ok then j->>'id' end as {id_name},
       case when ok and json_type(j->'rating'->'stars') in ('BIGINT', 'UBIGINT')
            then (j->'rating'->>'stars')::bigint end as data_rating_stars,"""

FLATTEN_NESTED_SQL = (
    "select doc_id, timestamp,"
    + _ACCOUNT_HEAD.format(id_name="data_id")
    + _SECONDS.format(path="'rating'->'rated_timestamp'", name="data_rating_rated_timestamp")
    + ","
    + _SECONDS.format(path="'user_last_activity'", name="data_user_last_activity")
    + """,
       case when ok and json_type(j->'user_last_activity') not in ('OBJECT', 'NULL')
            then j->>'user_last_activity' end as data_user_last_activity,"""
    + _SECONDS.format(path="'user_signup_date'", name="data_user_signup_date")
    + ",\n       "
    + _POINTS.format(key="our_logs")
    + " as data_location_our_logs,\n       "
    + _POINTS.format(key="past_logs")
    + """ as data_location_past_logs,
       case when ok then j->'business'->>'name' end as data_business_name,
       case when ok then j->'business'->>'category' end as data_business_category,
       case when ok then j->>'phone' end as data_phone,
       case when ok then j->>'app_language' end as data_app_language
"""
    + _ACCOUNT_SOURCE
)

DROP_COLUMNS_SQL = f"""
select * exclude (data_user_last_activity, data_location_our_logs, data_location_past_logs)
from ({FLATTEN_NESTED_SQL})
"""

STAGE_USERS_SQL = f"""
select doc_id, {feed_time_sql('timestamp')} as timestamp,
       data_id as user_id, * exclude (doc_id, timestamp, data_id)
from ({DROP_COLUMNS_SQL})
"""

STAGE_ANALYTICS_SQL = """
select * from app_analytics
"""

# The analytics columns and the type their cells give: bigint when every
# non-NULL cell is a JSON integer, double when all are JSON numbers, boolean
# when all are true/false, else string.
JSON_SCALAR_TYPING_SQL = """
with cells as (
  unpivot (select * exclude (event_id) from app_analytics)
  on columns(*) into name column_name value cell
),
counts as (
  select column_name,
         count(*) filter (where cell <> 'null') as n,
         count(*) filter (where regexp_full_match(cell, '-?(0|[1-9][0-9]*)')) as i,
         count(*) filter (where regexp_full_match(cell,
             '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?')) as d,
         count(*) filter (where cell in ('true', 'false')) as b
  from cells group by column_name
),
names as (
  select column_name from (describe app_analytics) where column_type = 'VARCHAR'
)
select 'event_id' as column_name, 'bigint' as data_type
union all
select names.column_name,
       case when coalesce(n, 0) = 0 then 'string'
            when i = n then 'bigint' when d = n then 'double' when b = n then 'boolean'
            else 'string' end
from names left join counts using (column_name)
"""

EXTRACT_JOB_SQL = """
select 'transaction' as staged, count(*)::bigint as rows from ledger_feed
union all select 'user', count(*)::bigint from account_log
union all select 'analytics', count(*)::bigint from app_analytics
"""

FEED_QUALITY_REPORT_SQL = """
select 'ledger_feed' as feed, rule, rows::bigint as rows from (
  select count(*) filter (where data is not null and not ok) as bad_json,
         count(*) filter (where user_id is null) as null_user,
         count(*) filter (where ts is null) as bad_time,
         count(*) filter (where ok and json_type(j->'amount') <> 'NULL' and amount is null)
           as bad_amount,
         count(*) filter (where kind is null or kind not in ('credit', 'debit')) as other_type
  from entries
) unpivot (rows for rule in (bad_json, null_user, bad_time, bad_amount, other_type))
union all
select 'account_log', rule, rows::bigint from (
  select count(*) filter (where data is not null and not ok) as bad_json,
         count(*) filter (where user_id is null) as null_user,
         count(*) filter (where ts is null) as bad_time
  from accounts
) unpivot (rows for rule in (bad_json, null_user, bad_time))
union all
select 'app_analytics', rule, rows::bigint from (
  select count(*) filter (where user_id is null) as null_user,
         count(*) filter (where ts is null) as bad_time
  from events
) unpivot (rows for rule in (null_user, bad_time))
"""

STREAM_QUARANTINE_SQL = """
select doc_id, raw_timestamp, data as bad_data from entries where data is not null and not ok
"""
