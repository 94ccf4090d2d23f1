"""DuckDB SQL that decodes the raw feeds, used to check the Spark jobs.

These are independent restatements of the staging rules in plain SQL over the
raw tables (``ledger_feed``, ``account_log``, ``app_analytics``), meant to be
used as common table expressions by the per-query checks. Times come out as
naive UTC timestamps.
"""

# A feed time text read as a UTC instant: date, ' ' or 'T', time, optional
# fraction, optional 'Z' or offset; anything else is NULL.
_TIME = r"""case when regexp_full_match({col},
         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?')
       then try_cast(case when regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') then {col} else {col} || 'Z' end
                     as timestamptz) at time zone 'UTC' end"""


def feed_time_sql(column: str) -> str:
    """SQL expression reading a feed time text column as naive UTC."""
    return _TIME.format(col=column)


LEDGER_ENTRIES_SQL = f"""
select doc_id, timestamp as raw_timestamp, data,
       {feed_time_sql('timestamp')} as ts,
       ok,
       case when ok then j->>'user_id' end as user_id,
       case when ok then
         case json_type(j->'amount')
           when 'VARCHAR' then case when regexp_full_match(j->>'amount', '[+-]?[0-9]+(\\.[0-9]+)?')
                                    then try_cast(j->>'amount' as float) end
           when 'BIGINT' then try_cast(j->>'amount' as float)
           when 'UBIGINT' then try_cast(j->>'amount' as float)
           when 'DOUBLE' then try_cast(j->>'amount' as float)
         end
       end as amount,
       case when ok then j->>'transaction_type' end as kind,
       j
from (
  select *, coalesce(json_type(j) = 'OBJECT', false) as ok
  from (select doc_id, timestamp, data, case when json_valid(data) then data::json end as j
        from ledger_feed)
)
"""

ACCOUNT_FIELDS_SQL = f"""
select doc_id, data, ok, {feed_time_sql('timestamp')} as ts,
       case when ok then j->>'id' end as user_id,
       case when ok and json_type(j->'rating'->'stars') in ('BIGINT', 'UBIGINT')
            then (j->'rating'->>'stars')::bigint end as stars,
       case when ok and json_type(j->'user_last_activity'->'_seconds') in ('BIGINT', 'UBIGINT')
            then (j->'user_last_activity'->>'_seconds')::bigint end as activity,
       case when ok and json_type(j->'user_signup_date'->'_seconds') in ('BIGINT', 'UBIGINT')
            then (j->'user_signup_date'->>'_seconds')::bigint end as signup
from (
  select *, coalesce(json_type(j) = 'OBJECT', false) as ok
  from (select doc_id, timestamp, data, case when json_valid(data) then data::json end as j
        from account_log)
)
"""

ANALYTICS_EVENTS_SQL = f"""
select *, {feed_time_sql('event_timestamp')} as ts from app_analytics
"""

# The common table expressions every per-query check may use.
FEED_CTES = f"""with entries as ({LEDGER_ENTRIES_SQL}),
accounts as ({ACCOUNT_FIELDS_SQL}),
events as ({ANALYTICS_EVENTS_SQL})
"""
