"""DuckDB SQL restating the current ledger, balances, account history and coverage."""

from tallyspark.plans.staging_sql import STAGE_TRANSACTIONS_SQL, STAGE_USERS_SQL

_CURRENT = """(
  select * from entries
  qualify row_number() over (
    partition by doc_id
    order by ok desc, coalesce(ok and json_type(j->'edited') = 'BOOLEAN' and (j->>'edited')::boolean, false) desc,
             ts desc nulls last, data desc nulls last) = 1
)"""

LEDGER_CURRENT_SQL = STAGE_TRANSACTIONS_SQL.replace("from entries", f"from {_CURRENT}")

CUSTOMER_BALANCES_SQL = f"""
select user_id, customer_id, coalesce(sum(money) filter (kind = 'credit'), 0)::decimal(28,2) as credits,
       coalesce(sum(money) filter (kind = 'debit'), 0)::decimal(28,2) as debits,
       (coalesce(sum(money) filter (kind = 'credit'), 0)
        - coalesce(sum(money) filter (kind = 'debit'), 0))::decimal(28,2) as balance,
       count(*) as entries, max(ts) as last_entry
from (
  select user_id, j->'customer'->>'id' as customer_id, kind, ts,
         case when amount is not null then try_cast(j->>'amount' as decimal(18,2)) end as money
  from {_CURRENT}
)
where kind in ('credit', 'debit') and user_id is not null and customer_id is not null
group by all
"""

ACCOUNT_HISTORY_SQL = f"""
select user_id, min(timestamp) as valid_from,
       lead(min(timestamp)) over (partition by user_id order by min(timestamp)) as valid_to,
       details.stars, details.business_name, details.business_category, details.phone, details.app_language,
       count(*) as snapshots
from (
  select *, sum(changed) over (partition by user_id order by timestamp) as run
  from (
    select *, case when details is not distinct from lag(details) over (partition by user_id order by timestamp)
                   then 0 else 1 end as changed
    from (
      select user_id, timestamp,
             {{'stars': data_rating_stars, 'business_name': data_business_name,
              'business_category': data_business_category, 'phone': data_phone,
              'app_language': data_app_language}} as details
      from (select s.*, a.data from ({STAGE_USERS_SQL}) s positional join account_log a)
      where user_id is not null and timestamp is not null
      qualify row_number() over (partition by user_id, timestamp order by doc_id desc, data desc) = 1
    )
  )
)
group by user_id, run, details
"""

PROFILE_COVERAGE_SQL = """
select has_credit, has_debit, has_snapshot, has_event, count(*) as users,
       sum(n)::bigint as entries, sum(total) as amount
from (
  select user_id, coalesce(bool_or(kind = 'credit'), false) as has_credit,
         coalesce(bool_or(kind = 'debit'), false) as has_debit,
         bool_or(feed = 'accounts') as has_snapshot, bool_or(feed = 'events') as has_event,
         count(*) filter (feed = 'entries') as n, sum(amount::double) as total
  from (
    select 'entries' as feed, user_id, kind, amount from entries
    union all select 'accounts', user_id, null, null from accounts
    union all select 'events', user_id, null, null from events
  )
  where user_id is not null
  group by user_id
)
group by all
"""
