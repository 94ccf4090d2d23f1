"""DuckDB SQL restating the profile tables, used to check the Spark plans.

Each profile is written as joins of the one-feature queries of
:mod:`tallyspark.operators.feature_sql`, the way the features are defined,
rather than as the fused aggregates the Spark plans use.
"""

from tallyspark.operators.feature_sql import (
    AMOUNT_OF_CREDITS_SQL,
    AMOUNT_OF_DEBITS_SQL,
    AMOUNT_OF_TOTAL_TRANSACTIONS_SQL,
    CALENDAR_MONTH_FEATURES_SQL,
    CREATED_AT_SQL,
    DAYS_SINCE_SIGNUP_SQL,
    DEVICE_PROFILE_SQL,
    NO_OF_CREDITS_SQL,
    NO_OF_DEBITS_SQL,
    NO_OF_TRANSACTIONS_SQL,
    RATING_SQL,
    TRANSACTION_FEATURES_SQL,
    USER_FEATURES_SQL,
    USER_LAST_ACTIVITY_SQL,
)

USER_PROFILE_SQL = f"""
select u.user_id, u.rating, u.user_last_activity, u.days_since_last_activity,
       u.days_since_signup, u.created_at,
       t.amount_of_credits, t.amount_of_debits, t.no_of_credits, t.no_of_debits,
       t.amount_of_total_transactions, t.no_of_transactions,
       t.calculated_fields_median_gmv_per_month, t.calculated_fields_median_trans_per_month,
       t.calculated_fields_months_transacting,
       d.language, d.city, d.phone_model, d.app_version
from ({USER_FEATURES_SQL}) u
join ({TRANSACTION_FEATURES_SQL}) t using (user_id)
join ({DEVICE_PROFILE_SQL}) d using (user_id)
where u.user_id is not null
"""

USER_PROFILE_LEFT_SQL = f"""
select c.user_id, c.amount_of_credits, nc.no_of_credits, d.amount_of_debits, nd.no_of_debits,
       t.amount_of_total_transactions, n.no_of_transactions, r.rating, l.user_last_activity,
       ca.created_at, s.days_since_signup, dv.language, dv.city, dv.phone_model, dv.app_version,
       tf.calculated_fields_median_gmv_per_month, tf.calculated_fields_median_trans_per_month,
       tf.calculated_fields_months_transacting
from ({AMOUNT_OF_CREDITS_SQL}) c
left join ({NO_OF_CREDITS_SQL}) nc using (user_id)
left join ({AMOUNT_OF_DEBITS_SQL}) d using (user_id)
left join ({NO_OF_DEBITS_SQL}) nd using (user_id)
left join ({AMOUNT_OF_TOTAL_TRANSACTIONS_SQL}) t using (user_id)
left join ({NO_OF_TRANSACTIONS_SQL}) n using (user_id)
left join ({RATING_SQL}) r using (user_id)
left join ({USER_LAST_ACTIVITY_SQL}) l using (user_id)
left join ({CREATED_AT_SQL}) ca using (user_id)
left join ({DAYS_SINCE_SIGNUP_SQL}) s using (user_id)
left join ({DEVICE_PROFILE_SQL}) dv using (user_id)
left join ({TRANSACTION_FEATURES_SQL}) tf using (user_id)
where c.user_id is not null
"""

USER_PROFILE_SUBSET_SQL = f"""
select c.user_id, c.amount_of_credits, nc.no_of_credits, d.amount_of_debits,
       t.amount_of_total_transactions, n.no_of_transactions, r.rating, l.user_last_activity,
       ca.created_at
from ({AMOUNT_OF_CREDITS_SQL}) c
join ({NO_OF_CREDITS_SQL}) nc using (user_id)
join ({AMOUNT_OF_DEBITS_SQL}) d using (user_id)
join ({AMOUNT_OF_TOTAL_TRANSACTIONS_SQL}) t using (user_id)
join ({NO_OF_TRANSACTIONS_SQL}) n using (user_id)
join ({RATING_SQL}) r using (user_id)
join ({USER_LAST_ACTIVITY_SQL}) l using (user_id)
join ({CREATED_AT_SQL}) ca using (user_id)
where c.user_id is not null
"""

USER_PROFILE_CREDIT_FIRST_SQL = f"""
select user_id, amount_of_credits, no_of_credits, amount_of_debits, no_of_debits,
       amount_of_total_transactions, no_of_transactions, rating, user_last_activity, created_at,
       days_since_signup, language, city, phone_model, app_version,
       calculated_fields_median_gmv_per_month, calculated_fields_median_trans_per_month,
       calculated_fields_months_transacting
from ({USER_PROFILE_SQL})
"""

USER_PROFILE_CALENDAR_SQL = f"""
select p.user_id, p.rating, p.user_last_activity, p.days_since_last_activity, p.days_since_signup,
       p.created_at, p.amount_of_credits, p.amount_of_debits, p.no_of_credits, p.no_of_debits,
       p.amount_of_total_transactions, p.no_of_transactions,
       c.median_gmv_per_month as calculated_fields_median_gmv_per_month,
       c.median_trans_per_month as calculated_fields_median_trans_per_month,
       c.months_transacting as calculated_fields_months_transacting,
       p.language, p.city, p.phone_model, p.app_version
from ({USER_PROFILE_SQL}) p
join ({CALENDAR_MONTH_FEATURES_SQL}) c using (user_id)
"""
