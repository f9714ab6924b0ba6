-- Versions of each user's value per event type.
with rows as (
    select * from events
    where user_id is not null and event_type is not null and ts is not null and value is not null
    qualify row_number() over (partition by user_id, event_type, ts order by event_id desc) = 1
),
flags as (
    select *, lag(value) over (partition by user_id, event_type order by ts) as pv from rows
),
numbered as (
    select *, sum(case when pv is null then 1
                       when greatest(abs(value), abs(pv)) = 0 then 0
                       when abs(value - pv) > 0.0001 * greatest(abs(value), abs(pv)) then 1
                       else 0 end)
              over (partition by user_id, event_type order by ts
                    rows between unbounded preceding and current row)::integer as version_number
    from flags
),
versions as (
    select user_id, event_type, version_number, arg_min(value, ts) as value, min(ts) as first_ts,
        max(ts) as last_ts, count(*)::bigint as times_reported
    from numbered group by user_id, event_type, version_number
)
select user_id, event_type, version_number, value, first_ts, last_ts, times_reported,
    first_ts as valid_from,
    lead(first_ts) over (partition by user_id, event_type order by version_number) as valid_to,
    lead(first_ts) over (partition by user_id, event_type order by version_number) is null as is_current
from versions
