-- Long periods that a run of quarters covers from the first to the last day.
with recursive flows as (
    select * from fact_versions
    where is_current and period_start is not null
      and metric in (select metric from concept_map where balance_type = 'duration' and unit = 'USD')
),
quarters as (
    select cik, metric, period_start, max(period_end) as period_end, arg_max(value, period_end) as value
    from flows where period_grain = 'quarter' group by all
),
runs as (
    select version_id, cik, metric, period_end as last_day, period_start as next_day, 0 as quarters, 0.0::double as total
    from flows where period_grain <> 'quarter'
    union all
    select r.version_id, r.cik, r.metric, r.last_day, q.period_end + 1, r.quarters + 1, r.total + q.value
    from runs r
    join quarters q on q.cik = r.cik and q.metric = r.metric and q.period_start = r.next_day and q.period_end <= r.last_day
)
select
    f.version_id, f.ticker, f.cik, f.metric, f.period_grain, f.period_start, f.period_end, f.value,
    r.quarters, r.total as quarters_sum, f.value - r.total as difference,
    abs(f.value - r.total) <= 0.0001 * greatest(abs(f.value), abs(r.total)) as agrees
from runs r join flows f using (version_id)
where r.quarters > 0 and r.next_day = r.last_day + 1
