-- Fourth quarter reported, derived or missing per company, metric and year end.
with flows as (
    select * from fundamentals
    where metric in (select metric from concept_map where balance_type = 'duration' and unit = 'USD')
),
years as (
    select cik, metric, period_end as fiscal_year_end, max(ticker) as ticker
    from flows where period_grain = 'annual' group by cik, metric, period_end
)
select y.ticker, y.cik, y.metric, y.fiscal_year_end,
    case
        when exists (select 1 from flows q where q.cik = y.cik and q.metric = y.metric
                     and q.period_end = y.fiscal_year_end and q.period_grain = 'quarter'
                     and not q.is_derived
                     and date_diff('day', q.period_start, q.period_end) + 1 between 80 and 100)
            then 'reported'
        when exists (select 1 from flows q where q.cik = y.cik and q.metric = y.metric
                     and q.period_end = y.fiscal_year_end and q.period_grain = 'quarter'
                     and q.is_derived)
            then 'derived'
        else 'missing'
    end as status
from years y
