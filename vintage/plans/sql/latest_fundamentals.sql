-- Current value of each metric in each company's latest fiscal year.
with latest as (
    select cik, max(period_end) as fiscal_year_end
    from fundamentals where period_grain = 'annual' and is_current group by cik
)
select f.cik, max(f.ticker) as ticker, l.fiscal_year_end, f.metric, max(f.value) as value
from fundamentals f
join latest l on l.cik = f.cik and l.fiscal_year_end = f.period_end
where f.is_current and f.period_grain in ('annual', 'instant')
group by f.cik, l.fiscal_year_end, f.metric
