-- Fiscal year ends per company and the gap to the previous one.
with ends as (
    select cik, period_end as fiscal_year_end, max(ticker) as ticker
    from fundamentals where period_grain = 'annual' and not is_scale_error
    group by cik, period_end
),
gaps as (
    select *, date_diff('day', lag(fiscal_year_end) over (partition by cik order by fiscal_year_end),
                        fiscal_year_end)::integer as days_since_previous
    from ends
)
select cik, ticker, fiscal_year_end, days_since_previous,
    coalesce(days_since_previous between 350 and 380, false) as consecutive
from gaps
