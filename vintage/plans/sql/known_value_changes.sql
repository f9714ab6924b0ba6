-- Facts new or revised between 2022-12-31 and 2023-12-31 (default parameters).
with f as (
    select cik, metric, period_start, period_end, max(ticker) as ticker,
        max(value) filter (where valid_from <= date '2022-12-31'
                             and (valid_to is null or date '2022-12-31' < valid_to)) as value_d1,
        max(value) filter (where valid_from <= date '2023-12-31'
                             and (valid_to is null or date '2023-12-31' < valid_to)) as value_d2
    from fact_versions
    group by cik, metric, period_start, period_end
)
select ticker, cik, metric, period_start, period_end, value_d1, value_d2,
    case when value_d1 is null then 'new' else 'revised' end as change
from f
where value_d2 is not null and (value_d1 is null or value_d1 <> value_d2)
