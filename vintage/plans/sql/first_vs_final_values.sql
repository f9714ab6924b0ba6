-- First published value against the value known today, per fact.
with f as (
    select cik, metric, period_start, period_end, max(ticker) as ticker,
        max(period_grain) as period_grain,
        arg_min(value, version_number) as first_value,
        arg_max(value, version_number) as final_value,
        count(*)::integer as versions,
        arg_min(valid_from, version_number) as first_known,
        arg_max(valid_from, version_number) as final_known
    from fact_versions
    group by cik, metric, period_start, period_end
)
select ticker, cik, metric, period_grain, period_start, period_end, first_value, final_value,
    versions, first_known, final_known, final_value <> first_value as changed,
    case when first_value <> 0 then (final_value - first_value) / abs(first_value) end as rel_change
from f
