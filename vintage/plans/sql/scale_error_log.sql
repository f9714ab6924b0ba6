-- Scale errors with the power of ten to the current value.
select v.version_id, v.ticker, v.metric, v.period_start, v.period_end, v.version_number, v.value,
    c.value as current_value,
    (3 * round(log10(abs(c.value) / abs(v.value)) / 3))::integer as power,
    v.first_filed_date
from fact_versions v
left join fact_versions c on c.fact_key = v.fact_key and c.is_current
where v.is_scale_error
