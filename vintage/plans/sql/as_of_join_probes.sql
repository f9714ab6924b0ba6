-- The version known on each probe's date; the greatest cik wins.
select p.probe_id, p.ticker, p.metric, p.period_start, p.period_end, p.as_of_date,
    m.value, m.version_number, m.valid_from, m.is_scale_error
from knowledge_probes p
left join lateral (
    select v.value, v.version_number, v.valid_from, v.is_scale_error
    from fact_versions v
    where v.ticker = p.ticker and v.metric = p.metric and v.period_end = p.period_end
      and v.period_start is not distinct from p.period_start
      and v.valid_from <= p.as_of_date and (v.valid_to is null or p.as_of_date < v.valid_to)
    order by v.cik desc
    limit 1
) m on true
