-- Every report with the versions of its fact that were valid on its filing date and the day after.
select
    r.metric_fact_id,
    a.fact_key,
    r.ticker,
    r.cik,
    r.metric,
    r.period_start,
    r.period_end,
    r.filed_date,
    r.accession_number,
    r.form,
    r.concept,
    r.value as reported_value,
    exists (
        select 1 from mapped_facts o
        where o.cik = r.cik and o.metric = r.metric and o.period_end = r.period_end
          and o.period_start is not distinct from r.period_start
          and o.filed_date = r.filed_date and o.accession_number > r.accession_number
    ) as replaced_same_day,
    b.version_number as version_before,
    b.value as value_before,
    a.version_number as version_after,
    a.value as value_after,
    a.is_scale_error,
    b.version_number is distinct from a.version_number as opened_version
from mapped_facts r
join fact_versions a
  on a.cik = r.cik and a.metric = r.metric and a.period_end = r.period_end
 and a.period_start is not distinct from r.period_start
 and a.valid_from <= r.filed_date + 1 and (a.valid_to is null or r.filed_date + 1 < a.valid_to)
left join fact_versions b
  on b.cik = r.cik and b.metric = r.metric and b.period_end = r.period_end
 and b.period_start is not distinct from r.period_start
 and b.valid_from <= r.filed_date and (b.valid_to is null or r.filed_date < b.valid_to)
