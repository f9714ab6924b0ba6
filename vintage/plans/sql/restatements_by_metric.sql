-- Changed reports and companies affected per metric.
select metric,
    count(*) filter (where previous_value <> value)::bigint as changed_values,
    count(distinct case when previous_value <> value then ticker end)::bigint as companies_affected
from report_revisions
group by metric
