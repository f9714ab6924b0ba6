-- Days from period end to the publication of restatements, per metric.
select metric, count(*)::bigint as restatements,
    min(date_diff('day', period_end, first_filed_date))::bigint as min_days,
    median(date_diff('day', period_end, first_filed_date)::double) as median_days,
    max(date_diff('day', period_end, first_filed_date))::bigint as max_days
from fact_versions
where is_restatement
group by metric
