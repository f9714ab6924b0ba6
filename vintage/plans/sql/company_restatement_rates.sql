-- Per registrant: restated share, tag switches and scale errors.
select max(ticker) as ticker, cik,
    count(distinct fact_key)::bigint as facts,
    count(distinct case when is_restatement then fact_key end)::bigint as facts_restated,
    count(distinct case when is_restatement then fact_key end) / count(distinct fact_key) as share_restated,
    count(*) filter (where is_restatement)::bigint as restatements,
    count(*) filter (where is_tag_switch)::bigint as tag_switches,
    count(*) filter (where is_scale_error)::bigint as scale_errors
from fact_versions
group by cik
