-- Version counts per metric and in total (total first, present for empty input).
with per as (
    select metric,
        count(distinct fact_key)::bigint as facts,
        count(distinct case when is_restatement then fact_key end)::bigint as facts_ever_restated,
        count(*) filter (where is_restatement)::bigint as restatements,
        count(*) filter (where is_tag_switch)::bigint as tag_switches,
        count(*) filter (where is_scale_error)::bigint as scale_errors
    from fact_versions group by metric
),
total as (
    select null::varchar as metric,
        count(distinct fact_key)::bigint as facts,
        count(distinct case when is_restatement then fact_key end)::bigint as facts_ever_restated,
        count(*) filter (where is_restatement)::bigint as restatements,
        count(*) filter (where is_tag_switch)::bigint as tag_switches,
        count(*) filter (where is_scale_error)::bigint as scale_errors
    from fact_versions
)
select metric, facts, facts_ever_restated,
    case when facts > 0 then round(100.0 * facts_ever_restated / facts * 100) / 100 end as pct_facts_restated,
    restatements, tag_switches, scale_errors
from (select * from total union all select * from per)
