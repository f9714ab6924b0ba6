-- Restatements with and without a tag change, and median sizes of change.
select metric,
    count(*)::bigint as restatements,
    count(*) filter (where is_tag_switch)::bigint as tag_switches,
    round(100.0 * count(*) filter (where is_tag_switch) / count(*) * 10) / 10 as pct_tag_switches,
    round(median(abs(change_vs_previous_pct) * 100) filter (where is_tag_switch) * 100) / 100
        as median_pct_change_tag_switch,
    round(median(abs(change_vs_previous_pct) * 100) filter (where not is_tag_switch) * 100) / 100
        as median_pct_change_same_tag
from fact_versions
where is_restatement
group by metric
