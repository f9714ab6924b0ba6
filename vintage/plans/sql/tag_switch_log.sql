-- Restatements that came with a change of tag.
select version_id, ticker, metric, period_start, period_end, previous_version_concept, concept,
    previous_version_value, value, change_vs_previous_pct, first_filed_date
from fact_versions
where is_tag_switch
