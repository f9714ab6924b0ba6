-- Fundamentals: reported annual, quarterly and instant versions plus derived Q4.
select version_id, fact_key, version_number, ticker, cik, metric, period_grain, period_start,
    period_end, value, valid_from, valid_to, is_current, is_restatement, is_tag_switch,
    is_scale_error, false as is_derived
from fact_versions
where period_grain in ('annual', 'quarter', 'instant')
union all
select version_id, fact_key, version_number, ticker, cik, metric, period_grain, period_start,
    period_end, value, valid_from, valid_to, is_current, is_restatement, false, false, true
from derived_q4
