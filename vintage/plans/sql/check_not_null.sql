-- Null counts of columns that must be filled, for columns holding any.
with counts as (
    select 'build_staged_facts.fact_id' as target, count(*) filter (where fact_id is null) as n from staged_facts
    union all select 'build_staged_facts.cik', count(*) filter (where cik is null) from staged_facts
    union all select 'build_staged_facts.filer_cik', count(*) filter (where filer_cik is null) from staged_facts
    union all select 'build_staged_facts.concept', count(*) filter (where concept is null) from staged_facts
    union all select 'build_staged_facts.period_end', count(*) filter (where period_end is null) from staged_facts
    union all select 'build_staged_facts.value', count(*) filter (where value is null) from staged_facts
    union all select 'build_staged_facts.filed_date', count(*) filter (where filed_date is null) from staged_facts
    union all select 'build_mapped_facts.metric_fact_id', count(*) filter (where metric_fact_id is null) from mapped_facts
    union all select 'build_mapped_facts.metric', count(*) filter (where metric is null) from mapped_facts
    union all select 'build_fact_versions.version_id', count(*) filter (where version_id is null) from fact_versions
    union all select 'build_fact_versions.fact_key', count(*) filter (where fact_key is null) from fact_versions
    union all select 'build_fact_versions.version_number', count(*) filter (where version_number is null) from fact_versions
    union all select 'build_fact_versions.value', count(*) filter (where value is null) from fact_versions
    union all select 'build_fact_versions.valid_from', count(*) filter (where valid_from is null) from fact_versions
    union all select 'build_fact_versions.is_current', count(*) filter (where is_current is null) from fact_versions
    union all select 'build_fact_versions.is_restatement', count(*) filter (where is_restatement is null) from fact_versions
    union all select 'build_fact_versions.is_tag_switch', count(*) filter (where is_tag_switch is null) from fact_versions
    union all select 'build_fact_versions.is_scale_error', count(*) filter (where is_scale_error is null) from fact_versions
    union all select 'build_companies.ticker', count(*) filter (where ticker is null) from companies
    union all select 'build_companies.cik', count(*) filter (where cik is null) from companies
    union all select 'build_calendar.date_day', count(*) filter (where date_day is null) from calendar
    union all select 'build_fundamentals.version_id', count(*) filter (where version_id is null) from fundamentals
    union all select 'build_fundamentals.ticker', count(*) filter (where ticker is null) from fundamentals
    union all select 'build_fundamentals.valid_from', count(*) filter (where valid_from is null) from fundamentals
    union all select 'build_fundamentals.is_derived', count(*) filter (where is_derived is null) from fundamentals
    union all select 'build_monthly_screen.as_of_date', count(*) filter (where as_of_date is null) from monthly_screen
    union all select 'build_monthly_screen.ticker', count(*) filter (where ticker is null) from monthly_screen
)
select target, n::bigint as null_rows from counts where n > 0
