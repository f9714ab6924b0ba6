-- Non-null values repeated in columns declared unique.
select 'build_staged_facts.fact_id' as target, fact_id as value, count(*)::bigint as occurrences
from staged_facts where fact_id is not null group by fact_id having count(*) > 1
union all
select 'build_mapped_facts.metric_fact_id', metric_fact_id, count(*)::bigint
from mapped_facts where metric_fact_id is not null group by metric_fact_id having count(*) > 1
union all
select 'build_fact_versions.version_id', version_id, count(*)::bigint
from fact_versions where version_id is not null group by version_id having count(*) > 1
union all
select 'build_fundamentals.version_id', version_id, count(*)::bigint
from fundamentals where version_id is not null group by version_id having count(*) > 1
union all
select 'build_companies.ticker', ticker, count(*)::bigint
from companies where ticker is not null group by ticker having count(*) > 1
union all
select 'build_calendar.date_day', strftime(date_day, '%Y-%m-%d'), count(*)::bigint
from calendar where date_day is not null group by date_day having count(*) > 1
union all
select 'company_universe.ticker', ticker, count(*)::bigint
from company_universe where ticker is not null group by ticker having count(*) > 1
union all
select 'knowledge_probes.probe_id', probe_id::varchar, count(*)::bigint
from knowledge_probes where probe_id is not null group by probe_id having count(*) > 1
