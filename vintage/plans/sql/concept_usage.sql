-- Staged reports, companies and filing dates per tag-map row.
select m.metric, m.source_concept, m.unit, m.priority,
    count(s.fact_id)::bigint as reports,
    count(distinct s.cik)::bigint as companies,
    min(s.filed_date) as first_filed, max(s.filed_date) as last_filed
from concept_map m
left join staged_facts s on s.concept = m.source_concept and s.unit = m.unit
group by m.metric, m.source_concept, m.unit, m.priority
