-- Core tags of accepted forms that no metric maps.
select r.concept, r.unit, count(*)::bigint as reports, count(distinct r.ticker)::bigint as companies,
    max(r.filed_date) as last_filed
from reported_facts r
where r.taxonomy = 'core-gaap' and r.form in ('10-K', '10-K/A', '10-Q', '10-Q/A')
  and not exists (select 1 from concept_map m where m.source_concept = r.concept and m.unit = r.unit)
group by r.concept, r.unit
