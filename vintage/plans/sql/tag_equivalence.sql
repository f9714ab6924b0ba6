-- Pairs of tags that one filing reports for the same unit and period, from mapped tags to all others.
with points as (
    select cik, accession_number, form, filed_date, unit, period_start, period_end, concept, max(value) as value
    from reported_facts
    where taxonomy = 'core-gaap' and form in ('10-K', '10-K/A', '10-Q', '10-Q/A') and value is not null
    group by all
)
select
    m.metric,
    m.source_concept,
    o.concept as other_concept,
    m.unit,
    om.metric as other_metric,
    count(*) as points,
    count(*) filter (abs(p.value - o.value) <= 0.0001 * greatest(abs(p.value), abs(o.value))) as equal_points,
    count(distinct p.cik) as companies,
    equal_points / points as share_equal
from points p
join (select distinct metric, source_concept, unit from concept_map) m on m.source_concept = p.concept and m.unit = p.unit
join points o
  on o.cik = p.cik and o.accession_number = p.accession_number and o.form = p.form and o.filed_date = p.filed_date
 and o.unit = p.unit and o.period_start is not distinct from p.period_start and o.period_end = p.period_end
 and o.concept <> p.concept
left join (select distinct metric, source_concept, unit from concept_map) om on om.source_concept = o.concept and om.unit = o.unit
group by m.metric, m.source_concept, o.concept, m.unit, om.metric
