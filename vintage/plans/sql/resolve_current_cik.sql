-- Current registrant of every (ticker, filing registrant) pair of wanted raw rows.
with wanted as (
    select r.* from reported_facts r
    where r.taxonomy = 'core-gaap' and r.form in ('10-K', '10-K/A', '10-Q', '10-Q/A')
      and exists (select 1 from concept_map m where m.source_concept = r.concept and m.unit = r.unit)
),
current_cik as (
    select w.ticker, max(w.cik) as current_cik from wanted w
    where not exists (select 1 from predecessor_registrants p where p.ticker = w.ticker and p.cik = w.cik)
    group by w.ticker
)
select w.ticker, w.cik as filer_cik, coalesce(any_value(c.current_cik), w.cik) as current_cik,
    exists (select 1 from predecessor_registrants p where p.ticker = w.ticker and p.cik = w.cik) as is_predecessor,
    count(*)::bigint as raw_rows
from wanted w left join current_cik c on c.ticker = w.ticker
group by w.ticker, w.cik
