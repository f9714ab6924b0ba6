-- Raw rows, staging keys and removed repeats per ticker.
with wanted as (
    select r.* from reported_facts r
    where r.taxonomy = 'core-gaap' and r.form in ('10-K', '10-K/A', '10-Q', '10-Q/A')
      and exists (select 1 from concept_map m where m.source_concept = r.concept and m.unit = r.unit)
),
current_cik as (
    select w.ticker, max(w.cik) as current_cik from wanted w
    where not exists (select 1 from predecessor_registrants p where p.ticker = w.ticker and p.cik = w.cik)
    group by w.ticker
),
typed as (
    select w.ticker, coalesce(c.current_cik, w.cik) as cik, w.concept, w.unit, w.period_start,
        w.period_end, w.accession_number, w.frame
    from wanted w left join current_cik c on c.ticker = w.ticker
    where (w.period_start is null or (regexp_full_match(w.period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      and try_strptime(w.period_start, '%Y-%m-%d') is not null))
      and regexp_full_match(w.period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      and try_strptime(w.period_end, '%Y-%m-%d') is not null
      and regexp_full_match(w.filed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      and try_strptime(w.filed_date, '%Y-%m-%d') is not null
      and w.value is not null
),
keys as (
    select ticker, cik, concept, unit, period_start, period_end, accession_number,
        count(*) as n, bool_or(frame is null) and bool_or(frame is not null) as both_frames
    from typed group by all
)
select ticker, sum(n)::bigint as raw_rows, count(*)::bigint as staged_rows,
    (sum(n) - count(*))::bigint as removed_rows, count(*) filter (where both_frames)::bigint as framed_pairs
from keys group by ticker
