-- Staged facts: wanted raw rows re-keyed to the current registrant, typed, and
-- reduced to one row per filing, tag, unit and period.
with wanted as (
    select r.*
    from reported_facts r
    where r.taxonomy = 'core-gaap'
      and r.form in ('10-K', '10-K/A', '10-Q', '10-Q/A')
      and exists (select 1 from concept_map m where m.source_concept = r.concept and m.unit = r.unit)
),
current_cik as (
    select w.ticker, max(w.cik) as current_cik
    from wanted w
    where not exists (
        select 1 from predecessor_registrants p where p.ticker = w.ticker and p.cik = w.cik
    )
    group by w.ticker
),
resolved as (
    select w.* exclude (cik), coalesce(c.current_cik, w.cik) as cik, w.cik as filer_cik
    from wanted w left join current_cik c on c.ticker = w.ticker
),
parsed as (
    select *,
        case when regexp_full_match(period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             then try_strptime(period_start, '%Y-%m-%d')::date end as ps,
        case when regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             then try_strptime(period_end, '%Y-%m-%d')::date end as pe,
        case when regexp_full_match(filed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             then try_strptime(filed_date, '%Y-%m-%d')::date end as fd
    from resolved
),
typed as (
    select * exclude (period_start, period_end, filed_date, ps, pe, fd, taxonomy),
        ps as period_start, pe as period_end, fd as filed_date
    from parsed
    where (period_start is null or ps is not null) and pe is not null and fd is not null
      and value is not null
),
deduped as (
    select *
    from typed
    qualify row_number() over (
        partition by cik, concept, unit, period_start, period_end, accession_number
        order by frame asc nulls last, ticker asc nulls last, value asc nulls last,
                 filed_date asc nulls last, loaded_at asc nulls last, form asc nulls last,
                 filer_cik asc nulls last, entity_name asc nulls last,
                 fiscal_year asc nulls last, fiscal_period asc nulls last
    ) = 1
)
select
    md5(concat_ws('|', cik, concept, unit, coalesce(strftime(period_start, '%Y-%m-%d'), ''),
                  strftime(period_end, '%Y-%m-%d'), accession_number)) as fact_id,
    ticker, cik, filer_cik, entity_name, concept, unit, period_start, period_end, value,
    accession_number, fiscal_year, fiscal_period, form, filed_date, frame, loaded_at,
    case when period_start is null then 'instant' else 'duration' end as period_type,
    (date_diff('day', period_start, period_end) + 1)::bigint as duration_days,
    form like '%/A' as is_amendment
from deduped
