-- One row per filing seen in the staged reports.
select cik, accession_number, form, filed_date, max(ticker) as ticker, max(filer_cik) as filer_cik,
    count(*)::bigint as reports, count(distinct concept)::bigint as concepts,
    count(distinct (coalesce(strftime(period_start, '%Y-%m-%d'), ''), period_end))::bigint as periods,
    form like '%/A' as is_amendment
from staged_facts
group by cik, accession_number, form, filed_date
