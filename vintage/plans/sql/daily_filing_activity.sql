-- Reports, companies and filings per filing day and form.
with typed as (
    select case when regexp_full_match(filed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then try_strptime(filed_date, '%Y-%m-%d')::date end as fd, form, cik, accession_number
    from reported_facts
)
select fd as filed_date, form, count(*)::bigint as reports, count(distinct cik)::bigint as companies,
    count(distinct accession_number)::bigint as accessions
from typed
where fd is not null
group by fd, form
