-- Restatements by the month they became public.
select date_trunc('month', first_filed_date)::date as filing_month,
    count(*)::bigint as restatements,
    count(*) filter (where is_tag_switch)::bigint as tag_switches,
    count(distinct cik)::bigint as companies,
    count(distinct fact_key)::bigint as facts
from fact_versions
where is_restatement
group by 1
