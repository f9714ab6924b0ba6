-- Per amended filing: values carried, values changed, mean relative change.
select max(ticker) as ticker, cik, accession_number, form, filed_date,
    count(*)::bigint as reports,
    count(*) filter (where is_changed)::bigint as changed,
    avg(case when is_changed and previous_value <> 0
             then abs(value - previous_value) / abs(previous_value) end) as mean_rel_change
from report_revisions
where form like '%/A'
group by cik, accession_number, form, filed_date
