-- Reports that changed the previously reported value of their fact.
select metric_fact_id, ticker, cik, metric, period_start, period_end, filed_date,
    accession_number, form, value, previous_value
from report_revisions
where is_changed
