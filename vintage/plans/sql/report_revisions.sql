-- Every mapped report with the previous report's value of the same fact.
select metric_fact_id, ticker, cik, metric, period_start, period_end, filed_date,
    accession_number, form, value, previous_value,
    coalesce(previous_value is not null and previous_value <> value, false) as is_changed
from (
    select *, lag(value) over (partition by cik, metric, period_start, period_end
                               order by filed_date, accession_number) as previous_value
    from mapped_facts
)
