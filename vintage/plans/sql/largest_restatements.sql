-- Changed reports ranked by relative change, with a readable label.
select
    row_number() over (
        order by abs(value - previous_value) / nullif(abs(previous_value), 0) desc nulls last,
                 cik, metric, period_start nulls first, period_end, filed_date, accession_number
    )::bigint as rank,
    ticker, metric, period_end, filed_date, form,
    case when previous_value <> 0 then
        printf('%.1fM -> %.1fM (%+.1f%%)',
               round(previous_value / 1e6 * 10) / 10 + 0.0,
               round(value / 1e6 * 10) / 10 + 0.0,
               round(100.0 * (value - previous_value) / abs(previous_value) * 10) / 10 + 0.0)
    end as revision
from report_revisions
where previous_value <> value
