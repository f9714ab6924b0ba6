-- Headline counts of reports.
select count(*)::bigint as total_reports,
    count(*) filter (where previous_value is null)::bigint as first_reports,
    count(*) filter (where previous_value = value)::bigint as unchanged_rereports,
    count(*) filter (where previous_value <> value)::bigint as changed_values
from report_revisions
