-- Every company's annual values known on 2023-03-01 (default parameter).
select ticker, cik, metric, period_start, period_end, value, version_number, valid_from,
    valid_to, is_scale_error
from fact_versions
where period_grain = 'annual'
  and valid_from <= date '2023-03-01' and (valid_to is null or date '2023-03-01' < valid_to)
