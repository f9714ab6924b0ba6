-- One company's annual values known on 2023-03-01 (default parameters).
select ticker, metric, period_end, value, version_number, valid_from, valid_to, is_scale_error
from fact_versions
where ticker = 'QVMRXA' and period_grain = 'annual'
  and valid_from <= date '2023-03-01' and (valid_to is null or date '2023-03-01' < valid_to)
