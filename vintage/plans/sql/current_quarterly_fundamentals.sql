-- Current quarterly values, derived fourth quarters included.
select ticker, cik, metric, period_start, period_end, value, valid_from, is_derived
from fundamentals
where period_grain = 'quarter' and is_current
