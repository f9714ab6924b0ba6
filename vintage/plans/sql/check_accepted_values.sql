-- Values outside the allowed lists of forms, period types and grains.
select 'build_staged_facts.form' as target, form as value, count(*)::bigint as occurrences
from staged_facts where form is not null and form not in ('10-K', '10-K/A', '10-Q', '10-Q/A') group by form
union all
select 'build_staged_facts.period_type', period_type, count(*)::bigint
from staged_facts where period_type is not null and period_type not in ('instant', 'duration') group by period_type
union all
select 'build_mapped_facts.period_grain', period_grain, count(*)::bigint
from mapped_facts where period_grain is not null
  and period_grain not in ('instant', 'quarter', 'annual', 'trailing_twelve_months', 'year_to_date')
group by period_grain
union all
select 'build_fundamentals.period_grain', period_grain, count(*)::bigint
from fundamentals where period_grain is not null and period_grain not in ('annual', 'quarter', 'instant')
group by period_grain
