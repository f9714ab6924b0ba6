-- Child keys without a parent row.
select 'build_mapped_facts.metric' as target, m.metric as value, count(*)::bigint as occurrences
from mapped_facts m
where m.metric is not null and m.metric not in (select metric from concept_map where metric is not null)
group by m.metric
union all
select 'build_fundamentals.ticker', f.ticker, count(*)::bigint
from fundamentals f
where f.ticker is not null and f.ticker not in (select ticker from companies where ticker is not null)
group by f.ticker
