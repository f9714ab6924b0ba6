-- Facts without exactly one current version.
select fact_key, count(*) filter (where is_current)::bigint as current_versions
from fact_versions group by fact_key
having count(*) filter (where is_current) <> 1
