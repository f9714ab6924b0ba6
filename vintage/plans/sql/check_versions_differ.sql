-- Consecutive versions within the restatement tolerance.
select version_id, fact_key, version_number, value, previous_version_value
from fact_versions
where previous_version_value is not null
  and abs(value - previous_version_value)
      <= 0.0001 * greatest(abs(value), abs(previous_version_value))
