-- Each series' value at 2024-01-15 12:00 (default parameter).
select user_id, event_type, value, version_number, valid_from
from events_value_versions
where valid_from <= timestamp '2024-01-15 12:00:00'
  and (valid_to is null or timestamp '2024-01-15 12:00:00' < valid_to)
