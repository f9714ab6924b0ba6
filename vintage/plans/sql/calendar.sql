-- Calendar: one row per day from 2009-01-01 to the day of the latest load.
with bounds as (select max(loaded_at)::date as end_day from reported_facts),
days as (
    select unnest(generate_series(date '2009-01-01', end_day, interval 1 day))::date as date_day
    from bounds where end_day >= date '2009-01-01'
)
select date_day, year(date_day)::integer as calendar_year, quarter(date_day)::integer as calendar_quarter,
    month(date_day)::integer as calendar_month, date_day = last_day(date_day) as is_month_end
from days
