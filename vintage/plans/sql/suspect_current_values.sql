-- Current values whose magnitude lies near a power of 1,000 times the median of their series.
with current_values as (
    select * from fact_versions
    where is_current and value <> 0 and period_grain in ('annual', 'quarter', 'instant')
),
series as (
    select cik, metric, period_grain, median(abs(value)) as typical_value, count(*) as series_values
    from current_values group by all
),
sized as (
    select v.*, typical_value, series_values, log10(abs(value) / typical_value) as size
    from current_values v join series using (cik, metric, period_grain)
)
select
    version_id, ticker, cik, metric, period_grain, period_start, period_end, accession_number, value, typical_value,
    cast(3 * round(size / 3) as int) as power_of_ten,
    value / pow(10, 3 * round(size / 3)) as suggested_value,
    series_values
from sized
where round(size / 3) <> 0 and abs(size - 3 * round(size / 3)) < 0.5
