-- Companies scored and mean scores per sector and month-end.
select coalesce(sector, 'Unassigned') as sector, as_of_date,
    count(*)::bigint as companies, avg(f_score) as mean_f_score,
    count(*) filter (where f_score_signals_available = 9)::bigint as complete,
    avg(f_score_signals_available) as mean_signals_available
from monthly_screen
group by 1, 2
