-- Month-ends where the score moved by three or more points, with flipped signals.
with h as (
    select *,
        lag(as_of_date) over w as previous_date,
        lag(f_score) over w as previous_f_score,
        lag(f_roa_positive) over w as p1, lag(f_cfo_positive) over w as p2,
        lag(f_roa_improving) over w as p3, lag(f_cash_exceeds_earnings) over w as p4,
        lag(f_leverage_falling) over w as p5, lag(f_liquidity_improving) over w as p6,
        lag(f_no_dilution) over w as p7, lag(f_margin_improving) over w as p8,
        lag(f_turnover_improving) over w as p9
    from monthly_screen
    window w as (partition by ticker order by as_of_date)
)
select ticker, cik, as_of_date, previous_date, fiscal_year_end, previous_f_score, f_score,
    (f_score - previous_f_score)::integer as change,
    list_filter([
        case when f_roa_positive is distinct from p1 then 'f_roa_positive' end,
        case when f_cfo_positive is distinct from p2 then 'f_cfo_positive' end,
        case when f_roa_improving is distinct from p3 then 'f_roa_improving' end,
        case when f_cash_exceeds_earnings is distinct from p4 then 'f_cash_exceeds_earnings' end,
        case when f_leverage_falling is distinct from p5 then 'f_leverage_falling' end,
        case when f_liquidity_improving is distinct from p6 then 'f_liquidity_improving' end,
        case when f_no_dilution is distinct from p7 then 'f_no_dilution' end,
        case when f_margin_improving is distinct from p8 then 'f_margin_improving' end,
        case when f_turnover_improving is distinct from p9 then 'f_turnover_improving' end
    ], lambda x: x is not null) as changed_signals
from h
where previous_f_score is not null and abs(f_score - previous_f_score) >= 3
