-- Labelled screen at the latest month-end.
select ticker, company_name as company, coalesce(sector, 'Unassigned') as sector, as_of_date,
    fiscal_year_end, f_score, f_score_signals_available as signals_available,
    f_score_signals_available = 9 as complete_score,
    round(gross_margin * 10000) / 10000 as gross_margin,
    round(operating_margin * 10000) / 10000 as operating_margin,
    round(net_margin * 10000) / 10000 as net_margin,
    round(free_cash_flow_margin * 10000) / 10000 as fcf_margin,
    round(accruals_ratio * 10000) / 10000 as accruals_ratio,
    round(total_debt / 1e9 * 100) / 100 as total_debt_billions,
    total_debt_source as debt_source,
    round(debt_to_equity * 100) / 100 as debt_to_equity,
    round(revenue / 1e9 * 100) / 100 as revenue_billions,
    net_income_basis
from monthly_screen
where as_of_date = (select max(as_of_date) from monthly_screen)
