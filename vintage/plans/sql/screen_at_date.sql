-- The screen at 2024-12-31 (default parameter).
select as_of_date, ticker, cik, company_name, sector, fiscal_year_end, f_score,
    f_score_signals_available, gross_margin, net_margin, accruals_ratio, debt_to_equity
from monthly_screen
where as_of_date = date '2024-12-31'
