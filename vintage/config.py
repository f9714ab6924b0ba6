"""Parameters of the warehouse build.

All thresholds that decide results live here, so a caller can change them in one
place and every job sees the same values.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Filing forms whose values enter the warehouse: annual and quarterly reports and
# their amendments.  Current reports (8-K) and others are left out.
ACCEPTED_FORMS = ("10-K", "10-K/A", "10-Q", "10-Q/A")

# Taxonomy that holds the financial statement tags.
CORE_TAXONOMY = "core-gaap"

# The 21 standard metrics, in report order.
METRICS = (
    "revenue",
    "cost_of_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
    "net_income_incl_nci",
    "operating_cash_flow",
    "capex",
    "diluted_shares",
    "total_assets",
    "current_assets",
    "current_liabilities",
    "shareholders_equity",
    "total_equity",
    "long_term_debt",
    "long_term_debt_current",
    "long_term_debt_incl_current",
    "long_term_debt_incl_leases",
    "total_debt_reported",
    "short_term_borrowings",
    "commercial_paper",
)

# Metrics shown by the coverage report, in column order.
COVERAGE_METRICS = (
    "revenue",
    "net_income",
    "operating_cash_flow",
    "gross_profit",
    "cost_of_revenue",
    "total_assets",
    "current_assets",
    "current_liabilities",
    "long_term_debt",
    "long_term_debt_incl_current",
    "diluted_shares",
)


@dataclass(frozen=True)
class Settings:
    """Thresholds and dates of one build.  Ranges include both ends."""

    restatement_tolerance: float = 0.0001  # relative change that opens a new version
    scale_log_tolerance: float = 0.02  # distance in log10 from a power of 1,000
    knowledge_lag_days: int = 1  # a filing is public the day after it is filed
    quarter_days: tuple[int, int] = (80, 100)
    year_days: tuple[int, int] = (350, 380)
    nine_month_days: tuple[int, int] = (260, 285)
    q4_gap_days: tuple[int, int] = (80, 100)
    consecutive_year_days: tuple[int, int] = (350, 380)
    calendar_start: dt.date = dt.date(2009, 1, 1)
    first_screen_date: dt.date = dt.date(2010, 1, 31)
    horizon: dt.date = dt.date(2026, 12, 31)
    forms: tuple[str, ...] = ACCEPTED_FORMS
    taxonomy: str = CORE_TAXONOMY
    metrics: tuple[str, ...] = field(default=METRICS)

    def fingerprint(self) -> str:
        """Text that changes whenever a setting that affects results changes."""
        return repr(self)


DEFAULT_SETTINGS = Settings()
