"""A small invented filing history of one company and its predecessor, with the
answers worked out by hand.  Every name, number and accession here is made up
for the tests.

Company KELPRW (cik 0004567001) took over the history of an earlier registrant
(cik 0004567000).  Amounts are in millions unless written out.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

CIK = "0004567001"
PREDECESSOR = "0004567000"

# The tag map: metric, tag, priority, unit, balance type.
CONCEPT_MAP = [
    ("revenue", "SalesOfGoodsAndServicesNet", 1, "USD", "duration"),
    ("revenue", "TotalRevenuesReported", 2, "USD", "duration"),
    ("revenue", "NetSalesRevenueAmount", 3, "USD", "duration"),
    ("revenue", "RevenuesGrossOfSalesTaxes", 4, "USD", "duration"),
    ("cost_of_revenue", "CostOfSalesTotal", 1, "USD", "duration"),
    ("gross_profit", "GrossMarginAmount", 1, "USD", "duration"),
    ("operating_income", "IncomeLossFromOperations", 1, "USD", "duration"),
    ("net_income", "NetIncomeLossToParent", 1, "USD", "duration"),
    ("net_income_incl_nci", "ConsolidatedNetIncomeLoss", 1, "USD", "duration"),
    ("operating_cash_flow", "NetCashFromOperatingActivities", 1, "USD", "duration"),
    ("capex", "PurchasesOfPropertyPlantEquipment", 1, "USD", "duration"),
    ("diluted_shares", "DilutedWeightedAverageSharesOutstanding", 1, "shares", "duration"),
    ("total_assets", "TotalAssetsAmount", 1, "USD", "instant"),
    ("current_assets", "TotalCurrentAssets", 1, "USD", "instant"),
    ("current_liabilities", "TotalCurrentLiabilities", 1, "USD", "instant"),
    ("shareholders_equity", "EquityAttributableToParent", 1, "USD", "instant"),
    ("total_equity", "EquityIncludingMinorityInterest", 1, "USD", "instant"),
    ("long_term_debt", "LongTermDebtExcludingCurrentPortion", 1, "USD", "instant"),
    ("long_term_debt_current", "CurrentPortionOfLongTermDebt", 1, "USD", "instant"),
    ("long_term_debt_incl_current", "LongTermDebtAllMaturities", 1, "USD", "instant"),
    ("long_term_debt_incl_leases", "DebtAndFinanceLeaseObligationsTotal", 1, "USD", "instant"),
    ("total_debt_reported", "TotalDebtShortAndLongTerm", 1, "USD", "instant"),
    ("short_term_borrowings", "ShortTermBorrowingsAmount", 1, "USD", "instant"),
    ("commercial_paper", "CommercialPaperOutstanding", 1, "USD", "instant"),
]

# Filings: label -> (filing cik, form, filed, accession).  Fiscal years end on 30 June; there is no
# report for fiscal 2020.
FILINGS = {
    "annual-2019": (PREDECESSOR, "10-K", "2019-09-10", "0004567000-19-000031"),
    "annual-2021": (CIK, "10-K", "2021-09-08", "0004567001-21-000044"),
    "first-quarter": (CIK, "10-Q", "2021-11-04", "0004567001-21-000052"),
    "nine-months": (CIK, "10-Q", "2022-05-06", "0004567001-22-000017"),
    "press-release": (CIK, "8-K", "2022-08-19", "0004567001-22-000029"),
    "annual-2022": (CIK, "10-K", "2022-09-07", "0004567001-22-000033"),
    "next-quarter": (CIK, "10-Q", "2022-11-03", "0004567001-22-000041"),
    "amended-2022": (CIK, "10-K/A", "2022-12-15", "0004567001-22-000048"),
    "annual-2023": (CIK, "10-K", "2023-09-06", "0004567001-23-000035"),
}

M = 1_000_000


def year(y: int) -> tuple[str, str]:
    return f"{y - 1}-07-01", f"{y}-06-30"


SALES, REVENUES = "SalesOfGoodsAndServicesNet", "TotalRevenuesReported"
INCOME, CASH, MARGIN = "NetIncomeLossToParent", "NetCashFromOperatingActivities", "GrossMarginAmount"
SHARES, ASSETS = "DilutedWeightedAverageSharesOutstanding", "TotalAssetsAmount"

# (filing, tag, unit, start, end, value, frame)
VALUES = [
    ("annual-2019", REVENUES, "USD", *year(2019), 640 * M, None),
    ("annual-2019", INCOME, "USD", *year(2019), 32 * M, None),
    ("annual-2019", ASSETS, "USD", None, "2019-06-30", 900 * M, None),
    # A loss, and a cash flow of exactly zero.
    ("annual-2021", REVENUES, "USD", *year(2021), 700 * M, None),
    ("annual-2021", INCOME, "USD", *year(2021), -14 * M, None),
    ("annual-2021", CASH, "USD", *year(2021), 0, None),
    ("annual-2021", MARGIN, "USD", *year(2021), 210 * M, None),
    ("annual-2021", SHARES, "shares", *year(2021), 50 * M, None),
    ("annual-2021", ASSETS, "USD", None, "2021-06-30", 1000 * M, None),
    ("annual-2021", "TotalCurrentAssets", "USD", None, "2021-06-30", 300 * M, None),
    ("annual-2021", "TotalCurrentLiabilities", "USD", None, "2021-06-30", 200 * M, None),
    ("annual-2021", "LongTermDebtAllMaturities", "USD", None, "2021-06-30", 250 * M, None),
    ("first-quarter", SALES, "USD", "2021-07-01", "2021-09-30", 180 * M, None),
    ("nine-months", SALES, "USD", "2021-07-01", "2022-03-31", 555 * M, None),
    ("nine-months", INCOME, "USD", "2021-07-01", "2022-03-31", 21 * M, None),
    ("press-release", INCOME, "USD", *year(2022), 31 * M, None),
    # Last year's revenue comes back under another tag and with another value.
    ("annual-2022", SALES, "USD", *year(2021), 705 * M, None),
    ("annual-2022", SALES, "USD", *year(2022), 760 * M, None),
    ("annual-2022", SALES, "USD", *year(2022), 760 * M, "CY2022"),
    ("annual-2022", REVENUES, "USD", *year(2022), 761 * M, None),
    # A fourth quarter that was reported, one million off the difference of 760 and 555.
    ("annual-2022", SALES, "USD", "2022-04-01", "2022-06-30", 204 * M, None),
    ("annual-2022", INCOME, "USD", *year(2022), 30 * M, None),
    ("annual-2022", CASH, "USD", *year(2022), 41 * M, None),
    ("annual-2022", MARGIN, "USD", *year(2022), 247 * M, None),
    ("annual-2022", SHARES, "shares", *year(2022), 50_000, None),
    ("annual-2022", ASSETS, "USD", None, "2022-06-30", 1100 * M, None),
    ("annual-2022", "TotalCurrentAssets", "USD", None, "2022-06-30", 330 * M, None),
    ("annual-2022", "TotalCurrentLiabilities", "USD", None, "2022-06-30", 210 * M, None),
    ("annual-2022", "LongTermDebtExcludingCurrentPortion", "USD", None, "2022-06-30", 220 * M, None),
    ("annual-2022", "CurrentPortionOfLongTermDebt", "USD", None, "2022-06-30", 20 * M, None),
    ("annual-2022", "EquityAttributableToParent", "USD", None, "2022-06-30", 500 * M, None),
    ("annual-2022", "FinishedGoodsOnHand", "USD", None, "2022-06-30", 70 * M, None),
    ("next-quarter", SALES, "USD", "2021-07-01", "2021-09-30", 180_000_010, None),
    ("amended-2022", SALES, "USD", *year(2022), 748 * M, None),
    ("annual-2023", SHARES, "shares", *year(2022), 50 * M, None),
    ("annual-2023", SALES, "USD", *year(2023), 800 * M, None),
    ("annual-2023", INCOME, "USD", *year(2023), 0, None),
    ("annual-2023", ASSETS, "USD", None, "2023-06-30", 1200 * M, None),
]


def raw_rows() -> pd.DataFrame:
    rows = []
    for label, tag, unit, start, end, value, frame in VALUES:
        cik, form, filed, accn = FILINGS[label]
        loaded = dt.datetime.fromisoformat(filed) + dt.timedelta(days=1, hours=6)
        fy = int(filed[:4]) - (1 if form.startswith("10-K") else 0)
        fp = "FY" if form.startswith("10-K") else "Q1"
        rows.append(dict(
            ticker="KELPRW", cik=cik, entity_name=" Kelp Harbour  Foods " if cik == CIK else "Tidewater Kelp Works",
            taxonomy="core-gaap", concept=tag, unit=unit, period_start=start, period_end=end,
            value=float(value), accession_number=accn, fiscal_year=fy, fiscal_period=fp,
            form=form, filed_date=filed, frame=frame, loaded_at=loaded,
        ))
    return pd.DataFrame(rows).astype({"fiscal_year": "int32", "loaded_at": "datetime64[us]"})


def write_scenario(folder: str, raw: pd.DataFrame | None = None) -> str:
    """Write the scenario's input tables as Parquet files into ``folder``."""
    raw = raw_rows() if raw is None else raw
    raw.to_parquet(os.path.join(folder, "reported_facts.parquet"), index=False)
    cm = pd.DataFrame(CONCEPT_MAP, columns=["metric", "source_concept", "priority", "unit",
                                             "balance_type"]).astype({"priority": "int32"})
    cm.to_parquet(os.path.join(folder, "concept_map.parquet"), index=False)
    pd.DataFrame({"ticker": ["OTHERX"], "sector": ["Energy"]}).to_parquet(
        os.path.join(folder, "company_universe.parquet"), index=False)
    pd.DataFrame({"ticker": ["KELPRW"], "cik": [PREDECESSOR], "company_name": ["Tidewater Kelp Works"],
                  "note": ["earlier registrant, invented for the tests"]}).to_parquet(
        os.path.join(folder, "predecessor_registrants.parquet"), index=False)
    probes = pd.DataFrame({
        "probe_id": pd.Series([1, 2, 3, 4], dtype="int64"),
        "ticker": ["KELPRW", "KELPRW", "KELPRW", "NOPE"],
        "metric": ["revenue", "revenue", "total_assets", "revenue"],
        "period_start": [dt.date(2021, 7, 1), dt.date(2021, 7, 1), None, dt.date(2021, 7, 1)],
        "period_end": [dt.date(2022, 6, 30)] * 4,
        "as_of_date": [dt.date(2022, 12, 15), dt.date(2022, 12, 16), dt.date(2022, 10, 1),
                       dt.date(2022, 12, 16)],
    })
    probes.to_parquet(os.path.join(folder, "knowledge_probes.parquet"), index=False)
    return folder
