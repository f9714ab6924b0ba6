"""Trailing twelve months against a month-by-month search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vintage.config import Settings
from vintage.operators.trailing import trailing_twelve_months

D, DAY = dt.date, dt.timedelta(days=1)
SETTINGS = Settings(horizon=D(2013, 12, 31))
COLUMNS = (
    "cik string, ticker string, metric string, period_grain string, period_start date, period_end date, value double, "
    "valid_from date, valid_to date, is_scale_error boolean, is_derived boolean"
)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    days = (first + DAY * i for i in range((last - first).days + 1))
    return [d for d in days if (d + DAY).day == 1]


def plain_sums(rows: list[tuple]) -> set[tuple]:
    found = set()
    for series in {(r[0], r[2]) for r in rows if r[2] == "revenue"}:
        for m in month_ends(SETTINGS.first_screen_date, SETTINGS.horizon):
            known = {}
            for r in rows:
                if (r[0], r[2]) == series and r[3] == "quarter" and not r[9] and r[7] <= m and (r[8] is None or m < r[8]):
                    known[r[5]] = max(known.get(r[5], (D.min,)), (r[4], r[6], r[1], r[10]))
            run, end = [], max(known, default=None)
            while end in known and len(run) < 4:
                run.append(known[end])
                end = run[-1][0] - DAY
            if len(run) == 4:
                last = max(known)
                total = sum(q[1] for q in run)
                found.add((series[0], max(q[2] for q in run), series[1], m, run[-1][0], last, total, sum(q[3] for q in run)))
    return found


def random_rows(seed: int) -> list[tuple]:
    """Quarters with restated, late, lapsed, missing, odd and repeated ones, made up for the test."""
    rng, rows = random.Random(seed), []
    starts = [D(2009 + q // 4, 1 + 3 * (q % 4), 1) for q in range(18)]
    for cik in "123456":
        for start, after in zip(starts, starts[1:]):
            if rng.random() < 0.08:
                continue
            for _ in range(rng.choice([1, 1, 1, 2])):
                begin = start + DAY * rng.choice([0] * 9 + [3])
                opened = after + DAY * rng.randint(5, 90)
                for _ in range(rng.choice([1, 1, 2, 3])):
                    closed = None if rng.random() < 0.6 else opened + DAY * rng.randint(1, 300)
                    rows.append((cik, rng.choice("AB"), rng.choice(["revenue"] * 9 + ["assets"]), rng.choice(["quarter"] * 20 + ["annual"]),
                                 begin, after - DAY, float(rng.randint(-5, 50)), opened, closed, rng.random() < 0.05, rng.random() < 0.2))
                    if closed is None:
                        break
                    opened = closed + DAY * rng.choice([0, 0, 40])
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_sums_as_a_search_at_every_month_end(spark, seed):
    rows = random_rows(seed)
    concepts = [("revenue", "duration", "USD"), ("revenue", "duration", "USD"), ("assets", "instant", "USD")]
    concept_map = spark.createDataFrame(concepts, "metric string, balance_type string, unit string")
    got = [tuple(r) for r in trailing_twelve_months(spark.createDataFrame(rows, COLUMNS), concept_map, SETTINGS).collect()]
    want = plain_sums(rows)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 20


def test_a_gap_is_not_bridged_by_an_older_run(spark):
    quarters = [(D(2010, 1, 1), D(2010, 3, 31)), (D(2010, 4, 1), D(2010, 6, 30)), (D(2010, 7, 1), D(2010, 9, 30)),
                (D(2010, 10, 1), D(2010, 12, 31)), (D(2011, 4, 1), D(2011, 6, 30))]
    rows = [("1", "A", "revenue", "quarter", a, b, 10.0 ** i, b + DAY * 20, None, False, i == 3) for i, (a, b) in enumerate(quarters)]
    concept_map = spark.createDataFrame([("revenue", "duration", "USD")], "metric string, balance_type string, unit string")
    got = trailing_twelve_months(spark.createDataFrame(rows, COLUMNS), concept_map, SETTINGS).orderBy("as_of_date").collect()
    assert [r.as_of_date for r in got] == month_ends(D(2011, 1, 20), D(2011, 7, 19))
    assert {(r.value, r.derived_quarters, r.period_start, r.period_end) for r in got} == {(1111.0, 1, D(2010, 1, 1), D(2010, 12, 31))}
