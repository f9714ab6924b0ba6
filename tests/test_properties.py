"""Property tests: the version history against a brute-force statement of the
rules, on random small report series, in any row order and partitioning."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vintage.operators.versions import build_fact_versions

VALUES = [0.0, 100.0, 100.005, 100.02, 100_000.0, 100_000_000.0, -100.0, 1000.0, 0.1]
START = dt.date(2020, 1, 1)

report = st.tuples(
    st.sampled_from(["0000000001", "0000000002"]),  # cik
    st.sampled_from([None, dt.date(2019, 1, 1)]),  # period start (instant or duration)
    st.integers(0, 20),  # filing day offset
    st.integers(0, 3),  # accession suffix
    st.sampled_from(VALUES),
    st.sampled_from(["TagA", "TagB"]),
)


def _round_half_away(x: float) -> float:
    return math.copysign(math.floor(abs(x) + 0.5), x)


def brute_force(rows, tol=0.0001, log_tol=0.02):
    facts = {}
    for cik, start, day, acc, value, concept in rows:
        facts.setdefault((cik, start), []).append((day, f"acc-{acc}", value, concept))
    out = {}
    for key, reports in facts.items():
        daily = {}
        for day, acc, value, concept in reports:
            if day not in daily or acc > daily[day][0]:
                daily[day] = (acc, value, concept)
        versions, prev = [], None
        for day in sorted(daily):
            acc, value, concept = daily[day]
            opens = prev is None or (
                max(abs(value), abs(prev)) != 0 and abs(value - prev) > tol * max(abs(value), abs(prev))
            )
            if opens:
                versions.append([value, concept, day, day, 1])
            else:
                versions[-1][3] = day
                versions[-1][4] += 1
            prev = value
        current = versions[-1][0]
        for n, (value, concept, first, last, times) in enumerate(versions, 1):
            superseded = n < len(versions)
            scale = False
            if superseded and value != 0 and current != 0:
                ratio = math.log10(abs(current) / abs(value))
                k = _round_half_away(ratio / 3)
                scale = k != 0 and abs(ratio - 3 * k) < log_tol
            prev_v = versions[n - 2] if n > 1 else None
            out[(key, n)] = (
                value, first, last, times,
                prev_v[0] if prev_v else None,
                bool(prev_v) and prev_v[1] != concept,
                scale,
                None if n == len(versions) else versions[n][2],
            )
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(report, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_versions_match_brute_force(spark, rows, parts):
    # Mapped facts hold one report per fact and accession.
    seen, unique = set(), []
    for row in rows:
        if (row[0], row[1], row[3]) not in seen:
            seen.add((row[0], row[1], row[3]))
            unique.append(row)
    rows = unique
    data = [
        dict(ticker="TICKER", cik=cik, metric="revenue", period_grain="annual", period_start=start,
             period_end=dt.date(2019, 12, 31), value=value, concept=concept, form="10-K",
             accession_number=f"acc-{acc}", filed_date=START + dt.timedelta(days=day))
        for cik, start, day, acc, value, concept in reversed(rows)
    ]
    schema = ("ticker string, cik string, metric string, period_grain string, period_start date, "
              "period_end date, value double, concept string, form string, "
              "accession_number string, filed_date date")
    mapped = spark.createDataFrame(data, schema).repartition(parts)
    got = {}
    for r in build_fact_versions(mapped).collect():
        got[((r.cik, r.period_start), r.version_number)] = (
            r.value, (r.first_filed_date - START).days, (r.last_confirmed_date - START).days,
            r.times_reported, r.previous_version_value, r.is_tag_switch, r.is_scale_error,
            None if r.valid_to is None else (r.valid_to - START).days - 1,
        )
        assert r.valid_from == r.first_filed_date + dt.timedelta(days=1)
        assert r.is_current == (r.valid_to is None)
    assert got == brute_force(rows)
