"""The approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import os

import numpy as np
import pytest

from vintage.plans import reports


@pytest.fixture(scope="module")
def folder(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


def test_companies_affected_estimate_within_five_percent(spark, folder):
    exact = {r.metric: r for r in reports.restatements_by_metric(spark, folder).collect()}
    approx = {r.metric: r for r in reports.restatements_by_metric_approx(spark, folder).collect()}
    assert set(exact) == set(approx)
    for metric, e in exact.items():
        a = approx[metric]
        assert a.changed_values == e.changed_values
        if e.companies_affected == 0:
            assert a.companies_affected_estimate == 0
        else:
            assert abs(a.companies_affected_estimate - e.companies_affected) <= 0.05 * e.companies_affected


def test_approximate_medians_within_the_middle_quantiles(spark, folder):
    versions = reports._versions(spark, folder).filter("is_restatement").toPandas()
    approx = {r.metric: r for r in reports.concept_switches_approx(spark, folder).collect()}
    for metric, group in versions.groupby("metric"):
        a = approx[metric]
        assert a.restatements == len(group)
        assert a.tag_switches == int(group.is_tag_switch.sum())
        for flag, est in ((True, a.median_pct_change_tag_switch), (False, a.median_pct_change_same_tag)):
            vals = (group[group.is_tag_switch == flag].change_vs_previous_pct.abs() * 100).dropna()
            if vals.empty:
                assert est is None
                continue
            lo, hi = np.quantile(vals, [0.49, 0.51], method="inverted_cdf")
            med = float(np.median(vals))
            assert lo <= est <= hi or abs(est - med) <= 0.02 * abs(med)
