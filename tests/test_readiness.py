import math

import pytest

from orchard.plans import readiness as rd
from tests.oracle import check

SQL_CHECKED = [
    "readiness_panel_ingest", "readiness_year_codes", "readiness_level_shares", "readiness_group_means", "readiness_describe",
    "readiness_distinct_values", "readiness_corr_matrix", "readiness_trend_series",
    "readiness_density_histogram", "readiness_kernel_density", "readiness_contingency_table",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    df = getattr(rd, name)(spark, root)
    check(df, getattr(rd, f"{name.upper()}_SQL"), root)


def test_ols_matches_numpy(spark, sf001):
    import numpy as np

    table = {r.term: r for r in rd.readiness_ols(spark, sf001).collect()}
    rows = rd.ols_rows(spark, sf001).select("StudentGroup", "num_year", "Percent").collect()
    levels = sorted({r.StudentGroup for r in rows})
    x = np.array([[1.0] + [1.0 if r.StudentGroup == lv else 0.0 for lv in levels[1:]] + [r.num_year] for r in rows])
    y = np.array([r.Percent for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert math.isclose(table["Intercept"].estimate, beta[0], rel_tol=1e-8)
    assert math.isclose(table["num_year"].estimate, beta[-1], rel_tol=1e-8)
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(table["num_year"].r2, r2, rel_tol=1e-8)


def test_z_matrix_laws(spark, sf001):
    rows = rd.readiness_z_matrix(spark, sf001).collect()
    cell = {(r.Measure, r.year_a, r.year_b): r for r in rows}
    for (m, a, b), r in cell.items():
        other = cell[(m, b, a)]
        if r.z is not None:
            assert math.isclose(r.z, -other.z, abs_tol=1e-12) and math.isclose(r.p, other.p)
        if a == b and r.z is not None:
            assert r.z == 0.0 and r.p == 1.0


def test_pairwise_ztests_bonferroni(spark, sf0001):
    rows = rd.readiness_pairwise_ztests(spark, sf0001).collect()
    for r in rows:
        assert r.year_a < r.year_b
        if r.p is not None:
            assert r.significant == (r.p < 0.05 / r.m)


def test_residual_diagnostics_shape(spark, sf001):
    rows = rd.readiness_residual_diagnostics(spark, sf001).collect()
    kinds = {}
    for r in rows:
        kinds.setdefault(r.kind, []).append(r)
    n = len(kinds["series"])
    assert len(kinds["qq"]) == n and len(kinds["acf"]) == 21 and len(kinds["qq_line"]) == 2
    acf = {r.i: r.y for r in kinds["acf"]}
    assert math.isclose(acf[0], 1.0)
    qq = sorted(kinds["qq"], key=lambda r: r.i)
    assert all(a.y <= b.y for a, b in zip(qq, qq[1:]))
    assert math.isclose(sum(r.y for r in kinds["series"]), 0.0, abs_tol=1e-6)
