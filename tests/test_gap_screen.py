import math

import pytest

from orchard.plans.readiness import readiness_gap_screen
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_a_direct_computation(spark, request, folder):
    root = request.getfixturevalue(folder)
    groups = duck(root).sql("""
        WITH r AS (SELECT DISTINCT * FROM readiness WHERE Measure LIKE '%ReadinessFlag' AND MeasureValue = 'Y' AND Numerator IS NOT NULL),
        s AS (SELECT schoolyear, Measure, sum(Numerator) / sum(Denominator) AS rate FROM r WHERE OrganizationLevel = 'State' AND StudentGroupType = 'All' GROUP BY ALL)
        SELECT schoolyear, Measure, OrganizationId, StudentGroupType, StudentGroup, CAST(sum(Numerator) AS BIGINT), CAST(sum(Denominator) AS BIGINT), any_value(rate)
        FROM r LEFT JOIN s USING (schoolyear, Measure) WHERE (OrganizationLevel = 'State' AND StudentGroupType = 'All') IS NOT TRUE
        GROUP BY schoolyear, Measure, OrganizationId, StudentGroupType, StudentGroup HAVING sum(Denominator) > 0""").fetchall()
    z, p = {}, {}
    for *key, ready, children, rate in groups:
        if rate is not None and 0 < rate < 1:
            z[*key] = (ready / children - rate) / math.sqrt(rate * (1 - rate) / children)
            p.setdefault(tuple(key[:2]), []).append(math.erfc(abs(z[*key]) / math.sqrt(2)))

    def adjusted(family: tuple, own: float) -> float:
        all_p = p[family]
        return min(1.0, *(q * len(all_p) / sum(x <= q * (1 + 1e-12) for x in all_p) for q in all_p if q >= own * (1 - 1e-12)), 1.0)

    found = {tuple(r)[:5]: r for r in readiness_gap_screen(spark, root).collect()}
    assert len(found) == len(groups) > 0
    for *key, ready, children, _ in groups:
        r = found[tuple(key)]
        assert (r.ready, r.children) == (ready, children)
        if tuple(key) not in z:
            assert r.z is None and r.adjusted_p is None and r.differs is None
            continue
        expected = adjusted(tuple(key[:2]), math.erfc(abs(z[*key]) / math.sqrt(2)))
        assert r.z == pytest.approx(z[*key], abs=1e-9) and r.adjusted_p == pytest.approx(expected, rel=1e-6, abs=1e-12) and r.differs == (r.adjusted_p < 0.05)
