import math

import pytest

from lineworks import jobs
from lineworks.plans import factors
from tests.golden import EXPECTED, write_golden


@pytest.fixture(scope="module")
def golden_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_golden(spark, folder)
    return folder


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name,expected,ordered", EXPECTED, ids=[e[0] for e in EXPECTED])
def test_golden_report(spark, golden_folder, name, expected, ordered):
    rows = [tuple(r) for r in getattr(jobs, name)(spark, golden_folder).collect()]
    if not ordered:
        rows, expected = sorted(rows, key=repr), sorted(expected, key=repr)
    assert len(rows) == len(expected), rows
    for got, want in zip(rows, expected):
        assert len(got) == len(want) and all(_same(g, w) for g, w in zip(got, want)), (got, want)


def test_top_factors_with_caller_labels(spark, golden_folder):
    from lineworks.jobs import LineInputs

    stops = LineInputs(spark, golden_folder).stops
    rows = [tuple(r) for r in factors.top_factors_labelled(stops, {6: "Motor", 2: "Changeover"}).collect()]
    assert rows == [(6, "Motor", 65.0), (2, "Changeover", 60.0), (4, "4", 30.0), (12, "12", 12.0), (1, "1", 10.0)]
