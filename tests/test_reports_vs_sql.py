"""Every report with reference SQL matches it on the sample and the odd tables."""

from __future__ import annotations

import pytest

from shopstream.plans import incremental, ingest, reports, runs
from shopstream.streaming import monitors
from shopstream.plans.sql import available, reference_sql
from tests.compare import assert_same, duck
from tests.conftest import data_dir

# Folders checked: a scale sample and a copy with nulls, repeats and odd keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = data_dir(request.param)
    return path, duck(path)


def _query(name):
    for module in (reports, ingest, incremental, monitors, runs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


# Reports with floating-point results, some rounded to 6 places, compare with a tolerance.
TOLERANCE = {"ab_test_significance": 1e-9, "first_order_delay": 1e-9, "conversion_change_drivers": 1.1e-6}


@pytest.mark.parametrize("name", available())
def test_report_matches_sql(spark, folder, name):
    path, con = folder
    result = _query(name)(spark, path)
    assert_same(result, con, reference_sql(name), rel=TOLERANCE.get(name, 0.0))
