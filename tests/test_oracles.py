"""Every job with an SQL statement of its result agrees with DuckDB on the shared tables.

Row order is ignored (positions are columns where order matters). The odd
tables carry nulls, repeated rows and repeated keys.
"""

import importlib
import os
import pkgutil

import pytest

import brewlytics.plans
from tests.helpers import assert_same_rows, duck


def _pairs():
    out = []
    for info in pkgutil.iter_modules(brewlytics.plans.__path__):
        mod = importlib.import_module(f"brewlytics.plans.{info.name}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((info.name, name))
    return out


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", PAIRS, ids=[f"{m}.{n}" for m, n in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, module, name):
    source = os.path.join(data_root, folder)
    mod = importlib.import_module(f"brewlytics.plans.{module}")
    job = getattr(mod, name)
    assert_same_rows(job(spark, source), duck(source), getattr(mod, name.upper() + "_SQL"))
