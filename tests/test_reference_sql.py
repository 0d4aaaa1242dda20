"""Every job that has reference SQL returns exactly the rows of that SQL (DuckDB) on the same tables.

The smallest data folder and the folder of odd rows (NULLs, repeated rows and
repeated keys) are both checked.
"""

import os

import pytest

from pumpsignal import jobs
from pumpsignal.reference_sql import ORACLES
from tests.compare import diff

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    base = os.path.join(data_root, folder)
    problem = diff(getattr(jobs, name)(spark, base), ORACLES[name], base)
    assert problem is None, f"{name} on {folder}: {problem}"
