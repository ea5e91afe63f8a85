"""Each job against its reference SQL, run by DuckDB over the same tables.

Runs over sf0.01 and, where present, over the small copy with nulls, repeated
rows and repeated keys.
"""

import os

import pytest

from tests.compare import assert_same
from tests.conftest import data_root
from tidemark.plans import landing_jobs, message_jobs, source_jobs

MODULES = [source_jobs, message_jobs, landing_jobs]
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_root(), f))]


def cases():
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL"):
                job = name[:-4].lower()
                if hasattr(mod, job):
                    for folder in FOLDERS:
                        yield pytest.param(mod, job, getattr(mod, name), folder, id=f"{job}-{folder}")


@pytest.mark.parametrize("mod,job,sql,folder", list(cases()))
def test_job_matches_reference_sql(spark, mod, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(mod, job)(spark, data_dir), data_dir, sql)
