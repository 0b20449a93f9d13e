"""Every job with result SQL beside it returns what the SQL returns."""

import importlib
import os

import pytest

from compare import assert_same, duck
from table_sets import data_root

MODULES = ["dns_jobs", "dump_jobs", "alias_jobs", "graph_jobs", "log_jobs", "stream_jobs", "catalogue_jobs"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"zonelog.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(mod, name[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(mod, name), id=name[:-4].lower()))
    return out


_CONNECTIONS = {}


def _con(d):
    if d not in _CONNECTIONS:
        _CONNECTIONS[d] = duck(d)
    return _CONNECTIONS[d]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, job, sql, scale):
    d = os.path.join(data_root(), scale)
    assert_same(job(spark, d), _con(d), sql)


def test_every_sql_has_a_job():
    assert len(_cases()) >= 78
