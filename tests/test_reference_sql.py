"""Every job against its reference SQL, run by DuckDB over the same tables.

The two are written independently (Spark DataFrame code and plain SQL), so agreement
on the small data set and on the data set of odd rows checks the jobs' semantics.
"""

from __future__ import annotations

import os

import pytest

from oracle import compare
from tradeflow.plans import batch_jobs, ledger_jobs, record_jobs, report_jobs, service_jobs, stream_jobs, timeline_jobs

ORDERED = {"side_avg_series", "ranked_in_key_order"}


def _pairs():
    out = []
    for module in (record_jobs, ledger_jobs, batch_jobs, report_jobs, service_jobs, stream_jobs, timeline_jobs):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
                out.append(pytest.param(getattr(module, name[:-4].lower()), getattr(module, name),
                                        id=name[:-4].lower()))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, small_dir):
    path = os.path.join(os.path.dirname(small_dir), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data set")
    return path


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    problems = compare(job(spark, data_dir), sql, data_dir, ordered=job.__name__ in ORDERED)
    assert not problems, "\n".join(problems)
