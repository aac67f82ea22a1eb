"""Every job runs over tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from freshviews.__main__ import available_jobs

# Helpers with the job signature that are building blocks rather than jobs of their own.
HELPERS = {"sources", "current_star", "source_change_counts", "tick_stream"}
JOBS = sorted(n for n in available_jobs() if n not in HELPERS)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, odd, name):
    df = available_jobs()[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
