"""Jobs bucket instants in UTC whatever the session time zone is."""

from __future__ import annotations

import pytest

from freshviews.jobs import merges, reports, streams, ticks


@pytest.mark.parametrize("job", [ticks.exchange_tick_share, merges.merge_fact_fact, merges.merge_group_aggregate,
                                 reports.message_lag_report, streams.session_window_stats,
                                 reports.approx_change_quantiles])
def test_results_do_not_depend_on_session_zone(spark, sf0001, job):
    def rows():
        return sorted((tuple(r) for r in job(spark, sf0001).collect()), key=repr)

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    in_utc = rows()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
