"""Results that depend on calendar dates or ages are computed in UTC whatever the session zone."""

from __future__ import annotations

import pytest

from conftest import assert_same_bags, data_dir
from ledgerlake import jobs


@pytest.fixture()
def far_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("job", [jobs.late_posted_entries, jobs.source_freshness,
                                 jobs.journal_summary_by_month, jobs.active_cost_centres_approx])
def test_same_result_in_another_session_zone(spark, job, request):
    folder = data_dir("sf0.01")
    in_utc = job(spark, folder).collect()
    request.getfixturevalue("far_zone")
    assert_same_bags(job(spark, folder).collect(), in_utc)
