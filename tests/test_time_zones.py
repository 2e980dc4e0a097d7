"""Days, minutes and hours are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, data_dir, duck
from tunefold.plans import landing, quality, streams, structure
from tunefold.plans.jobs_sql import SQL as JOBS_SQL
from tunefold.plans.quality_sql import SQL as QUALITY_SQL

CASES = [(quality, "late_landings", QUALITY_SQL), (quality, "fetch_error_summary", QUALITY_SQL),
         (landing, "land_raw_documents", JOBS_SQL), (structure, "album_daily_snapshots", JOBS_SQL),
         (streams, "stream_fetch_error_counts", JOBS_SQL), (structure, "scan_album_day", JOBS_SQL)]


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("module,name,sqls", CASES, ids=[c[1] for c in CASES])
def test_utc_days_in_another_session_zone(new_york, module, name, sqls):
    root = data_dir("sf0.01")
    assert_same(getattr(module, name)(new_york, root), duck(root), sqls[name])
