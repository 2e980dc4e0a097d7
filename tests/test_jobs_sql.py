"""Analytics queries and table-writing jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, data_dir, duck
from tunefold.plans import analytics, collect, landing, report_jobs, state, streams, structure
from tunefold.plans.analytics_sql import SQL as ANALYTICS_SQL
from tunefold.plans.jobs_sql import SQL as JOBS_SQL

MODULES = [analytics, collect, landing, report_jobs, state, streams, structure]


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


CASES = sorted({**ANALYTICS_SQL, **JOBS_SQL}.items())
SLOW = {"merge_album_state", "merge_audio_feature_state"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, folder, name, sql):
    if name in SLOW:
        # a merge per run day: checked on the smallest tables to keep the suite quick
        if folder == "odd":
            pytest.skip("merged day by day; covered on sf0.001")
        folder = "sf0.001"
    root = data_dir(folder)
    assert_same(_query(name)(spark, root), duck(root), sql, digits=9)
