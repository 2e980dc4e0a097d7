"""Discovery and data-quality queries against their expected-result SQL."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, data_dir, duck
from tunefold.plans import discovery, quality
from tunefold.plans.discovery_sql import SQL as DISCOVERY_SQL
from tunefold.plans.quality_sql import SQL as QUALITY_SQL

CASES = [(discovery, n, s) for n, s in DISCOVERY_SQL.items()] + [(quality, n, s) for n, s in QUALITY_SQL.items()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_expected_sql(spark, folder, module, name, sql):
    root = data_dir(folder)
    assert_same(getattr(module, name)(spark, root), duck(root), sql)
