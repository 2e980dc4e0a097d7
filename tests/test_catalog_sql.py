"""Catalog queries against their expected-result SQL, on generated tables and on dirty ones."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, data_dir, duck
from tunefold.plans import catalog
from tunefold.plans.catalog_sql import SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, folder, name):
    root = data_dir(folder)
    assert_same(getattr(catalog, name)(spark, root), duck(root), SQL[name])
