"""Every query with reference SQL returns the same multiset of rows as DuckDB does."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.registry import CHECKED


@pytest.fixture(scope="module")
def sf001_con():
    return duck(os.path.join(data_root(), "sf0.01"))


@pytest.fixture(scope="module")
def odd_con():
    return duck(os.path.join(data_root(), "odd"))


@pytest.mark.parametrize("name,fn,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_sf001(spark, sf001, sf001_con, name, fn, sql):
    assert_same(fn(spark, sf001), sf001_con, sql, name)


@pytest.mark.parametrize("name,fn,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_odd_rows(spark, odd_dir, odd_con, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_con, sql, name)
