"""Each query with reference SQL returns the same rows as the SQL, on small and on odd data."""

import pytest

from ledgerline.plans import reference_sql
from tests.compare import assert_same, duck
from tests.registry import QUERIES

NAMES = reference_sql.names()


@pytest.mark.parametrize("name", NAMES)
def test_small(spark, small_dir, name):
    assert_same(QUERIES[name](spark, small_dir), duck(small_dir, reference_sql.load(name)))


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd_dir, name):
    assert_same(QUERIES[name](spark, odd_dir), duck(odd_dir, reference_sql.load(name)))
