"""The staff master keeps every employee once, whatever the stored runs hold."""

import tempfile

import pytest

from ledgerline.plans import people, staff_master
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import Tables


@pytest.fixture
def store(spark, small_dir):
    """Made-up results of earlier runs: employee ``b`` has two predictions, ``c`` and all others have none."""
    ids = [r[0] for r in Tables(spark, small_dir).employees.select("employee_id").orderBy("employee_id").limit(3).collect()]
    store = TableStore(spark, tempfile.mkdtemp(prefix="staff-"))
    predictions = [(ids[0], 0.899, 1), (ids[1], 0.2, 0), (ids[1], 0.95, 1), (-1, 0.99, 1)]
    store.replace("attrition_predictions", spark.createDataFrame(predictions, "employee_id long, probability double, predicted int"))
    store.replace("staff_clusters", spark.createDataFrame([(ids[0], 2, 4), (ids[2], 0, 4)], "employee_id long, cluster int, k int"))
    return ids, store


def test_stored_runs_neither_drop_nor_double_employees(spark, small_dir, store):
    (a, b, c), tables = store
    found = {r.employee_id: r for r in staff_master.headcount_full(spark, small_dir, tables).collect()}
    plain = people.headcount(spark, small_dir).collect()
    assert staff_master.publish_headcount(spark, small_dir, tables) == len(plain) == len(found)
    for r in plain:
        assert all(found[r.employee_id][name] == r[name] for name in ("department", "status", "turnover", *staff_master.MEANS))
    risk = {i: tuple(found[i])[-4:] for i in found}
    # 0.899 is shown as 0.9, but its level follows the unrounded value
    assert risk.pop(a) == (1, 0.9, "Moderate", 2) and risk.pop(b) == (1, 0.95, "High", None)
    assert risk.pop(c) == (None, None, "No Risk", 0)
    assert set(risk.values()) == {(None, None, "No Risk", None)}


def test_columns_of_the_record_are_as_read(spark, small_dir, store):
    found = staff_master.headcount_full(spark, small_dir, store[1])
    employees = Tables(spark, small_dir).employees
    assert found.select("employee_id", *staff_master.RECORD).exceptAll(
        employees.select("employee_id", *staff_master.RECORD)).isEmpty()
    assert dict(found.dtypes)["salary"] == "decimal(10,2)" and dict(found.dtypes)["cluster"] == "int"


def test_means_and_weekly_sums_broadcast_no_table_that_grows_with_the_staff(spark, small_dir):
    for rows in (people.headcount(spark, small_dir), people.weekly_overtime(spark, small_dir)):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
