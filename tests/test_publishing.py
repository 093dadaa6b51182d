"""Published tables switch in one step and survive stops; the request table is built on them."""

import datetime as dt
import os

import pytest

from shelfwise.plans.publishing import NotPublished, PublishedTable
from shelfwise.plans.storage import run_folder
from shelfwise.sources.request_table import RequestTable
from shelfwise.sources.tables import SCHEMAS
from shelfwise.streaming import requests as req


def test_a_stop_leaves_the_version_before(spark):
    root = run_folder(spark, "test-published")
    table = PublishedTable(spark, root)
    with pytest.raises(NotPublished):
        table.read()
    assert table.publish(spark.range(3)) == 1
    broken = spark.range(4).selectExpr("if(id = 3, raise_error('stopped'), id) as id")
    with pytest.raises(Exception, match="stopped"):
        table.publish(broken)
    # The data of a version may be there in full before its log entry is.
    spark.range(9).write.parquet(os.path.join(root, "versions", "unlogged"))
    spark.range(9).write.parquet(os.path.join(root, "log", "_temporary", "0", "entry"))
    other = PublishedTable(spark, root)
    assert other.version() == 1 and other.read().count() == 3
    assert other.publish(spark.range(5)) == 2 and table.read().count() == 5 and table.read(1).count() == 3


def test_old_versions_go_but_only_own_ones(spark):
    root = run_folder(spark, "test-published")
    PublishedTable(spark, root).publish(spark.range(1))
    table = PublishedTable(spark, root, keep=2)
    for size in (2, 3, 4):
        table.publish(spark.range(size))
    assert [table.read(v).count() for v in (1, 3, 4)] == [1, 3, 4]
    with pytest.raises(NotPublished):
        table.read(2)
    assert len(os.listdir(os.path.join(root, "versions"))) == 3


def test_an_empty_table_keeps_its_columns(spark):
    table = PublishedTable(spark, run_folder(spark, "test-published"))
    table.publish(spark.range(1).selectExpr("id", "'a' as s").where("id > 1"))
    assert table.read().columns == ["id", "s"] and table.read().count() == 0


def test_no_requests_give_an_empty_request_table(spark):
    table = RequestTable(spark, run_folder(spark, "test-requests"))
    table.merge(spark.createDataFrame([], SCHEMAS["order_requests"]))
    assert table.current().count() == 0
    entry = (1, "b", "c", 2.0, dt.datetime(2026, 1, 1))
    table.merge(spark.createDataFrame([entry], SCHEMAS["order_requests"]))
    assert table.current().count() == 1


def test_request_checks_start_after_a_stop_while_writing_the_forms(spark):
    root = run_folder(spark, "test-checks")
    source, out = os.path.join(root, "in"), os.path.join(root, "out")
    spark.createDataFrame([(1, "b1", "c", 2.0, dt.datetime(2026, 1, 1))], SCHEMAS["order_requests"]).write.parquet(source)
    forms = spark.createDataFrame([("b1", "c", 5.0)], "branch_id string, code string, available_qty double")
    with pytest.raises(Exception, match="stopped"):
        req.run_request_validation_stream(spark, source, forms.selectExpr("branch_id", "code", "raise_error('stopped') + 1D as available_qty"), out)
    req.run_request_validation_stream(spark, source, forms, out)
    assert [r.status for r in req.request_check_log(spark, out).collect()] == ["ok"]


def test_the_current_requests_are_written_while_the_stream_runs(spark):
    root = run_folder(spark, "test-latest")
    source, out = os.path.join(root, "in"), os.path.join(root, "out")
    for i, quantity in enumerate((4.0, None, 3.0)):
        row = (i, "b1", " c", quantity, dt.datetime(2026, 1, 1 + i % 2))
        spark.createDataFrame([row], SCHEMAS["order_requests"]).coalesce(1).write.mode("append").parquet(source)
    table = req.run_latest_requests_stream(spark, source, out)
    assert table.published.version() == 3  # one version per micro-batch
    assert table.current().count() == 0  # the cleared cell is the latest entry
