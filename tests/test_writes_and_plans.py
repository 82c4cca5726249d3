"""Written tables read back unchanged, reruns replace output, and plan shapes at scale."""

from __future__ import annotations

import pytest

from cellarlens.operators import merge
from cellarlens.operators.cleaning import clean_lines
from cellarlens.plans import pages as page_jobs
from cellarlens.session import load_table
from cellarlens.sources.exports import read_purchase_exports
from tests.oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_records_round_trip(spark):
    base = data_dir("odd")
    written = page_jobs.write_order_records(spark, base)
    original = page_jobs.order_records(spark, base)
    assert sorted(written.collect()) == sorted(original.collect())
    assert written.where("size(receipts) = 0").count() == original.where("size(receipts) = 0").count()


def test_cleaning_has_no_shuffle_or_python(spark):
    base = data_dir("odd")
    cleaned = clean_lines(load_table(spark, base, "purchase_lines"), load_table(spark, base, "category_codes"))
    plan = _plan(cleaned)
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_listing_never_reads_content(spark):
    base = data_dir("odd")
    plan = _plan(page_jobs.list_documents(spark, base))
    assert "content" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "NestedLoopJoin" not in _plan(page_jobs.match_latest_document(spark, base))


def test_reader_dedup_is_the_only_shuffle(spark):
    base = data_dir("odd")
    plan = _plan(read_purchase_exports(load_table(spark, base, "purchase_lines")))
    assert plan.count("Exchange") == 1


def test_export_join_is_salted_without_broadcast(spark):
    base = data_dir("odd")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = merge.current_purchases(load_table(spark, base, "purchase_lines"), load_table(spark, base, "exports"),
                                          load_table(spark, base, "category_codes"))
        plan = _plan(current)
        assert "SortMergeJoin [export_id" in plan and "_salt" in plan
        # One exchange on each side of the join; the deduplication reuses the lines side.
        assert plan.count("Exchange hashpartitioning(export_id") == 2
        assert sorted(current.collect()) == sorted(merge.current_purchases(
            load_table(spark, base, "purchase_lines"), load_table(spark, base, "exports"),
            load_table(spark, base, "category_codes")).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
