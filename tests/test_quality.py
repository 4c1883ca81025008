"""Ingest, listing and data-quality reports against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from prodtrack import checksql, jobs
from prodtrack.schemas import SCHEDULE_LINES
from prodtrack.sources import stored
from tests.conftest import assert_same_rows

DATA = ["sf001", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_approx_distinct_documents(spark, request, data):
    d = request.getfixturevalue(data)
    got = {r["due_date"]: r for r in jobs.approx_distinct_documents_by_day(spark, d).collect()}
    exact = (jobs.ingest_schedules(spark, d).where(F.col("due_date").isNotNull()).groupBy("due_date")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_no").alias("docs")).collect())
    assert set(got) == {r["due_date"] for r in exact}
    for r in exact:
        g = got[r["due_date"]]
        assert g["rows"] == r["rows"]
        assert g["distinct_docs"] <= g["rows"]
        assert abs(g["distinct_docs"] - r["docs"]) <= 0.05 * r["docs"]


def test_clean_schedule_never_mixes_own_dates_and_fallback(spark, sf001):
    from prodtrack.sources.schedules import daily_rows, resolve_due_dates

    rows = resolve_due_dates(daily_rows(jobs.read_table(spark, sf001, "schedule_lines")))
    mixed = rows.groupBy("path").agg(F.count_distinct("has_own_date").alias("k")).where("k > 1").count()
    assert mixed == 0


def test_master_keeps_first_row_per_code(spark, sf001):
    master = jobs.ingest_products(spark, sf001)
    assert master.count() == master.select("code").distinct().count()


def test_validate_inputs_fails_without_master(spark, scratch):
    from prodtrack.sources import files
    from prodtrack.schemas import PRODUCT_MASTER, SCHEDULE_FILES, SCHEDULE_LINES

    def empty(schema):
        return spark.createDataFrame([], schema)

    checks = files.validate_inputs(empty(PRODUCT_MASTER), empty(SCHEDULE_FILES), empty(SCHEDULE_LINES))
    with pytest.raises(RuntimeError):
        files.require_master(checks)


def test_export_board_csv_file(spark, sf001, scratch):
    out = f"{scratch}/exports"
    rows = jobs.export_board_csv(spark, sf001, out_dir=out, day="2024-03-05")
    assert_same_rows(rows, sf001, checksql.statement(
        "board_rows", "export_board_csv", day=checksql.sql_date("2024-03-05"), line_filter="TRUE",
        search_filter="TRUE", status_filter=checksql.status_filter()))
    path = f"{out}/produccion_2024-03-05.csv"
    raw = open(path, "rb").read()
    assert raw.startswith("﻿CÓDIGO,PRODUCTO,LÍNEA,BATCH Plan".encode("utf-8"))
    import csv
    import io
    lines = list(csv.reader(io.StringIO(raw.decode("utf-8-sig"))))
    assert len(lines) - 1 == rows.count()
    codes = [r[0] for r in lines[1:]]
    ordered = [r["code"] for r in rows.orderBy("row_no").collect()]
    assert codes == ordered


def store_outdated(spark, clean, changed, folder):
    """Old rows of changed workbooks, made up for the test: other quantities and dates, one row too many."""
    old = clean.join(changed, "path", "left_semi").withColumn("qty", (F.col("qty") + 1).cast("decimal(18,4)")).withColumn("due_date", F.date_add("due_date", 3))
    kept = clean.join(changed, "path", "left_anti").select(*clean.columns)
    stored.replace_buckets(kept.union(old.select(*clean.columns)).union(old.select(*clean.columns).limit(1)), f"{folder}/schedule", list(range(stored.BUCKETS)), "path")


def test_a_bucket_left_empty_is_replaced(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "code string, n int")
    everything = list(range(stored.BUCKETS))
    stored.replace_buckets(rows, f"{scratch}/t", everything, "code")
    stored.replace_buckets(rows.where("false"), f"{scratch}/t", stored.touched_buckets(rows.where("n = 1"), "code"), "code")
    assert [tuple(r) for r in stored.read_buckets(spark, f"{scratch}/t", rows.schema).collect()] == [("b", 2)]
    assert stored.read_buckets(spark, f"{scratch}/none", rows.schema).collect() == []


def test_nightly_report_needs_a_master(spark, scratch):
    from prodtrack.schemas import TABLES

    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(RuntimeError):
        jobs.nightly_line_report(spark, scratch)
