"""Progress and backlog reports against their SQL statements, plus properties."""

import math

import pytest
from pyspark.sql import functions as F

from prodtrack import checksql, jobs
from tests.conftest import assert_same_rows

DATA = ["sf001", "odd"]


def test_progress_properties(spark, sf001):
    detail = jobs.progress_detail(spark, sf001)
    bad = detail.where((F.col("actual_batches") > F.col("plan_batches"))
                       | (F.col("qty_pct") < 0) | (F.col("qty_pct") > 100)
                       | ((F.col("plan_batches") == 0) & F.col("pct").isNotNull())).count()
    assert bad == 0
    k = jobs.progress_kpis(spark, sf001).collect()[0]
    by_date = jobs.progress_by_date(spark, sf001).agg(F.sum("plan_batches"), F.sum("actual_batches")).collect()[0]
    by_line = jobs.progress_by_line(spark, sf001).agg(F.sum("plan_batches"), F.sum("actual_batches")).collect()[0]
    assert (k["plan_batches"], k["actual_batches"]) == tuple(by_date) == tuple(by_line)


def test_completion_percentiles_are_close_to_exact_ranks(spark, sf001):
    detail = jobs.progress_detail(spark, sf001).where(F.col("pct").isNotNull()).toPandas()
    got = {r["line"]: r for r in jobs.completion_percentiles_by_line(spark, sf001).collect()}
    assert set(got) == set(detail["line"])
    for line, group in detail.groupby("line"):
        values = sorted(group["pct"])
        n = len(values)
        row = got[line]
        assert row["items"] == n
        for q, v in [(0.5, row["p50"]), (0.9, row["p90"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "percentile must be a value of the line"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("data", DATA)
@pytest.mark.parametrize("name", checksql.BACKLOG)
def test_backlog_reports(spark, request, data, name):
    d = request.getfixturevalue(data)
    job = jobs.backlog_report if name == "backlog" else getattr(jobs, name)
    assert_same_rows(job(spark, d), d, checksql.backlog(name))


@pytest.mark.parametrize("as_of", ["2024-01-01", "2024-01-02", "2024-03-15", "2025-01-01"])
def test_backlog_as_of_boundary(spark, sf001, as_of):
    assert_same_rows(jobs.fifo_queue(spark, sf001, as_of=as_of), sf001, checksql.backlog("fifo_queue", as_of))
    assert_same_rows(jobs.backlog_kpis(spark, sf001, as_of=as_of), sf001, checksql.backlog("backlog_kpis", as_of))


def test_empty_backlog_gives_zero_headline(spark, sf001):
    row = jobs.backlog_kpis(spark, sf001, as_of="2000-01-01").collect()
    assert [tuple(r) for r in row] == [(0, 0, 0, 0.0)]


def test_backlog_line_filters(spark, sf001):
    line = "Panificación"
    lf = checksql.line_filter(line)
    assert_same_rows(jobs.backlog_line_kpis(spark, sf001, line=line), sf001,
                     checksql.backlog("backlog_line_kpis", line_filter=lf))
    assert_same_rows(jobs.backlog_by_product(spark, sf001, line=line), sf001,
                     checksql.backlog("backlog_by_product", line_filter=lf))
    assert_same_rows(jobs.backlog_drilldown(spark, sf001, line=line), sf001,
                     checksql.backlog("backlog_drilldown", line_filter=lf))
    assert_same_rows(jobs.backlog_line_kpis(spark, sf001, line="no such line"), sf001,
                     checksql.backlog("backlog_line_kpis", line_filter=checksql.line_filter("no such line")))


def test_queue_positions_run_without_gaps(spark, sf001):
    q = jobs.fifo_queue(spark, sf001).groupBy("code").agg(
        F.count(F.lit(1)).alias("n"), F.max("queue_pos").alias("m"), F.min("queue_pos").alias("lo"),
        F.count_if("is_next").alias("nexts"))
    assert q.where((F.col("n") != F.col("m")) | (F.col("lo") != 1) | (F.col("nexts") != 1)).count() == 0


def test_trend_never_decreases(spark, sf001):
    rows = jobs.backlog_trend(spark, sf001, "2024-01-01", "2024-07-10").orderBy("as_of").collect()
    assert len(rows) == 192
    assert all(a["pending_batches"] <= b["pending_batches"] for a, b in zip(rows, rows[1:]))
    assert_same_rows(jobs.backlog_trend(spark, sf001, "2024-01-01", "2024-07-10"), sf001,
                     checksql.backlog("backlog_trend", start="2024-01-01", end="2024-07-10"))


def test_trend_reads_the_pending_rows_once(spark, scratch):
    from datetime import date
    from decimal import Decimal

    from prodtrack.plans import backlog

    rows = [("A", 1, 2), ("A", 3, 4), ("A", 3, 4), ("B", 3, 1), (None, 2, 5), ("C", None, 7), ("D", 5, 9)]
    made = spark.createDataFrame([(c, d and date(2024, 1, d), n, Decimal(n)) for c, d, n in rows],
                                 "code string, due_date date, pending_batches long, pending_qty_dec decimal(28,4)")
    made.write.parquet(f"{scratch}/pending")
    trend = backlog.backlog_trend(spark.read.parquet(f"{scratch}/pending"), "2024-01-01", "2024-01-05")
    assert [tuple(r)[1:] for r in trend.orderBy("as_of").collect()] == [
        (0, 0, 0, 0.0), (1, 1, 2, 2.0), (2, 2, 7, 7.0), (3, 3, 16, 16.0), (3, 3, 16, 16.0)]
    assert trend._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_surplus_covers_the_oldest_dates(spark):
    from datetime import date
    from decimal import Decimal

    from prodtrack.plans import backlog
    from prodtrack.schemas import CLEAN_SCHEDULE, TOTALS

    def day(n):
        return date(2024, 1, n)

    master = spark.createDataFrame([(1, "A", "Pan", "L1"), (2, "B", "Flan", "L1")], "row_no long, code string, product string, line string")
    planned = [("A", 1, 3), ("A", 2, 2), ("A", 3, 4), ("A", 9, 1), ("B", 1, 2)]
    schedule = spark.createDataFrame([("p", "f", "s", c, "doc", Decimal(1), day(d), None) for c, d, n in planned for _ in range(n)], CLEAN_SCHEDULE)
    # A: 1 made of 3 on day 1; 3 above the plan on day 9 and 1 on a day without one.  B: nothing above the plan.
    made = [("A", 1, 1), ("A", 9, 4), ("A", 5, 1), ("B", 1, 1)]
    totals = spark.createDataFrame([("k", day(d), c, n, Decimal(0), None) for c, d, n in made], TOTALS)
    got = backlog.backlog_net_of_surplus(master, schedule, totals, "2024-01-08").select("code", "due_date", "pending_batches", "covered_batches", "net_pending_batches")
    assert sorted(map(tuple, got.collect())) == [("A", day(1), 2, 2, 0), ("A", day(2), 2, 2, 0), ("A", day(3), 4, 0, 4), ("B", day(1), 1, 0, 1)]


def test_progress_report_as_text(spark):
    from prodtrack.plans import progress

    rows = [("2024-01-01", "Pan", 8000, 7000, 87.5), ("2024-01-01", "Flan", 0, 0, None), ("2024-01-02", "Pan", 1, 1, 100.0)]
    detail = spark.createDataFrame(rows, "d string, line string, plan_batches long, actual_batches long, pct double").selectExpr("cast(d as date) due_date", "*")
    got = {r["name"]: r["text"] for r in progress.format_progress_report(detail, "2024-01-01").collect()}
    assert got == {"Avance Global": "87.5%", "BATCH Producidos": "7,000", "BATCH Planificados": "8,000", "BATCH Pendientes": "1,000",
                   "Prod. Completados": "0/2", "Pan": "87.5%  (7000/8000 BATCH)", "Flan": "nan%  (0/0 BATCH)"}
    assert progress.format_progress_report(detail, "2024-01-01", line="Flan").where("name = 'Avance Global'").first()["text"] == "0%"
    assert progress.format_progress_report(detail, "2023-01-01").count() == 0
