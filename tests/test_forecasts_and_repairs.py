"""Plant roll-ups, workshop plans, clearing forecasts, suspect quantities and repaired totals, against SQL and values worked out by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from prodtrack import jobs
from prodtrack.plans import backlog, declarations, progress
from prodtrack.schemas import ACTUAL_ROWS
from prodtrack.sources import actuals

MASTER = "row_no long, code string, product string, line string"
SCHEDULE = "due_date date, code string, doc_no string, qty decimal(18,4)"
TOTALS = "due_date date, code string, actual_batches long, actual_qty decimal(18,4)"
DAYS = [date(2024, 3, d) for d in range(1, 8)]


def test_workshops_explain_surplus(spark, sf0001):
    master = spark.createDataFrame([(1, "A", "Pan", "L1"), (2, "B", "Torta", None)], MASTER)
    plants = spark.createDataFrame([(DAYS[0], "A", "1", Decimal(10)), (DAYS[0], "B", "2", Decimal(5))], SCHEDULE)
    workshops = spark.createDataFrame([(DAYS[0], "A", "1", Decimal(4)), (DAYS[0], "A", None, Decimal(1)), (DAYS[1], "A", "9", Decimal(2))], SCHEDULE)
    totals = spark.createDataFrame([(DAYS[0], "A", 4, Decimal(40))], TOTALS)
    got = progress.progress_with_workshops(master, plants, workshops, totals).orderBy("due_date").collect()
    assert [tuple(r)[4:] for r in got] == [(1, 1, Decimal(15), 4, 0, 2, 1), (0, 1, Decimal(2), 0, 1, 0, 0)]
    clean = jobs._clean(spark, sf0001)
    alone = progress.progress_with_workshops(clean[0], clean[1], clean[1].limit(0), clean[2])
    assert alone.where("explained_batches <> 0 or workshop_batches <> 0").count() == 0
    same = ["due_date", "code", "product", "line", "plan_batches", "plan_qty"]
    assert (sorted(map(tuple, alone.withColumnRenamed("plant_batches", "plan_batches").select(same).collect()))
            == sorted(map(tuple, jobs.plan_by_product_date(spark, sf0001).select(same).collect())))
    assert jobs.progress_with_workshops(spark, sf0001).where("workshop_batches > 0").count() > 0


def test_clearing_forecast_by_hand(spark, sf0001):
    master = spark.createDataFrame([(1, "A", "Pan", "L1"), (2, "B", "Torta", "L1"), (3, "C", "Masa", "L2")], MASTER)
    rows = spark.createDataFrame([(DAYS[1], "A", "L1", 3), (DAYS[0], "B", "L1", 2), (DAYS[1], "B", "L1", 1), (DAYS[0], "C", "L2", 7)],
                                 "due_date date, code string, line string, pending_batches long")
    applied = spark.createDataFrame([("A", 2, "accepted", datetime(2024, 3, 4, 23)), ("B", 1, "accepted", datetime(2024, 3, 3)),
                                     ("A", 9, "accepted", datetime(2024, 3, 5)), ("A", 9, "accepted", datetime(2024, 3, 2, 23)),
                                     ("B", 9, "no_batches", datetime(2024, 3, 4))], "code string, batches long, outcome string, declared_at timestamp_ntz")
    got = backlog.backlog_clearing_forecast(rows, applied, master, F.lit(DAYS[4]), days=2).orderBy("line", "due_date", "code").collect()
    assert [tuple(r)[1:] for r in got] == [("B", "L1", 2, 2, 3, 2), ("A", "L1", 3, 5, 3, 4), ("B", "L1", 1, 6, 3, 4), ("C", "L2", 7, 7, 0, None)]
    lines = jobs.backlog_clearing_forecast(spark, sf0001).groupBy("line").agg(F.sum("pending_batches").alias("all"), F.max("queue_batches").alias("last"))
    assert lines.count() > 0 and lines.where("all <> last").count() == 0


def test_suspect_quantities_by_hand(spark):
    # Declarations made up for the test; the second is written twice.
    rows = [(1, "A", 1, "10"), (2, "A", 2, "24"), (2, "A", 2, "24"), (3, "A", 1, "110"), (4, "A", 10, "20"), (5, "A", 0, "900"), (6, "A", 1, None)]
    decl = spark.createDataFrame([(s, c, b, q and Decimal(q)) for s, c, b, q in rows], "seq long, code string, batches long, qty decimal(18,4)")
    applied = decl.distinct().withColumns({"due_date": F.lit(DAYS[0]), "outcome": F.lit("accepted")})
    got = declarations.suspect_declared_quantities(decl, applied).orderBy("seq").collect()
    assert [(r["seq"], r["unit_qty"], r["usual_qty"]) for r in got] == [(3, 110.0, 11.0), (4, 2.0, 11.0)]


def test_damaged_keys_are_repaired(spark, sf0001, scratch):
    # Sheet rows made up for the test: record key, batches, code and due date as written.
    rows = [("2024-03-01||00000012", 1, None, None), ("2024/03/01|12", 2, "x", None), (None, 3, "13", DAYS[0]), ("", 4, "", DAYS[0]),
            ("2024-02-31||14", 5, "15", DAYS[1]), ("2024-03/01||16", 6, None, DAYS[0]), ("2024-03-01|||17", 7, "AB", DAYS[2]),
            ("2024-03-03||AB", None, "z", None)]
    named = [{"row_no": i, "record_key": k, "actual_batches": b, "code": c, "due_date": d} for i, (k, b, c, d) in enumerate(rows)]
    sheet = spark.createDataFrame([tuple(r.get(f.name) for f in ACTUAL_ROWS.fields) for r in named], ACTUAL_ROWS)
    totals, lost = actuals.repair_actuals(sheet)
    assert sorted((r["record_key"], r["actual_batches"], r["repaired"]) for r in totals.collect()) == [
        ("2024-03-01||00000012", 2, True), ("2024-03-01||00000013", 3, True), ("2024-03-02||00000015", 5, True), ("2024-03-03||AB", 0, False)]
    assert {r["row_no"] for r in lost.collect()} == {3, 5}
    published = jobs.repair_actuals(spark, sf0001, scratch)
    assert published.count() == published.select("due_date", "code").distinct().count() > 0
    assert spark.read.parquet(f"{scratch}/quarantine").columns == list(ACTUAL_ROWS.names)
