"""The work list, weekly completion, refusals and line texts, against values worked out by hand and their own laws."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from prodtrack import jobs
from prodtrack.plans import declarations, progress

MASTER = "row_no long, code string, product string, line string"
SCHEDULE = "due_date date, code string, doc_no string, qty decimal(18,4)"
TOTALS = "due_date date, code string, actual_batches long, actual_qty decimal(18,4)"
MONDAY, TUESDAY = date(2024, 12, 30), date(2024, 12, 31)


def test_most_of_the_work_list_is_accepted_and_more_is_not(spark, sf0001):
    master, schedule, totals = jobs._clean(spark, sf0001)
    rows = jobs.operator_work_list(spark, sf0001, day="2024-03-05").collect()
    assert {r["section"] for r in rows} == {"day", "overdue"}
    assert len({(r["due_date"], r["code"]) for r in rows}) == len(rows)
    tries = [(2 * i + more, datetime(2024, 3, 5), r["due_date"], r["code"], r["max_batches"] + more, Decimal(str(r["max_qty"])))
             for i, r in enumerate(rows) for more in (0, 1)]
    declared = spark.createDataFrame(
        tries, "seq long, declared_at timestamp_ntz, due_date date, code string, batches long, qty decimal(18,4)")
    plan = declarations.declaration_plan(schedule, master)
    got = {r["seq"]: r["outcome"] for r in declarations.validate_declarations(declared, plan, totals).collect()}
    for i, r in enumerate(rows):
        assert (got[2 * i] == "accepted") == (r["max_batches"] > 0)
        assert got[2 * i + 1] != "accepted"


def test_work_list_by_hand(spark):
    master = spark.createDataFrame([(1, "A", "Pan", "L1"), (2, "B", None, None), (3, "C", "Torta", "L2")], MASTER)
    schedule = spark.createDataFrame(
        [(MONDAY, "A", "1", Decimal(10)), (MONDAY, "A", "2", Decimal(10)), (MONDAY, "B", "3", Decimal(5)),
         (TUESDAY, "B", "4", Decimal(5)), (TUESDAY, "C", "5", Decimal(7))], SCHEDULE)
    totals = spark.createDataFrame([(MONDAY, "A", 1, Decimal(20)), (TUESDAY, "C", 1, Decimal(6))], TOTALS)
    got = declarations.operator_work_list(master, schedule, totals, F.lit(TUESDAY)).orderBy("due_date", "code").collect()
    assert [(r["code"], r["section"], r["pending_batches"], r["pending_qty"], r["max_qty"]) for r in got] == [
        ("A", "overdue", 1, 0.0, 20.0), ("B", "day", 1, 5.0, 5.0), ("C", "day", 0, 1.0, 0.0)]


def test_weeks_follow_iso_and_add_up(spark, sf0001):
    one = spark.createDataFrame([(MONDAY, "L1", 4, 1), (date(2025, 1, 5), "L1", 4, 3), (date(2025, 1, 6), "L1", 0, 0)],
                                "due_date date, line string, plan_batches long, actual_batches long")
    assert [tuple(r) for r in progress.weekly_line_completion(one).orderBy("week_start").collect()] == [
        (MONDAY, "L1", 2025, 1, 8, 4, 4, 50.0, "En proceso"), (date(2025, 1, 6), "L1", 2025, 2, 0, 0, 0, None, "Crítico")]
    sums = [F.sum("plan_batches"), F.sum("actual_batches")]
    assert (jobs.weekly_line_completion(spark, sf0001).agg(*sums).first()
            == jobs.progress_by_date(spark, sf0001).agg(*sums).first())


def test_refusals_and_accepted_add_up(spark, sf0001):
    applied = jobs.apply_declarations(spark, sf0001)
    expected = {}
    for r in applied.collect():
        expected.setdefault(r["code"], []).append(r["outcome"])
    got = jobs.declaration_refusal_reasons_by_product(spark, sf0001).collect()
    assert {(r["code"], r["outcome"]): (r["declarations"], r["all_declarations"]) for r in got} == {
        (c, o): (found.count(o), len(found)) for c, found in expected.items() for o in set(found) - {"accepted"}}
