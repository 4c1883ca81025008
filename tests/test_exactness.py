"""Days in every form, late declarations, exact CSV cells and empty ranges."""

import csv
from datetime import date, datetime
from decimal import Decimal

import pytest

from prodtrack import jobs
from prodtrack.plans import recording
from prodtrack.schemas import TOTALS
from prodtrack.sources import actuals


def test_every_form_of_a_day_gives_the_same_figures(spark, sf0001):
    forms = ["2024-03-05", date(2024, 3, 5), datetime(2024, 3, 5, 10)]
    rows = [jobs.daily_kpis(spark, sf0001, day=f).first() for f in forms]
    assert rows[0] == rows[1] == rows[2]
    assert rows[0]["plan_batches"] > 0
    for wrong in ("2024-3-5", "today", 20240305):
        with pytest.raises((TypeError, ValueError)):
            jobs.daily_kpis(spark, sf0001, day=wrong)


def declared(spark, *rows):
    return spark.createDataFrame([(s, datetime(2024, 3, 6), date(2024, 3, 5), "A", b, Decimal(q)) for s, b, q in rows],
                                 "seq long, declared_at timestamp_ntz, due_date date, code string, batches long, qty decimal(18,4)")


def test_late_declarations(spark, scratch):
    from prodtrack.plans import declarations as dec

    plan = spark.createDataFrame([("A", "Pan", "L1", date(2024, 3, 5), 3, Decimal(60))],
                                 "code string, product string, line string, due_date date, plan_batches long, plan_qty decimal(28,4)")
    none = spark.createDataFrame([], TOTALS)
    whole = {r["seq"]: (r["outcome"], r["batches_after"]) for r in
             dec.apply_declarations(declared(spark, (5, 2, 30), (6, 1, 20)), plan, none).collect()}
    recording.record_declarations(declared(spark, (6, 1, 20)), plan, none, scratch)
    got = recording.record_declarations(declared(spark, (5, 2, 30), (6, 1, 20)), plan, none, scratch).first()
    assert (got["actual_batches"], got["actual_qty"]) == (3, Decimal(50))
    assert {r["seq"]: (r["outcome"], r["batches_after"]) for r in recording.Ledger(spark, scratch).log().collect()} == whole


def test_sheet_cells_survive_a_csv_round_trip(spark, scratch):
    # Odd values made up for the test.
    row = ("2024-03-05||0001 ", 1, Decimal("2.1234"), "2024-03-06 10:00:00", " 0001 ", 'Pan "extra", 5', "2024-03-05")
    sheet = spark.createDataFrame([row], actuals.SHEET_CSV)
    actuals.write_actuals_sheet_csv(sheet, f"{scratch}/sheet")
    back = actuals.read_actuals_sheet_csv(spark, f"{scratch}/sheet").first()
    assert (back["record_key"], back["actual_qty"], back["code"], back["product"]) == (row[0], row[2], row[4], row[5])


def test_board_csv_holds_the_returned_rows(spark, odd, scratch):
    import glob

    rows = jobs.export_board_csv(spark, odd, out_dir=scratch, statuses=[]).orderBy("row_no").collect()
    with open(glob.glob(f"{scratch}/produccion_*.csv")[0], encoding="utf-8-sig", newline="") as f:
        cells = list(csv.reader(f))[1:]
    assert [c[:3] for c in cells] == [[r["code"] or "", r["product"] or "", r["line"] or ""] for r in rows]
    assert [Decimal(c[6]) for c in cells] == [Decimal(str(r["actual_qty"])) for r in rows]


def test_backlog_trend_of_an_empty_range(spark, sf0001):
    assert jobs.backlog_trend(spark, sf0001, "2024-03-05", "2024-03-03").count() == 0
