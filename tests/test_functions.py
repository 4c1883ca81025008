"""Column functions and small operators on rows built by the test (made-up values)."""

from datetime import date

from pyspark.sql import functions as F

from prodtrack.functions import labels, measures
from prodtrack.operators.filters import filter_status, scheduled_only, search_match
from prodtrack.sources.schedules import union_schedules


def test_percent_rounding_is_half_even(spark):
    df = spark.createDataFrame([(1, 16), (1, 8), (2, 3), (5, 0), (0, 0)], "a long, p long")
    got = [r[0] for r in df.select(measures.completion_pct("a", "p")).collect()]
    assert got == [6.2, 12.5, 66.7, 0.0, 0.0]
    capped = [r[0] for r in df.select(measures.capped_pct("a", "p")).collect()]
    assert capped == [6.2, 12.5, 66.7, 100.0, None]


def test_status_and_bands(spark):
    df = spark.createDataFrame([(0, 1), (3, 0), (3, 3), (3, 1), (2, 5)], "p long, a long")
    assert [r[0] for r in df.select(measures.production_status("p", "a")).collect()] == [
        "Sin programación", "Pendiente", "Completado", "En proceso", "Completado"]
    pcts = spark.createDataFrame([(100.0,), (75.0,), (50.0,), (49.9,), (None,)], "x double")
    assert [r[0] for r in pcts.select(measures.progress_band("x")).collect()] == [
        "Completado", "Avanzando", "En proceso", "Crítico", "Crítico"]
    assert [r[0] for r in pcts.select(measures.table_band("x")).collect()] == [
        "complete", "half", "half", "started", "none"]


def test_texts(spark):
    df = spark.createDataFrame([(1234.5, -20.5, 33.3, 1, 3, date(2024, 3, 5))],
                               "q double, v double, pct double, a long, p long, d date")
    row = df.select(labels.qty_text("q"), labels.signed_qty_text("q"), labels.signed_qty_text("v"),
                    labels.pct_text("pct"), labels.whole_pct_text("pct"),
                    labels.batch_progress_text("pct", "a", "p"), labels.date_dmy_weekday("d")).first()
    assert tuple(row) == ("1,234.50", "+1,234.50", "-20.50", "33.3%", "33%", "33.3%  (1/3 BATCH)",
                          "05/03/2024 (Martes)")


def test_product_label_cuts_and_null_names(spark):
    df = spark.createDataFrame([("001", "x" * 61), ("002", "y" * 60), ("003", None)], "c string, n string")
    got = [r[0] for r in df.select(labels.product_label("c", "n", 60)).collect()]
    assert got == ["001  —  " + "x" * 60 + "...", "002  —  " + "y" * 60, "003"]


def test_filters(spark):
    df = spark.createDataFrame([("001", "Torta de PIÑA", 2, "Pendiente"), ("002", None, 0, "Sin programación")],
                               "code string, product string, plan_batches long, status string")
    assert [r["code"] for r in scheduled_only(df).collect()] == ["001"]
    assert [r["code"] for r in df.where(search_match("piña", "code", "product")).collect()] == ["001"]
    assert [r["code"] for r in df.where(search_match("   ", "code", "product")).collect()] == ["001", "002"]
    assert [r["code"] for r in filter_status(df).collect()] == ["001"]
    assert filter_status(df, []).count() == 2


def test_union_schedules_keeps_repeats_and_fills_missing(spark):
    a = spark.createDataFrame([("p/20240101.xlsx", "001", "D1")], "path string, code string, doc_no string")
    b = spark.createDataFrame([("q/20240101.xlsx", "001", "D1", "2024-01-01")] * 2,
                              "path string, code string, doc_no string, due_raw string")
    u = union_schedules(a, b)
    assert u.count() == 3
    assert u.where(F.col("due_raw").isNull()).count() == 1
