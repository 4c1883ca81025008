"""Golden results on a tiny hand-made plant: every value below is made up for
the test and the expected tables were worked out by hand from the rules."""

from datetime import date
from decimal import Decimal

import pytest

from prodtrack.plans import backlog as bl
from prodtrack.plans import declarations as dec
from prodtrack.plans import progress as pr
from prodtrack.schemas import ACTUAL_ROWS, DECLARATIONS, PRODUCT_MASTER, SCHEDULE_LINES
from prodtrack.sources.actuals import load_actuals
from prodtrack.sources.products import ingest_products
from prodtrack.sources.schedules import ingest_schedules

D = Decimal

PRODUCTS = [
    (1, "001", "Pan blanco", "Panadería"),
    (2, "002", "Torta de PIÑA", "Pastelería"),
    (3, "003", "Galleta (x12)", "Pastelería"),
    (4, "004", "Masa base", None),
    (5, "005", "Limonada", "Bebidas"),
    (6, "001", "Pan duplicado", "Otra"),
]

# (workbook stem, code, doc_no, qty_raw, due_raw)
SCHEDULE = [
    ("20240101", "001", "D1", "10", None),
    ("20240101", "001", "D1", "10", None),
    ("20240101", "001", "D2", "10", None),
    ("20240101", "002", "D3", "20", None),
    ("20240101", "999", "D4", "5", None),
    ("20240101", "004", "D5", "8", None),
    ("20240102", "001", "D6", "15", None),
    ("20240102", "001", "D7", "15", "pendiente"),
    ("20240102", "003", None, "4", None),
    ("20240103", "002", "D8", "12.5", "2024-01-03 14:30:00"),
    ("20240103", "002", "D9", "12.5", None),
    ("20240103", "003", "D10", "0", "2024-01-01 00:00:00"),
]

ACTUALS = [
    (1, "2024-01-01||001", 2, D("20")),
    (2, "2024-01-01||002", 2, D("25")),
    (3, None, 9, D("9")),
    (4, "2024-01-01||001", 1, D("9.5")),
    (5, "2024-01-01||005", 1, D("3")),
]

DECLS = [
    (1, "2024-01-02", "001", 1, D("15")),
    (2, "2024-01-01", "001", 0, D("5")),
    (3, "2024-01-01", "001", 3, D("5")),
    (4, "2024-01-01", "001", 1, D("21")),
    (5, "2024-01-01", "001", 1, D("20.5")),
    (6, "2024-01-01", "001", 1, D("30")),
    (7, "2024-01-01", "001", 1, D("0")),
    (8, "2024-01-01", "005", 1, D("1")),
]


@pytest.fixture(scope="module")
def plant(spark):
    from datetime import datetime

    master = ingest_products(spark.createDataFrame(PRODUCTS, PRODUCT_MASTER))
    lines = [(f"plan/{s}.xlsx", c, d, q, r, None) for s, c, d, q, r in SCHEDULE]
    lines += [("plan/notas.xlsx", "001", "X1", "100", "2024-01-01", None)]
    schedule = ingest_schedules(spark.createDataFrame(lines, SCHEDULE_LINES))
    actual_rows = [(n, k, b, q, None, None, None, None) for n, k, b, q in ACTUALS]
    totals = load_actuals(spark.createDataFrame(actual_rows, ACTUAL_ROWS))
    decl = spark.createDataFrame(
        [(s, datetime(2024, 1, 4, 8, 0, s), date.fromisoformat(d), c, b, q) for s, d, c, b, q in DECLS],
        DECLARATIONS)
    return master, schedule, totals, decl


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_progress(plant):
    rows_ = pr.progress_rows(*plant[:3])
    assert rows(rows_, "due_date", "code", "plan_batches", "actual_batches", "pct", "qty_pct") == [
        (date(2024, 1, 1), "001", 3, 1, 33.3, 31.7),
        (date(2024, 1, 1), "002", 1, 1, 100.0, 100.0),
        (date(2024, 1, 1), "003", 1, 0, 0.0, None),
        (date(2024, 1, 2), "001", 2, 0, 0.0, 0.0),
        (date(2024, 1, 2), "003", 0, 0, None, 0.0),
        (date(2024, 1, 3), "002", 1, 0, 0.0, 0.0),
    ]
    k = pr.progress_kpis(rows_).collect()[0]
    assert tuple(k) == (8, 2, 6, 25.0, 1, 6)
    assert rows(pr.progress_by_date(rows_), "due_date", "plan_batches", "actual_batches", "pending_batches",
                "pct") == [(date(2024, 1, 1), 5, 2, 3, 40.0), (date(2024, 1, 2), 2, 0, 2, 0.0),
                           (date(2024, 1, 3), 1, 0, 1, 0.0)]
    assert rows(pr.progress_by_line(rows_), "line", "plan_batches", "actual_batches", "pending_batches",
                "pct") == [("Panadería", 5, 1, 4, 20.0), ("Pastelería", 3, 1, 2, 33.3)]


def test_fifo_queue_and_backlog_kpis(plant):
    b = bl.backlog_rows(*plant[:3], as_of="2024-01-03")
    assert rows(bl.fifo_queue(b), "code", "due_date", "pending_batches", "pending_qty", "queue_pos") == [
        ("001", date(2024, 1, 1), 2, 20.5, 1),
        ("001", date(2024, 1, 2), 2, 30.0, 2),
        ("003", date(2024, 1, 1), 1, 0.0, 1),
    ]
    assert tuple(bl.backlog_kpis(b).collect()[0]) == (2, 2, 5, 50.5)


def test_declarations_in_order(plant):
    master, schedule, totals, decl = plant
    plan = dec.declaration_plan(schedule, master)
    applied = dec.apply_declarations(decl, plan, totals)
    assert rows(applied, "seq", "outcome", "batches_after", "qty_after") == [
        (1, "accepted", 1, D("15.0000")),
        (2, "no_batches", 1, D("9.5000")),
        (3, "too_many_batches", 1, D("9.5000")),
        (4, "qty_out_of_range", 1, D("9.5000")),
        (5, "accepted", 2, D("30.0000")),
        (6, "accepted", 3, D("60.0000")),
        (7, "already_complete", 3, D("60.0000")),
        (8, "unscheduled", 1, D("3.0000")),
    ]
