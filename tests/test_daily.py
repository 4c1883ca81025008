"""The daily board and its roll-ups against their SQL statements."""

import pytest

from prodtrack import checksql, jobs
from tests.conftest import assert_same_rows

DATA = ["sf001", "odd"]


@pytest.mark.parametrize("data", DATA)
def test_daily_board_default_day(spark, request, data):
    d = request.getfixturevalue(data)
    sql = checksql.statement("board_rows", "daily_board", day=checksql.LATEST_DAY, line_filter="TRUE",
                             search_filter="TRUE", status_filter=checksql.status_filter())
    assert_same_rows(jobs.daily_board(spark, d), d, sql)


@pytest.mark.parametrize("day,line,search,statuses", [
    ("2024-03-05", None, None, []),
    ("2024-03-05", "Panificación", None, None),
    ("2024-02-14", None, "piña", []),
    ("2024-02-14", None, "^0000001", ["Pendiente", "Completado"]),
    ("2023-01-01", None, None, []),
])
def test_daily_board_parameters(spark, sf001, day, line, search, statuses):
    sql = checksql.statement("board_rows", "daily_board", day=checksql.sql_date(day),
                             line_filter=checksql.line_filter(line),
                             search_filter=checksql.search_filter(search, "code", "product"),
                             status_filter=checksql.status_filter(statuses))
    got = jobs.daily_board(spark, sf001, day=day, line=line, search=search, statuses=statuses)
    assert_same_rows(got, sf001, sql)


@pytest.mark.parametrize("data", DATA)
def test_daily_kpis_and_band(spark, request, data):
    d = request.getfixturevalue(data)
    params = dict(day=checksql.sql_date("2024-03-05"), line_filter="TRUE", search_filter="TRUE")
    assert_same_rows(jobs.daily_kpis(spark, d, day="2024-03-05"), d,
                     checksql.statement("board_rows", "daily_kpis", **params))
    assert_same_rows(jobs.day_progress_band(spark, d, day="2024-03-05"), d,
                     checksql.statement("board_rows", "day_progress_band", **params))


def test_empty_board_kpis_are_zero(spark, sf001):
    k = jobs.daily_kpis(spark, sf001, day="1999-01-01", search="no-product-has-this-name").collect()
    assert len(k) == 1
    assert k[0]["products"] == 0 and k[0]["plan_batches"] == 0 and k[0]["pct"] == 0.0


@pytest.mark.parametrize("data", DATA)
def test_daily_line_summary(spark, request, data):
    d = request.getfixturevalue(data)
    assert_same_rows(jobs.daily_line_summary(spark, d), d,
                     checksql.statement("daily_line_summary", day=checksql.LATEST_DAY))


def test_format_board_report(spark, sf001):
    sql = checksql.statement("board_rows", "format_board_report", day=checksql.sql_date("2024-03-05"),
                             line_filter="TRUE", search_filter="TRUE", status_filter="TRUE")
    assert_same_rows(jobs.format_board_report(spark, sf001, day="2024-03-05", statuses=[]), sf001, sql)


@pytest.mark.parametrize("pattern", ["piña", "ÑOQUI", "^0000000", "  ", ""])
def test_search_products(spark, sf001, pattern):
    sql = checksql.statement("search_products",
                             search_filter=checksql.search_filter(pattern, "code", "product"))
    assert_same_rows(jobs.search_products(spark, sf001, pattern), sf001, sql)


def test_history_day_equals_board(spark, sf001):
    day = "2024-03-05"
    hist = jobs.daily_board_history(spark, sf001).where(f"due_date = DATE'{day}'").drop("due_date")
    board = jobs.daily_board(spark, sf001, day=day, statuses=[]).drop("product", "line")
    assert sorted(map(tuple, hist.collect())) == sorted(map(tuple, board.collect()))
