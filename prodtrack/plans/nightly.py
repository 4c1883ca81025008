"""The nightly report: each line's day, completion so far and arrears."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.plans.backlog import backlog_by_line, backlog_rows
from prodtrack.plans.daily import daily_line_summary
from prodtrack.plans.progress import progress_by_line, progress_rows


def line_report(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame, day: date | None) -> DataFrame:
    """One row per line of the master: ``day``'s plan and output, completion up to it, and what is overdue on it.

    A schedule partitioned by due date is read up to ``day`` only.
    """
    until = clean_schedule.where(F.col("due_date") <= F.lit(day))
    today = daily_line_summary(clean_master, until, totals, day=day).select("line", "scheduled_products", "plan_batches", "actual_batches", "pct")
    period = progress_by_line(progress_rows(clean_master, until, totals), end=day).select(
        "line", F.col("plan_batches").alias("period_plan_batches"), F.col("actual_batches").alias("period_actual_batches"), F.col("pct").alias("period_pct"))
    overdue = backlog_by_line(backlog_rows(clean_master, until, totals, as_of=day)).select(
        "line", F.col("products").alias("overdue_products"), F.col("pending_batches").alias("overdue_batches"), F.col("pending_qty").alias("overdue_qty"))
    counts = ["period_plan_batches", "period_actual_batches", "overdue_products", "overdue_batches", "overdue_qty"]
    return today.join(period, "line", "left").join(overdue, "line", "left").fillna(0, counts).select(
        "line", "scheduled_products", "plan_batches", "actual_batches", "pct", *counts[:2], "period_pct", *counts[2:])
