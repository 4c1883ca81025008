"""The plan side of every reconciliation and the join with production totals.

The schedule is aggregated to one row per (due_date, code) *before* it meets
the product master or the totals.  Counting and summing are partial
aggregates, so a staple product that fills a large share of the schedule is
combined map-side and never lands whole in one task; the joins that follow
see one row per product-date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.schemas import QTY


def plan_measures():
    """Batches are counted rows with a document number (repeats count again);
    quantity sums every row, including rows without a document."""
    return [F.count("doc_no").alias("plan_batches"), F.sum("qty").alias("plan_qty")]


def known_products(df: DataFrame, clean_master: DataFrame) -> DataFrame:
    """Rows whose code is a code of the clean master (exact comparison)."""
    return df.join(clean_master.select("code").where(F.col("code").isNotNull()), "code", "left_semi")


def plan_per_key(clean_schedule: DataFrame, clean_master: DataFrame) -> DataFrame:
    """Plan per (due_date, code) for master codes, null name or line kept.

    Columns: due_date, code, plan_batches, plan_qty decimal(28,4).
    """
    per_key = (clean_schedule.where(F.col("due_date").isNotNull())
               .groupBy("due_date", "code").agg(*plan_measures()))
    return known_products(per_key, clean_master)


def plan_by_product(clean_schedule: DataFrame, clean_master: DataFrame, day) -> DataFrame:
    """Plan of one due day per master code: plan_batches, plan_qty decimal(28,4)."""
    rows = clean_schedule.where(F.col("due_date") == day)
    per_code = rows.groupBy("code").agg(*plan_measures())
    return known_products(per_code, clean_master)


def day_plan(clean_schedule: DataFrame, day) -> DataFrame:
    """Plan of one due day per code, whatever the code (the board joins it to the master)."""
    return clean_schedule.where(F.col("due_date") == day).groupBy("code").agg(*plan_measures())


def plan_by_product_date(clean_schedule: DataFrame, clean_master: DataFrame) -> DataFrame:
    """Plan per product-date with name and line; groups with a null date, name or line vanish.

    Columns: due_date, code, product, line, plan_batches, plan_qty decimal(28,4).
    """
    per_key = (clean_schedule.where(F.col("due_date").isNotNull())
               .groupBy("due_date", "code").agg(*plan_measures()))
    named = clean_master.where(F.col("code").isNotNull() & F.col("product").isNotNull()
                               & F.col("line").isNotNull()).select("code", "product", "line")
    return (per_key.join(named, "code")
            .select("due_date", "code", "product", "line", "plan_batches", "plan_qty"))


def attach_totals(plan: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join of per-(due_date, code) rows with the production totals; missing means 0.

    Adds total_batches (bigint) and total_qty (decimal(18,4)).
    """
    t = totals.where(F.col("due_date").isNotNull() & F.col("code").isNotNull()).select(
        "due_date", "code",
        F.col("actual_batches").alias("total_batches"),
        F.col("actual_qty").alias("total_qty"))
    return (plan.join(t, ["due_date", "code"], "left")
            .withColumn("total_batches", F.coalesce("total_batches", F.lit(0).cast("long")))
            .withColumn("total_qty", F.coalesce("total_qty", F.lit(0).cast(QTY))))
