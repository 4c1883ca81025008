"""Production declarations: validation, ordered application and merging of totals.

A declaration reports batches and quantity made now for one product and due
date.  It is judged against the plan and the running totals:

* ``unscheduled``       no planned batch for that product-date (or unknown product)
* ``already_complete``  no batches pending
* ``no_batches``        fewer than one batch declared
* ``too_many_batches``  more batches than pending
* ``qty_out_of_range``  negative quantity, or above the cap: the pending
                        quantity when positive, else the whole plan quantity
* ``accepted``          anything else (a quantity of 0 is allowed)

Null batches or quantity read as 0.  Applying declarations is a fold per
product-date in ``seq`` order, because whether a declaration is accepted
depends on the earlier accepted ones; a running sum would be wrong after the
first refusal.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodtrack.functions.cells import record_key
from prodtrack.functions.labels import BACKLOG_LABEL_WIDTH, BOARD_LABEL_WIDTH, product_label
from prodtrack.functions.measures import pending, production_status
from prodtrack.operators.filters import filter_line
from prodtrack.operators.plan import attach_totals, plan_per_key
from prodtrack.schemas import QTY
from prodtrack.session import ship_package

ACCEPTED = "accepted"
OUTCOMES = ["unscheduled", "already_complete", "no_batches", "too_many_batches", "qty_out_of_range", ACCEPTED]

# Quantities are folded as integers of 1/10000, the scale of decimal(18,4), so
# running totals are exact.
QTY_UNITS = 10000

DECLARATION_COLUMNS = ["seq", "declared_at", "due_date", "code", "batches", "qty"]


def dedupe_declarations(declarations: DataFrame) -> DataFrame:
    """One row per seq with the number of copies delivered.

    Copies of a seq are identical, so grouping on all columns gives one row
    per seq; the count is a hash aggregate combined map-side, so a seq
    delivered very many times is collapsed before the shuffle.
    """
    return declarations.groupBy(*DECLARATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def declaration_plan(clean_schedule: DataFrame, clean_master: DataFrame) -> DataFrame:
    """Plan per (due_date, code) of master codes, quantity rounded half-even to 2."""
    return plan_per_key(clean_schedule, clean_master).select(
        "due_date", "code", "plan_batches", F.bround("plan_qty", 2).cast("decimal(28,4)").alias("plan_qty"))


def attach_plan(declarations: DataFrame, plan: DataFrame, totals: DataFrame) -> DataFrame:
    """Declarations with their plan and starting totals (missing means 0)."""
    t = (totals.where(F.col("due_date").isNotNull() & F.col("code").isNotNull())
         .select("due_date", "code", F.col("actual_batches").alias("start_batches"),
                 F.col("actual_qty").alias("start_qty")))
    return (declarations.join(plan, ["due_date", "code"], "left").join(t, ["due_date", "code"], "left")
            .select(*DECLARATION_COLUMNS,
                    F.coalesce("plan_batches", F.lit(0).cast("long")).alias("plan_batches"),
                    F.coalesce("plan_qty", F.lit(0).cast("decimal(28,4)")).alias("plan_qty"),
                    F.coalesce("start_batches", F.lit(0).cast("long")).alias("start_batches"),
                    F.coalesce("start_qty", F.lit(0).cast(QTY)).alias("start_qty")))


def outcome_rule(plan_batches, plan_qty, actual_batches, actual_qty, batches, qty):
    """The outcome of one declaration as a Column, first matching rule wins."""
    pending_b = pending(plan_batches, actual_batches)
    pending_q = pending(plan_qty, actual_qty)
    cap = F.when(pending_q > 0, pending_q).otherwise(plan_qty)
    return (F.when(plan_batches == 0, "unscheduled")
            .when(pending_b == 0, "already_complete")
            .when(batches < 1, "no_batches")
            .when(batches > pending_b, "too_many_batches")
            .when((qty < 0) | (qty > cap), "qty_out_of_range")
            .otherwise(ACCEPTED))


def validate_declarations(declarations: DataFrame, plan: DataFrame, totals: DataFrame) -> DataFrame:
    """Judge each declaration on its own against the plan and the current totals.

    Columns: seq, due_date, code, batches, qty, pending_batches, pending_qty, outcome.
    """
    j = attach_plan(dedupe_declarations(declarations), plan, totals)
    b = F.coalesce("batches", F.lit(0).cast("long"))
    q = F.coalesce("qty", F.lit(0).cast(QTY))
    return j.select(
        "seq", "due_date", "code", "batches", "qty",
        pending("plan_batches", "start_batches").alias("pending_batches"),
        pending("plan_qty", "start_qty").cast("double").alias("pending_qty"),
        outcome_rule(F.col("plan_batches"), F.col("plan_qty"), F.col("start_batches"), F.col("start_qty"),
                     b, q).alias("outcome"))


FOLD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("declared_at", T.TimestampNTZType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("code", T.StringType()),
    T.StructField("batches", T.LongType()),
    T.StructField("qty", QTY),
    T.StructField("outcome", T.StringType()),
    T.StructField("batches_after", T.LongType()),
    T.StructField("qty_after_units", T.LongType()),
])


def fold_step(plan_b: int, plan_q: int, a: int, q: int, b: int, dq: int) -> str:
    """Outcome of one declaration given the running totals (quantities in units)."""
    if plan_b == 0:
        return "unscheduled"
    pend_b = max(plan_b - a, 0)
    if pend_b == 0:
        return "already_complete"
    if b < 1:
        return "no_batches"
    if b > pend_b:
        return "too_many_batches"
    pend_q = max(plan_q - q, 0)
    cap = pend_q if pend_q > 0 else plan_q
    if dq < 0 or dq > cap:
        return "qty_out_of_range"
    return ACCEPTED


def fold_sorted_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply declarations of a partition sorted by (due_date, code, seq).

    State is one pair of running totals, carried across Arrow batches, so
    memory stays constant however many declarations a product-date has.
    """
    key = None
    a = q = 0
    for pdf in batches:
        n = len(pdf)
        outcome = [None] * n
        after_b = np.empty(n, dtype=np.int64)
        after_q = np.empty(n, dtype=np.int64)
        due = pdf["due_date"].tolist()
        code = pdf["code"].tolist()
        plan_b = pdf["plan_batches"].tolist()
        plan_q = pdf["plan_units"].tolist()
        start_b = pdf["start_batches"].tolist()
        start_q = pdf["start_units"].tolist()
        dec_b = pdf["b"].tolist()
        dec_q = pdf["q_units"].tolist()
        for i in range(n):
            k = (due[i], code[i])
            if k != key:
                key, a, q = k, start_b[i], start_q[i]
            o = fold_step(plan_b[i], plan_q[i], a, q, dec_b[i], dec_q[i])
            if o == ACCEPTED:
                a += dec_b[i]
                q += dec_q[i]
            outcome[i] = o
            after_b[i] = a
            after_q[i] = q
        yield pd.DataFrame({
            "seq": pdf["seq"], "declared_at": pdf["declared_at"], "due_date": pdf["due_date"],
            "code": pdf["code"], "batches": pdf["batches"], "qty": pdf["qty"],
            "outcome": outcome, "batches_after": after_b, "qty_after_units": after_q,
        })


def _units(c):
    return (c * F.lit(QTY_UNITS)).cast("long")


def fold_inputs(declarations: DataFrame, plan: DataFrame, totals: DataFrame) -> DataFrame:
    """``attach_plan`` with what the fold adds up: whole numbers, quantities in units."""
    return attach_plan(declarations, plan, totals).select(
        *DECLARATION_COLUMNS, "plan_batches", _units(F.col("plan_qty")).alias("plan_units"),
        "start_batches", _units(F.col("start_qty")).alias("start_units"),
        F.coalesce("batches", F.lit(0).cast("long")).alias("b"),
        _units(F.coalesce("qty", F.lit(0).cast(QTY))).alias("q_units"))


def apply_declarations(declarations: DataFrame, plan: DataFrame, totals: DataFrame,
                       partitions: int | None = None) -> DataFrame:
    """Apply declarations in seq order per product-date against running totals.

    The unique declarations are hash-partitioned by product-date and sorted by
    seq inside each partition; one pass of ``mapInPandas`` then folds each
    product-date with constant memory.  Nothing spills between dates.
    Columns: seq, due_date, code, batches, qty, outcome, batches_after,
    qty_after, and declared_at (used to stamp merged totals).
    """
    j = fold_inputs(dedupe_declarations(declarations), plan, totals)
    ship_package(declarations.sparkSession)
    parts = [partitions] if partitions else []
    ordered = (j.repartition(*parts, "due_date", "code")
               .sortWithinPartitions("due_date", "code", "seq"))
    folded = ordered.mapInPandas(fold_sorted_partition, FOLD_SCHEMA)
    qty_after = (F.col("qty_after_units").cast("decimal(38,0)") / F.lit(QTY_UNITS)).cast(QTY)
    return folded.select("seq", "due_date", "code", "batches", "qty", "outcome", "batches_after",
                         qty_after.alias("qty_after"), "declared_at")


def totals_updates(applied: DataFrame) -> DataFrame:
    """Final running totals of every product-date with an accepted declaration,
    stamped with the time of its last accepted declaration."""
    last = (applied.where(F.col("outcome") == ACCEPTED)
            .groupBy("due_date", "code")
            .agg(F.max_by("batches_after", "seq").alias("actual_batches"),
                 F.max_by("qty_after", "seq").alias("actual_qty"),
                 F.max_by("declared_at", "seq").alias("updated_at")))
    return last.select(record_key("due_date", "code").alias("record_key"), "due_date", "code",
                       "actual_batches", "actual_qty", "updated_at")


def upsert_actuals(totals: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into totals: an updated key takes the update whole, others stay.

    Idempotent: merging the same updates again gives the same table.
    """
    cols = ["record_key", "due_date", "code", "actual_batches", "actual_qty", "updated_at"]
    kept = totals.join(updates.select("record_key"), "record_key", "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def declaration_outcome_summary(applied: DataFrame) -> DataFrame:
    """Declarations, batches and quantity per due date and outcome."""
    return applied.groupBy("due_date", "outcome").agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum(F.coalesce("batches", F.lit(0).cast("long"))).alias("batches"),
        F.sum(F.coalesce("qty", F.lit(0).cast(QTY))).alias("qty"))


def outcome_counts(applied: DataFrame, *by: str) -> DataFrame:
    """Declarations, batches and quantity per outcome (and further columns)."""
    return applied.groupBy("outcome", *by).agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum(F.coalesce("batches", F.lit(0).cast("long"))).alias("batches"),
        F.sum(F.coalesce("qty", F.lit(0).cast(QTY))).alias("qty"))


def declaration_lateness(applied: DataFrame) -> DataFrame:
    """Accepted declarations per whole days between due date and declaration."""
    acc = applied.where(F.col("outcome") == ACCEPTED)
    days = F.datediff(F.to_date("declared_at"), F.col("due_date")).cast("int")
    return acc.groupBy(days.alias("days_late")).agg(
        F.count(F.lit(1)).alias("declarations"),
        F.sum(F.coalesce("batches", F.lit(0).cast("long"))).alias("batches"))


def refusals_by_product(applied: DataFrame, clean_master: DataFrame) -> DataFrame:
    """Refused declarations per product and outcome, next to all declarations of the product.

    Counted per product, due date and outcome first, so a staple product's
    declarations are combined before any row is moved.
    """
    per_date = applied.groupBy("code", "outcome", "due_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("batches", F.lit(0).cast("long"))).alias("batches"),
        F.sum(F.coalesce("qty", F.lit(0).cast(QTY))).alias("qty"))
    per_outcome = per_date.groupBy("code", "outcome").agg(
        F.sum("n").alias("declarations"), F.count(F.lit(1)).alias("due_dates"),
        F.sum("batches").alias("batches"), F.sum("qty").cast("decimal(28,4)").alias("qty"))
    everything = F.sum("declarations").over(Window.partitionBy("code"))
    names = clean_master.where(F.col("code").isNotNull()).select("code", "product")
    return (per_outcome.withColumn("all_declarations", everything).where(F.col("outcome") != ACCEPTED)
            .join(names, "code", "left")
            .select("code", "outcome", "product", "declarations", "due_dates", "batches", "qty", "all_declarations"))


def operator_work_list(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame, day: Column,
                       line: str | None = None) -> DataFrame:
    """What operators may declare on ``day``: its scheduled products, then all overdue work.

    max_batches and max_qty are the most that one declaration may hold to be
    accepted.  Overdue rows need a product name and a line, as in the backlog.
    """
    products = filter_line(clean_master.where(F.col("code").isNotNull()), line).select("code", "product", "line")
    rows = attach_totals(declaration_plan(clean_schedule, clean_master).join(products, "code"), totals)
    left, qty_left = pending("plan_batches", "total_batches"), pending("plan_qty", "total_qty")
    overdue = (F.col("due_date") < day) & (left > 0) & F.col("product").isNotNull() & F.col("line").isNotNull()
    section = F.when((F.col("due_date") == day) & (F.col("plan_batches") > 0), "day").when(overdue, "overdue")
    most = F.when(left == 0, 0).when(qty_left > 0, qty_left).otherwise(F.col("plan_qty"))
    label = F.when(F.col("section") == "day", product_label("code", "product", BOARD_LABEL_WIDTH)).otherwise(
        product_label("code", "product", BACKLOG_LABEL_WIDTH))
    return rows.withColumn("section", section).where(F.col("section").isNotNull()).select(
        "due_date", "code", "section", "line", label.alias("label"),
        production_status("plan_batches", "total_batches").alias("status"),
        "plan_batches", F.col("total_batches").alias("actual_batches"), left.alias("pending_batches"),
        qty_left.cast("double").alias("pending_qty"), left.alias("max_batches"), most.cast("double").alias("max_qty"))


def suspect_declared_quantities(declarations: DataFrame, applied: DataFrame, factor: float = 5.0) -> DataFrame:
    """Declarations whose quantity per batch is ``factor`` times the product's median or more, or as far below it.

    Those without batches or quantity take no part.  Copies count once.
    """
    if factor <= 1:
        raise ValueError("factor must lie above 1")
    unit = F.col("qty").cast("double") / F.col("batches")
    comparable = (F.col("batches") >= 1) & (F.col("qty") > 0)
    usual = (declarations.where(comparable).dropDuplicates(["seq"]).select("code", unit.alias("unit_qty"))
             .groupBy("code").agg(F.median("unit_qty").alias("usual_qty")))
    far = (F.col("unit_qty") >= factor * F.col("usual_qty")) | (F.col("unit_qty") <= F.col("usual_qty") / factor)
    return (applied.where(comparable).withColumn("unit_qty", unit).join(usual, "code").where(far)
            .select("seq", "due_date", "code", "batches", "qty", "unit_qty", "usual_qty", "outcome"))
