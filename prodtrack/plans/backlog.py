"""Overdue work: scheduled product-dates before an as-of date with batches still pending.

Production is booked against the planned date, so the totals used are always
the current ones whatever the as-of date; as-of only cuts due dates.  A
quantity shortfall alone does not make a row, and overproduced rows leave.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodtrack.functions.labels import BACKLOG_LABEL_WIDTH, date_dmy_weekday, product_label
from prodtrack.functions.measures import pending
from prodtrack.operators.filters import filter_line, filter_overdue, latest_due_date
from prodtrack.operators.plan import attach_totals, plan_by_product_date

BACKLOG_COLUMNS = ["due_date", "code", "product", "line", "plan_batches", "plan_qty", "actual_batches",
                   "actual_qty", "pending_batches", "pending_qty"]


def pending_rows(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame) -> DataFrame:
    """Every scheduled product-date with pending batches, whatever its due date.

    Carries pending_qty_dec (the row's pending quantity rounded to 2, as a
    decimal) for exact sums.
    """
    return pending_rows_of_plan(plan_by_product_date(clean_schedule, clean_master), totals)


def pending_rows_of_plan(named_plan: DataFrame, totals: DataFrame) -> DataFrame:
    """``pending_rows`` from an already aggregated plan per product-date."""
    plan = attach_totals(named_plan, totals)
    pending_qty = pending("plan_qty", "total_qty", 2)
    rows = plan.select(
        "due_date", "code", "product", "line", "plan_batches",
        F.col("plan_qty").cast("double").alias("plan_qty"),
        F.col("total_batches").alias("actual_batches"),
        F.col("total_qty").cast("double").alias("actual_qty"),
        pending("plan_batches", "total_batches").alias("pending_batches"),
        pending_qty.cast("double").alias("pending_qty"),
        pending_qty.alias("pending_qty_dec"),
    )
    return rows.where(F.col("pending_batches") > 0)


def resolve_as_of(clean_schedule: DataFrame, as_of=None):
    """The given as-of date, or by default the latest scheduled due date."""
    return latest_due_date(clean_schedule) if as_of is None else F.lit(as_of).cast("date")


def backlog_rows(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame, as_of=None) -> DataFrame:
    """Backlog rows with the decimal pending quantity kept for exact roll-ups."""
    rows = pending_rows(clean_master, clean_schedule, totals)
    return filter_overdue(rows, resolve_as_of(clean_schedule, as_of))


def backlog(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame, as_of=None) -> DataFrame:
    """Overdue product-dates with pending batches.

    Columns: due_date, code, product, line, plan_batches, plan_qty,
    actual_batches, actual_qty, pending_batches, pending_qty.
    """
    return backlog_rows(clean_master, clean_schedule, totals, as_of).select(*BACKLOG_COLUMNS)


def _zero_long():
    return F.lit(0).cast("long")


def backlog_kpis(rows: DataFrame) -> DataFrame:
    """Products and dates affected, pending batches and quantity; zeros when empty."""
    return rows.agg(
        F.count_distinct("code").alias("products"),
        F.count_distinct("due_date").alias("dates"),
        F.coalesce(F.sum("pending_batches"), _zero_long()).alias("pending_batches"),
        F.coalesce(F.sum("pending_qty_dec"), F.lit(0).cast("decimal(28,4)")).cast("double").alias("pending_qty"),
    )


def backlog_line_kpis(rows: DataFrame, line: str) -> DataFrame:
    """The headline for one line: products, dates and pending batches (zeros when none)."""
    return filter_line(rows, line).agg(
        F.count_distinct("code").alias("products"),
        F.count_distinct("due_date").alias("dates"),
        F.coalesce(F.sum("pending_batches"), _zero_long()).alias("pending_batches"),
    )


def backlog_by_line(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line").agg(
        F.count_distinct("code").alias("products"),
        F.count_distinct("due_date").alias("dates"),
        F.sum("pending_batches").alias("pending_batches"),
        F.bround(F.sum("pending_qty_dec"), 2).cast("double").alias("pending_qty"),
    )


def backlog_by_product(rows: DataFrame, line=None) -> DataFrame:
    """Per product (optionally within one line): pending batches, quantity, overdue dates."""
    return filter_line(rows, line).groupBy("code", "product").agg(
        F.sum("pending_batches").alias("pending_batches"),
        F.sum("pending_qty_dec").cast("double").alias("pending_qty"),
        F.count(F.lit(1)).alias("overdue_dates"),
    )


def backlog_by_date(rows: DataFrame) -> DataFrame:
    return rows.groupBy("due_date").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("pending_batches").alias("pending_batches"),
        F.bround(F.sum("pending_qty_dec"), 2).cast("double").alias("pending_qty"),
    )


def top_backlog_products(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k products with most pending batches (then quantity, then code).

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each partition keeps
    its own k best), so only k rows per partition travel; the rank is then
    numbered over those k rows.
    """
    per_product = backlog_by_product(rows)
    order = [F.col("pending_batches").desc(), F.col("pending_qty").desc(), F.col("code").asc()]
    top = per_product.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "code", "product", "pending_batches", "pending_qty", "overdue_dates")


def fifo_queue(rows: DataFrame) -> DataFrame:
    """Each product's overdue dates numbered oldest first; position 1 is declared next.

    The window is partitioned by product, and a product has at most one row
    per due date, so a partition is bounded by the calendar, not by data size.
    Nothing moves between dates: each keeps its own pending amounts.
    """
    w = Window.partitionBy("code").orderBy("due_date")
    pos = F.row_number().over(w)
    return rows.select(*BACKLOG_COLUMNS, pos.alias("queue_pos"), (pos == 1).alias("is_next"))


def backlog_net_of_surplus(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame, as_of=None) -> DataFrame:
    """The backlog with each product's surplus batches set against its oldest dates.

    Surplus is what was made above the plan on any date, so it may be overdue
    work booked on the wrong one.  Nothing is rebooked.  A date takes what is left
    of the surplus after the pending batches of all earlier ones.
    """
    made = totals.where(F.col("due_date").isNotNull() & F.col("code").isNotNull())
    planned = clean_schedule.groupBy("due_date", "code").agg(F.count("doc_no").alias("planned"))
    over = F.greatest(F.col("actual_batches") - F.coalesce("planned", F.lit(0)), F.lit(0))
    surplus = made.join(planned, ["due_date", "code"], "left").groupBy("code").agg(F.sum(over).alias("surplus"))
    earlier = F.sum("pending_batches").over(Window.partitionBy("code").orderBy("due_date")) - F.col("pending_batches")
    rows = backlog_rows(clean_master, clean_schedule, totals, as_of).withColumn("earlier", earlier).join(surplus, "code", "left")
    covered = F.least("pending_batches", F.greatest(F.coalesce("surplus", F.lit(0)) - F.col("earlier"), F.lit(0)))
    return rows.withColumn("covered_batches", covered).select(
        "due_date", "code", "product", "line", "pending_batches", "covered_batches",
        (F.col("pending_batches") - F.col("covered_batches")).alias("net_pending_batches"))


def backlog_drilldown(queue: DataFrame, line=None) -> DataFrame:
    """Drill-down lines per product and overdue date with display labels."""
    q = filter_line(queue, line)
    queue_label = F.when(F.col("queue_pos") == 1, F.lit("DECLARAR PRIMERO")) \
        .otherwise(F.concat(F.lit("#"), F.col("queue_pos").cast("string"), F.lit(" en cola")))
    return q.select("code", "due_date", "queue_pos", "pending_batches", "pending_qty",
                    product_label("code", "product", BACKLOG_LABEL_WIDTH).alias("product_label"),
                    date_dmy_weekday("due_date").alias("date_label"),
                    queue_label.alias("queue_label"))


def backlog_trend(pending: DataFrame, start, end) -> DataFrame:
    """Backlog headline as seen from every day d in [start, end] with current totals.

    Rather than recomputing the backlog per day, each pending product-date is
    counted from the day after its due date on: per due date the new pending
    amounts, per product its first pending date, and running sums over the
    calendar days (a window over at most one row per day) give the headline
    of every day at once.
    """
    start_c = start if isinstance(start, Column) else F.lit(start).cast("date")
    end_c = end if isinstance(end, Column) else F.lit(end).cast("date")
    days = (pending.sparkSession.range(1)
            .select(F.explode(F.when(start_c <= end_c, F.sequence(start_c, end_c))).alias("as_of")))
    # Both kinds of events come from one pass over the pending rows: p is 1 for a product's first date and 0 for a due date.
    events = (pending.groupingSets([["due_date"], ["code"]], "due_date", "code")
              .agg(F.grouping("due_date").cast("long").alias("p"), F.min("due_date").alias("due"),
                   F.sum("pending_batches").alias("b"), F.sum("pending_qty_dec").alias("q"))
              .select(F.date_add("due", 1).alias("as_of"), (1 - F.col("p")).alias("d"),
                      F.when(F.col("p") == 0, F.col("b")).alias("b"), F.when(F.col("p") == 0, F.col("q")).alias("q"), "p"))
    # Events due on or before the first day are all already counted on it.
    clamped = (events.where(F.col("as_of") <= end_c)
               .select(F.greatest(F.col("as_of"), start_c).alias("as_of"), "d", "b", "q", "p")
               .groupBy("as_of").agg(F.sum("d").alias("d"), F.sum("b").alias("b"),
                                     F.sum("q").alias("q"), F.sum("p").alias("p")))
    steps = days.join(clamped, "as_of", "left").select(
        "as_of", F.coalesce("d", _zero_long()).alias("d"), F.coalesce("b", _zero_long()).alias("b"),
        F.coalesce("q", F.lit(0).cast("decimal(28,4)")).alias("q"), F.coalesce("p", _zero_long()).alias("p"))
    w = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        "as_of",
        F.sum("p").over(w).cast("long").alias("products"),
        F.sum("d").over(w).cast("long").alias("dates"),
        F.sum("b").over(w).cast("long").alias("pending_batches"),
        F.sum("q").over(w).cast("double").alias("pending_qty"),
    )


# Age buckets of overdue work: lower bound in days late and label, oldest last.
AGE_BUCKETS = [(1, "1-7"), (8, "8-30"), (31, "31+")]


def backlog_age_buckets(rows: DataFrame, as_of) -> DataFrame:
    """Overdue work per line and age bucket (days between due date and as-of).

    Columns: line, age_bucket, items (product-dates), pending_batches, pending_qty.
    """
    as_of_c = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    days = F.datediff(as_of_c, F.col("due_date"))
    bucket = None
    for bound, label in reversed(AGE_BUCKETS):
        bucket = F.when(days >= bound, label) if bucket is None else bucket.when(days >= bound, label)
    return rows.groupBy("line", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("pending_batches").alias("pending_batches"),
        F.bround(F.sum("pending_qty_dec"), 2).cast("double").alias("pending_qty"))


def backlog_clearing_forecast(rows: DataFrame, applied: DataFrame, clean_master: DataFrame, as_of: Column, days: int = 28) -> DataFrame:
    """Days until each overdue product-date is made up if its line keeps its pace and takes the oldest work first.

    rows: the backlog at ``as_of``.  The pace is what was declared and accepted
    for the line's products on the ``days`` days before.
    """
    if days < 1:
        raise ValueError("days must be 1 or more")
    # Summed over dates first, so that a line's whole queue never lies in one group.
    dates = rows.groupBy("line", "due_date").agg(F.sum("pending_batches").alias("own"))
    before = F.sum("own").over(Window.partitionBy("line").orderBy("due_date")) - F.col("own")
    within = F.sum("pending_batches").over(Window.partitionBy("line", "due_date").orderBy("code"))
    queue = (rows.join(dates.select("line", "due_date", before.alias("before")), ["line", "due_date"])
             .withColumn("queue_batches", F.col("before") + within))
    declared = F.col("declared_at").cast("date")
    recent = applied.where((F.col("outcome") == "accepted") & (declared < as_of) & (declared >= F.date_sub(as_of, days)))
    pace = (recent.groupBy("code").agg(F.sum("batches").alias("made")).join(clean_master.select("code", "line"), "code")
            .groupBy("line").agg(F.sum("made").alias("pace")))
    return (queue.join(pace, "line", "left").withColumn("pace_batches", F.coalesce("pace", _zero_long()))
            .select("due_date", "code", "line", "pending_batches", "queue_batches", "pace_batches",
                    F.expr(f"(queue_batches * {days} + pace - 1) div pace").alias("days_to_clear")))
