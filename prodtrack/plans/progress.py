"""Completion of the plan over a date range.

Progress works per scheduled product-date.  Unlike the daily board it drops
products without a name or line, caps produced batches at the plan on every
row (overproduction never offsets a shortfall elsewhere), ignores production
without a schedule row and gives a null percent for a zero plan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodtrack.functions.labels import batch_progress_text, pct_text
from prodtrack.functions.measures import (
    capped_pct,
    completion_pct,
    pending,
    progress_band,
    quantity_variance,
    variance_class,
)
from prodtrack.operators.filters import filter_date_range, filter_line
from prodtrack.operators.plan import attach_totals, known_products, plan_by_product_date, plan_per_key

DETAIL_COLUMNS = ["due_date", "code", "product", "line", "plan_batches", "plan_qty", "actual_batches",
                  "actual_qty", "pct", "qty_pct"]


def progress_rows(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame) -> DataFrame:
    """Per product-date: plan, capped batches, uncapped quantity and both percents,
    with the quantities also kept as decimals (plan_qty_dec, actual_qty_dec)."""
    return progress_of_plan(plan_by_product_date(clean_schedule, clean_master), totals)


def progress_of_plan(named_plan: DataFrame, totals: DataFrame) -> DataFrame:
    """``progress_rows`` from an already aggregated plan per product-date."""
    plan = attach_totals(named_plan, totals)
    capped = F.least(F.col("total_batches"), F.col("plan_batches"))
    return plan.select(
        "due_date", "code", "product", "line", "plan_batches",
        F.col("plan_qty").cast("double").alias("plan_qty"),
        capped.alias("actual_batches"),
        F.col("total_qty").cast("double").alias("actual_qty"),
        completion_pct(capped, F.col("plan_batches"), zero=None).alias("pct"),
        capped_pct(F.col("total_qty"), F.col("plan_qty")).alias("qty_pct"),
        F.col("plan_qty").alias("plan_qty_dec"),
        F.col("total_qty").alias("actual_qty_dec"),
        F.col("total_batches"),
    )


def progress_detail(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame) -> DataFrame:
    """Plan against production per scheduled product and due date.

    Columns: due_date, code, product, line, plan_batches, plan_qty,
    actual_batches (capped at the plan), actual_qty (uncapped), pct, qty_pct.
    """
    return progress_rows(clean_master, clean_schedule, totals).select(*DETAIL_COLUMNS)


def select_rows(detail: DataFrame, start=None, end=None, line=None) -> DataFrame:
    return filter_line(filter_date_range(detail, start, end), line)


def progress_kpis(detail: DataFrame, start=None, end=None, line=None) -> DataFrame:
    """Completion headline over a range and optional line; no rows gives zeros."""
    rows = select_rows(detail, start, end, line)
    agg = rows.agg(
        F.coalesce(F.sum("plan_batches"), F.lit(0).cast("long")).alias("plan_batches"),
        F.coalesce(F.sum("actual_batches"), F.lit(0).cast("long")).alias("actual_batches"),
        F.count_if(F.col("pct") >= 100).alias("completed_items"),
        F.count(F.lit(1)).alias("total_items"),
    )
    return agg.select(
        "plan_batches", "actual_batches",
        pending("plan_batches", "actual_batches").alias("pending_batches"),
        completion_pct("actual_batches", "plan_batches").alias("pct"),
        "completed_items", "total_items")


def progress_by_date(detail: DataFrame, start=None, end=None, line=None) -> DataFrame:
    """Daily completion series with a progress band; days without schedule are absent.

    ``detail`` is ``progress_rows`` (quantities are summed as decimals).
    """
    agg = select_rows(detail, start, end, line).groupBy("due_date").agg(
        F.sum("plan_batches").alias("plan_batches"),
        F.sum("actual_batches").alias("actual_batches"),
        F.sum("plan_qty_dec").cast("double").alias("plan_qty"),
        F.sum("actual_qty_dec").cast("double").alias("actual_qty"),
    )
    pct = capped_pct(F.col("actual_batches"), F.col("plan_batches"))
    return agg.select("due_date", "plan_batches", "actual_batches", "plan_qty", "actual_qty",
                      pending("plan_batches", "actual_batches").alias("pending_batches"),
                      pct.alias("pct"), progress_band(pct).alias("band"))


def progress_by_line(detail: DataFrame, start=None, end=None, line=None) -> DataFrame:
    """Completion per production line with a progress band."""
    agg = select_rows(detail, start, end, line).groupBy("line").agg(
        F.sum("plan_batches").alias("plan_batches"),
        F.sum("actual_batches").alias("actual_batches"),
    )
    pct = capped_pct(F.col("actual_batches"), F.col("plan_batches"))
    return agg.select("line", "plan_batches", "actual_batches",
                      pending("plan_batches", "actual_batches").alias("pending_batches"),
                      pct.alias("pct"), progress_band(pct).alias("band"))


def format_progress_report(detail: DataFrame, start=None, end=None, line=None) -> DataFrame:
    """The progress page as text: five headline figures and a label per line; no rows without a plan in the range.

    Columns: section ('kpi' or 'line'), name, text.
    """
    def count(c: str) -> Column:
        return F.format_number(F.col(c), 0)

    share = F.when(F.col("plan_batches") == 0, "0%").otherwise(pct_text("pct"))
    done = F.concat_ws("/", "completed_items", "total_items")
    texts = {"Avance Global": share, "BATCH Producidos": count("actual_batches"), "BATCH Planificados": count("plan_batches"),
             "BATCH Pendientes": count("pending_batches"), "Prod. Completados": done}
    headline = progress_kpis(detail, start, end, line).where("total_items > 0").select(
        F.lit("kpi").alias("section"), F.explode(F.array(*[F.struct(F.lit(k).alias("name"), v.alias("text")) for k, v in texts.items()])).alias("row"))
    pct = F.when(F.col("pct").isNull(), "nan").otherwise(F.format_string("%.1f", "pct"))
    lines = progress_by_line(detail, start, end, line).select(
        F.lit("line").alias("section"), F.col("line").alias("name"), batch_progress_text(pct, "actual_batches", "plan_batches").alias("text"))
    return headline.select("section", "row.*").unionByName(lines)


def weekly_line_completion(detail: DataFrame) -> DataFrame:
    """Completion per production line and ISO week (Monday to Sunday); weeks without schedule are absent."""
    week = F.date_trunc("week", "due_date").cast("date")
    agg = detail.groupBy(week.alias("week_start"), "line").agg(
        F.sum("plan_batches").alias("plan_batches"),
        F.sum("actual_batches").alias("actual_batches"),
    )
    pct = capped_pct(F.col("actual_batches"), F.col("plan_batches"))
    return agg.select("week_start", "line",
                      F.extract(F.lit("YEAROFWEEK"), "week_start").cast("int").alias("iso_year"),
                      F.weekofyear("week_start").alias("iso_week"), "plan_batches", "actual_batches",
                      pending("plan_batches", "actual_batches").alias("pending_batches"),
                      pct.alias("pct"), progress_band(pct).alias("band"))


def progress_band_counts(detail: DataFrame, start=None, end=None) -> DataFrame:
    """Product-dates per line and progress band over a range."""
    rows = select_rows(detail, start, end)
    return (rows.groupBy("line", progress_band(F.col("pct")).alias("band"))
            .agg(F.count(F.lit(1)).alias("items")))


def completion_percentiles_by_line(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completion per line.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    the answer needs no sort of a whole line; with the default accuracy the
    rank error is at most 1/10000 of the line's rows.  Each value returned
    occurs in the data.  The item count is exact.
    """
    rows = detail.where(F.col("pct").isNotNull())
    return rows.groupBy("line").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("pct", 0.5, accuracy).alias("p50"),
        F.percentile_approx("pct", 0.9, accuracy).alias("p90"),
    )


def quantity_variance_by_product(progress: DataFrame, start=None, end=None) -> DataFrame:
    """Produced minus planned quantity per product over a range, classed over, under or even."""
    rows = filter_date_range(progress, start, end)
    agg = rows.groupBy("code", "product", "line").agg(
        F.sum("plan_qty_dec").alias("plan_qty_dec"),
        F.sum("actual_qty_dec").alias("actual_qty_dec"),
    )
    v = quantity_variance("actual_qty_dec", "plan_qty_dec")
    return agg.select("code", "product", "line",
                      F.col("plan_qty_dec").cast("double").alias("plan_qty"),
                      F.col("actual_qty_dec").cast("double").alias("actual_qty"),
                      v.cast("double").alias("variance"), variance_class(v).alias("variance_class"))


def overproduction_report(progress: DataFrame) -> DataFrame:
    """Product-dates with more batches reported than planned (uncapped totals)."""
    rows = progress.where((F.col("plan_batches") > 0) & (F.col("total_batches") > F.col("plan_batches")))
    return rows.select("due_date", "code", "product", "line", "plan_batches",
                       F.col("total_batches").alias("actual_batches"),
                       (F.col("total_batches") - F.col("plan_batches")).alias("excess_batches"),
                       "plan_qty", F.col("actual_qty_dec").cast("double").alias("actual_qty"))


def unplanned_production(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame) -> DataFrame:
    """Totals with no planned batch behind them (no scheduled row with a document
    number and a master code on that product-date)."""
    planned = plan_per_key(clean_schedule, clean_master).where(F.col("plan_batches") > 0) \
        .select("due_date", "code")
    keyed = totals.where(F.col("due_date").isNotNull() & F.col("code").isNotNull())
    orphans = keyed.join(planned, ["due_date", "code"], "left_anti")
    master_codes = clean_master.where(F.col("code").isNotNull()).select("code", F.lit(True).alias("in_master"))
    return (orphans.join(master_codes, "code", "left")
            .select("record_key", "due_date", "code", "actual_batches",
                    F.col("actual_qty").cast("double").alias("actual_qty"),
                    F.coalesce("in_master", F.lit(False)).alias("in_master")))


__all__ = ["progress_rows", "progress_detail", "progress_kpis", "progress_by_date", "progress_by_line", "weekly_line_completion",
           "progress_band_counts", "completion_percentiles_by_line", "quantity_variance_by_product",
           "overproduction_report", "unplanned_production", "known_products"]


ROLLUP_LEVELS = {0: "month", 1: "line", 3: "plant", 7: "total"}


def plant_completion_rollup(clean_master: DataFrame, clean_schedule: DataFrame, totals: DataFrame) -> DataFrame:
    """Finished share of each plant's plan per line and month, with subtotals per line, per plant and over all.

    A planned batch counts as finished when nothing is pending for its product and date, over all plants.
    """
    per_plant = (clean_schedule.where(F.col("due_date").isNotNull() & F.col("doc_no").isNotNull())
                 .groupBy("due_date", "code", "folder").agg(F.count("*").alias("batches")))
    named = clean_master.where(F.col("code").isNotNull() & F.col("product").isNotNull() & F.col("line").isNotNull()).select("code", "line")
    # At most one row per plant in a group.
    everywhere = F.sum("batches").over(Window.partitionBy("due_date", "code"))
    rows = attach_totals(per_plant.withColumn("plan", everywhere).join(named, "code"), totals)
    per_code = rows.groupBy("folder", "line", F.trunc("due_date", "month").alias("month"), "code").agg(
        F.sum("batches").alias("plan"), F.sum(F.when(F.col("total_batches") >= F.col("plan"), F.col("batches")).otherwise(0)).alias("finished"))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in ROLLUP_LEVELS.items() for x in pair]), F.grouping_id().cast("int"))
    return (per_code.rollup("folder", "line", "month")
            .agg(level.alias("level"), F.count_distinct("code").alias("products"), F.sum("plan").alias("plan_batches"),
                 F.sum("finished").alias("finished_batches"))
            .select("level", "folder", "line", "month", "products", "plan_batches", "finished_batches",
                    completion_pct("finished_batches", "plan_batches").alias("pct")))


def progress_with_workshops(clean_master: DataFrame, plants: DataFrame, workshops: DataFrame, totals: DataFrame) -> DataFrame:
    """Plan against production per product-date with the workshops' plan beside the plants'.

    plants, workshops: clean schedules.  ``explained_batches`` is the part of the
    plants' surplus that the workshops' plan accounts for.
    """
    def rows(schedule: DataFrame, plant: bool) -> DataFrame:
        return schedule.select("due_date", "code", "doc_no", "qty", F.lit(plant).alias("plant"))

    planned = F.col("doc_no").isNotNull()
    per_key = (rows(plants, True).union(rows(workshops, False)).where(F.col("due_date").isNotNull()).groupBy("due_date", "code")
               .agg(F.count_if(planned & F.col("plant")).alias("plant_batches"), F.count_if(planned & ~F.col("plant")).alias("workshop_batches"),
                    F.sum("qty").alias("plan_qty")))
    named = clean_master.where(F.col("code").isNotNull() & F.col("product").isNotNull() & F.col("line").isNotNull())
    zero, plan = F.lit(0).cast("long"), F.col("plant_batches") + F.col("workshop_batches")
    return (attach_totals(per_key.join(named.select("code", "product", "line"), "code"), totals)
            .withColumn("surplus_batches", F.greatest(F.col("total_batches") - plan, zero))
            .select("due_date", "code", "product", "line", "plant_batches", "workshop_batches", "plan_qty",
                    F.col("total_batches").alias("actual_batches"), F.greatest(plan - F.col("total_batches"), zero).alias("pending_batches"),
                    "surplus_batches",
                    (F.greatest(F.col("total_batches") - F.col("plant_batches"), zero) - F.col("surplus_batches")).alias("explained_batches")))
