"""Runnable jobs: each reads the input tables from a data folder and returns
one report as a DataFrame.

Every job takes ``(spark, data_dir)`` plus optional report parameters.  Jobs
only wire the input tables to the composable operators in ``prodtrack``;
they never collect data to the driver.  Parameters that default to something
in the data (the latest due date, the whole span) are resolved inside the
plan.  Jobs that store tables take the folder for them, which a rerun may share;
by default it is a new one below the session's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from prodtrack.schemas import TABLES
from prodtrack.sources.tables import read_table
from prodtrack.streaming.declarations import DeclarationStream
from prodtrack.streaming.schedules import ScheduleStream
from prodtrack.operators import plan
from prodtrack.operators.filters import as_date, earliest_due_date, filter_overdue, latest_due_date, resolve_day
from prodtrack.plans import backlog, daily, declarations, nightly, progress, quality, recording
from prodtrack.sources import actuals, files, products, schedules, sinks, workbooks
from prodtrack.sources.stored import new_folder, write_table


def _master(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.ingest_products(read_table(spark, data_dir, "product_master"))


def _schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedules.ingest_schedules(read_table(spark, data_dir, "schedule_lines"))


def _clean(spark: SparkSession, data_dir: str, day: str | None = None):
    """Clean master, clean schedule and totals; with a ``day``, only the rows
    that can belong to that day are read (same result for that day)."""
    master = _master(spark, data_dir)
    lines = read_table(spark, data_dir, "schedule_lines")
    sheet = read_table(spark, data_dir, "actual_rows")
    if day is not None:
        iso = as_date(day).isoformat()
        lines = schedules.rows_for_day(lines, iso)
        sheet = actuals.rows_for_day(sheet, iso)
    return master, schedules.ingest_schedules(lines), actuals.load_actuals(sheet)


# ---------------------------------------------------------------------------
# Daily board
# ---------------------------------------------------------------------------

def daily_board(spark: SparkSession, data_dir: str, day=None, line=None, search=None,
                statuses=None) -> DataFrame:
    """Status board of one due day (default: the latest scheduled day)."""
    return daily.daily_board(*_clean(spark, data_dir, day), day=day, line=line, search=search, statuses=statuses)


def daily_kpis(spark: SparkSession, data_dir: str, day=None, line=None, search=None) -> DataFrame:
    return daily.daily_kpis(*_clean(spark, data_dir, day), day=day, line=line, search=search)


def daily_line_summary(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return daily.daily_line_summary(*_clean(spark, data_dir, day), day=day)


def day_progress_band(spark: SparkSession, data_dir: str, day=None, line=None, search=None) -> DataFrame:
    return daily.day_progress_band(*_clean(spark, data_dir, day), day=day, line=line, search=search)


def daily_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.daily_board_history(*_clean(spark, data_dir))


def status_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.status_counts_by_day(*_clean(spark, data_dir))


def line_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.line_summary_history(*_clean(spark, data_dir))


def format_board_report(spark: SparkSession, data_dir: str, day=None, line=None, search=None,
                        statuses=None) -> DataFrame:
    return daily.format_board_report(daily_board(spark, data_dir, day, line, search, statuses))


def format_line_summary(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    return daily.format_line_summary(daily_line_summary(spark, data_dir, day))


def search_products(spark: SparkSession, data_dir: str, pattern: str = "") -> DataFrame:
    master = _master(spark, data_dir)
    return daily.search_products(master, pattern)


# ---------------------------------------------------------------------------
# Progress
# ---------------------------------------------------------------------------

def _progress(spark, data_dir):
    return progress.progress_rows(*_clean(spark, data_dir))


def progress_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.progress_detail(*_clean(spark, data_dir))


def progress_kpis(spark: SparkSession, data_dir: str, start=None, end=None, line=None) -> DataFrame:
    return progress.progress_kpis(_progress(spark, data_dir), start, end, line)


def progress_by_date(spark: SparkSession, data_dir: str, start=None, end=None, line=None) -> DataFrame:
    return progress.progress_by_date(_progress(spark, data_dir), start, end, line)


def progress_by_line(spark: SparkSession, data_dir: str, start=None, end=None, line=None) -> DataFrame:
    return progress.progress_by_line(_progress(spark, data_dir), start, end, line)


def format_progress_report(spark: SparkSession, data_dir: str, start=None, end=None, line=None) -> DataFrame:
    return progress.format_progress_report(_progress(spark, data_dir), start, end, line)


def weekly_line_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.weekly_line_completion(_progress(spark, data_dir))


def progress_band_counts(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return progress.progress_band_counts(_progress(spark, data_dir), start, end)


def completion_percentiles_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.completion_percentiles_by_line(_progress(spark, data_dir))


def quantity_variance_by_product(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return progress.quantity_variance_by_product(_progress(spark, data_dir), start, end)


def overproduction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.overproduction_report(_progress(spark, data_dir))


def unplanned_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.unplanned_production(*_clean(spark, data_dir))


def plant_completion_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress.plant_completion_rollup(*_clean(spark, data_dir))


def progress_with_workshops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress per product-date with the plans in whole workbook files counted too."""
    master, schedule, totals = _clean(spark, data_dir)
    workshops, _ = workbooks.read_schedule_workbooks(read_table(spark, data_dir, "workbook_files"))
    return progress.progress_with_workshops(master, schedule, workshops, totals)


def plan_by_product_date(spark: SparkSession, data_dir: str) -> DataFrame:
    master, schedule, _ = _clean(spark, data_dir)
    return plan.plan_by_product_date(schedule, master)


def plan_by_product(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    master, schedule, _ = _clean(spark, data_dir, day)
    return plan.plan_by_product(schedule, master, resolve_day(schedule, day))


# ---------------------------------------------------------------------------
# Backlog
# ---------------------------------------------------------------------------

def _backlog_rows(spark, data_dir, as_of):
    return backlog.backlog_rows(*_clean(spark, data_dir), as_of=as_of)


def backlog_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Overdue product-dates before ``as_of`` (default: the latest scheduled day)."""
    return backlog.backlog(*_clean(spark, data_dir), as_of=as_of)


def backlog_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return backlog.backlog_kpis(_backlog_rows(spark, data_dir, as_of))


def backlog_net_of_surplus(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return backlog.backlog_net_of_surplus(*_clean(spark, data_dir), as_of=as_of)


def backlog_by_line(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return backlog.backlog_by_line(_backlog_rows(spark, data_dir, as_of))


def backlog_line_kpis(spark: SparkSession, data_dir: str, as_of=None, line=None) -> DataFrame:
    """Headline of one line; by default the first line in plain character order."""
    master, schedule, totals = _clean(spark, data_dir)
    rows = backlog.backlog_rows(master, schedule, totals, as_of)
    if line is None:
        chosen = master.where(F.col("line").isNotNull()).agg(F.min("line")).scalar()
        return backlog.backlog_line_kpis(rows.where(F.col("line") == chosen), None)
    return backlog.backlog_line_kpis(rows, line)


def backlog_by_product(spark: SparkSession, data_dir: str, as_of=None, line=None) -> DataFrame:
    return backlog.backlog_by_product(_backlog_rows(spark, data_dir, as_of), line)


def backlog_by_date(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return backlog.backlog_by_date(_backlog_rows(spark, data_dir, as_of))


def top_backlog_products(spark: SparkSession, data_dir: str, as_of=None, k: int = 20) -> DataFrame:
    return backlog.top_backlog_products(_backlog_rows(spark, data_dir, as_of), k)


def fifo_queue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return backlog.fifo_queue(_backlog_rows(spark, data_dir, as_of))


def backlog_drilldown(spark: SparkSession, data_dir: str, as_of=None, line=None) -> DataFrame:
    return backlog.backlog_drilldown(fifo_queue(spark, data_dir, as_of), line)


def backlog_trend(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Backlog headline for every day from ``start`` to ``end`` (default: the
    schedule's first and last due dates) with current totals."""
    master, schedule, totals = _clean(spark, data_dir)
    start = earliest_due_date(schedule) if start is None else start
    end = latest_due_date(schedule) if end is None else end
    return backlog.backlog_trend(backlog.pending_rows(master, schedule, totals), start, end)


# ---------------------------------------------------------------------------
# Declarations
# ---------------------------------------------------------------------------

def _declaration_inputs(spark, data_dir):
    master, schedule, totals = _clean(spark, data_dir)
    decl = read_table(spark, data_dir, "declarations")
    return decl, declarations.declaration_plan(schedule, master), totals


def dedupe_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    return declarations.dedupe_declarations(read_table(spark, data_dir, "declarations"))


def validate_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    return declarations.validate_declarations(*_declaration_inputs(spark, data_dir))


def _applied(spark, data_dir):
    return declarations.apply_declarations(*_declaration_inputs(spark, data_dir))


def apply_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _applied(spark, data_dir).drop("declared_at")


def upsert_actuals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the totals with all accepted declarations merged in as a whole table and returns it."""
    decl, plan_, totals = _declaration_inputs(spark, data_dir)
    applied = declarations.apply_declarations(decl, plan_, totals)
    merged = declarations.upsert_actuals(totals, declarations.totals_updates(applied))
    return write_table(merged, f"{folder or new_folder(spark, 'merged')}/totals")


def suspect_declared_quantities(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    return declarations.suspect_declared_quantities(read_table(spark, data_dir, "declarations"), _applied(spark, data_dir), factor)


def backlog_clearing_forecast(spark: SparkSession, data_dir: str, as_of=None, days: int = 28) -> DataFrame:
    """Forecast for the backlog left by all declarations (default: the day after the latest scheduled day)."""
    master, schedule, totals = _clean(spark, data_dir)
    as_of = F.date_add(latest_due_date(schedule), 1) if as_of is None else F.lit(as_date(as_of))
    # Stored, since both the totals and the pace come from it.
    applied = write_table(_applied(spark, data_dir), f"{new_folder(spark, 'applied')}/declarations")
    merged = declarations.upsert_actuals(totals, declarations.totals_updates(applied))
    rows = filter_overdue(backlog.pending_rows(master, schedule, merged), as_of)
    return backlog.backlog_clearing_forecast(rows, applied, master, as_of, days)


def declaration_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return declarations.declaration_outcome_summary(_applied(spark, data_dir))


def declaration_refusal_reasons_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    master = _master(spark, data_dir)
    return declarations.refusals_by_product(_applied(spark, data_dir), master)


def operator_work_list(spark: SparkSession, data_dir: str, day=None, line=None) -> DataFrame:
    """Scheduled products of ``day`` (default: the latest scheduled day) and all work overdue by then."""
    master, schedule, totals = _clean(spark, data_dir)
    return declarations.operator_work_list(master, schedule, totals, resolve_day(schedule, day), line)


def declaration_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return declarations.declaration_lateness(_applied(spark, data_dir))


def record_declarations(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Records new declarations in ``folder`` and returns the totals published there."""
    decl, plan_, totals = _declaration_inputs(spark, data_dir)
    return recording.record_declarations(decl, plan_, totals, folder or new_folder(spark, "declarations"))


def export_actuals_sheet(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return recording.export_actuals_sheet(record_declarations(spark, data_dir, folder), _master(spark, data_dir))


# ---------------------------------------------------------------------------
# Ingest, listings and data quality
# ---------------------------------------------------------------------------

def ingest_products(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the clean master in ``folder`` and returns it."""
    return write_table(_master(spark, data_dir), f"{folder or new_folder(spark, 'clean')}/master")


def ingest_schedules(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the clean schedule in ``folder``, partitioned by due date, and returns it."""
    return write_table(_schedule(spark, data_dir), f"{folder or new_folder(spark, 'clean')}/schedule", by="due_date")


def load_actuals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the current totals in ``folder`` and returns them."""
    totals = actuals.load_actuals(read_table(spark, data_dir, "actual_rows"))
    return write_table(totals, f"{folder or new_folder(spark, 'clean')}/totals")


def repair_actuals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores totals with repaired record keys in ``folder``, beside the sheet rows beyond repair, and returns the totals."""
    folder = folder or new_folder(spark, "repaired")
    totals, lost = actuals.repair_actuals(read_table(spark, data_dir, "actual_rows"))
    write_table(lost, f"{folder}/quarantine")
    return write_table(totals, f"{folder}/totals")


def ingest_workbook_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Reads whole workbook files into a clean schedule, stores it with the list of unreadable ones and returns it."""
    folder = folder or new_folder(spark, "workbooks")
    schedule, unreadable = workbooks.read_schedule_workbooks(read_table(spark, data_dir, "workbook_files"))
    write_table(unreadable, f"{folder}/quarantine")
    return write_table(schedule, f"{folder}/schedule")


def nightly_line_report(spark: SparkSession, data_dir: str, day=None, folder: str | None = None) -> DataFrame:
    """Stores all inputs clean and reports each line's day, completion and arrears from the stored tables."""
    if read_table(spark, data_dir, "product_master").isEmpty():
        raise RuntimeError("the product master is missing or empty")
    folder = folder or new_folder(spark, "nightly")
    bad_schedule_files(spark, data_dir, folder)
    schedule = ingest_schedules(spark, data_dir, folder)
    # A plain date lets the reports skip the files of later days.
    day = schedule.agg(F.max("due_date")).first()[0] if day is None else as_date(day)
    return nightly.line_report(ingest_products(spark, data_dir, folder), schedule, load_actuals(spark, data_dir, folder), day)


def master_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.master_duplicate_codes(read_table(spark, data_dir, "product_master"))


def actuals_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return actuals.actuals_key_conflicts(read_table(spark, data_dir, "actual_rows"))


def bad_schedule_files(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the list of workbooks that cannot be opened in ``folder``, beside the clean schedule, and returns it."""
    return write_table(files.bad_schedule_files(read_table(spark, data_dir, "schedule_files")), f"{folder or new_folder(spark, 'clean')}/quarantine")


def schedule_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.schedule_manifest(read_table(spark, data_dir, "schedule_files"))


def validate_inputs(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stores the table of input checks in ``folder``; fails when the product master is missing or empty."""
    checks = files.validate_inputs(read_table(spark, data_dir, "product_master"),
                                   read_table(spark, data_dir, "schedule_files"),
                                   read_table(spark, data_dir, "schedule_lines"))
    return files.require_master(write_table(checks, f"{folder or new_folder(spark, 'checks')}/input-checks"))


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schedule_coverage(_schedule(spark, data_dir))


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.available_dates(_schedule(spark, data_dir))


def available_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.available_lines(_master(spark, data_dir))


def line_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.line_name_variants(_master(spark, data_dir))


def unknown_schedule_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_schedule_codes(_schedule(spark, data_dir), _master(spark, data_dir))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_documents(_schedule(spark, data_dir))


def schedule_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schedule_date_conflicts(_schedule(spark, data_dir))


def unresolved_schedule_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unresolved_schedule_dates(read_table(spark, data_dir, "schedule_lines"))


def invalid_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_quantities(read_table(spark, data_dir, "schedule_lines"))


def orphan_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_actuals(actuals.load_actuals(read_table(spark, data_dir, "actual_rows")), _master(spark, data_dir))


def date_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_labels(_schedule(spark, data_dir))


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_labels(_master(spark, data_dir))


def approx_distinct_documents_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_documents_by_day(_schedule(spark, data_dir))


def export_board_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, day=None, line=None,
                     search=None, statuses=None) -> DataFrame:
    """Write the filtered board as ``produccion_<day>.csv`` and return its rows.

    ``out_dir`` defaults to a new folder under the session's shared folder.
    """
    master, schedule, totals = _clean(spark, data_dir, day)
    rows = daily.board_export_rows(master, schedule, totals, day, line, search, statuses)
    resolved = resolve_day(schedule, day)
    day_text = spark.range(1).select(F.date_format(resolved, "yyyy-MM-dd")).first()[0]
    folder = out_dir or new_folder(spark, "exports")
    sinks.export_board_csv(rows, folder, day_text or "sin-fecha")
    return rows


def refresh_changed_workbooks(spark: SparkSession, data_dir: str, folder: str, since=None) -> DataFrame:
    """Brings the clean schedule stored in ``folder`` up to date with workbooks changed since a time
    (default: the last refresh) and returns it."""
    return schedules.refresh_stored_schedule(folder, read_table(spark, data_dir, "schedule_files"),
                                             read_table(spark, data_dir, "schedule_lines"), since)


def missed_plan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missed_plan_revisions(read_table(spark, data_dir, "schedule_lines"))


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------

def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = 1) -> DataFrame:
    """One input table read as a stream (its files in arrival order)."""
    return (spark.readStream.schema(TABLES[name]).option("pathGlobFilter", f"{name}.parquet")
            .option("maxFilesPerTrigger", max_files).parquet(data_dir))


def stream_schedules(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Ingests workbook rows and the listing of the folders as they arrive; returns the clean schedule."""
    stream = ScheduleStream(spark, folder or new_folder(spark, "schedule-stream"))
    return stream.run(table_stream(spark, data_dir, "schedule_lines"), table_stream(spark, data_dir, "schedule_files")).clean_schedule()


def _apply_stream(spark: SparkSession, data_dir: str, folder: str | None, reports=None, day=None) -> DeclarationStream:
    master, schedule, totals = _clean(spark, data_dir)
    due = None if day is None else schedule.where(F.col("due_date") == F.lit(day))
    stream = DeclarationStream(spark, folder or new_folder(spark, "declaration-stream"), master, schedule, totals, reports, due)
    return stream.run(table_stream(spark, data_dir, "declarations"))


def _latest_day(spark: SparkSession, data_dir: str, day):
    """The given day, or the latest scheduled one, as a date that holds for the whole stream."""
    return as_date(day) if day is not None else _schedule(spark, data_dir).agg(F.max("due_date")).first()[0]


def stream_declarations(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Applies declarations as they arrive; returns the outcome of every one."""
    return _apply_stream(spark, data_dir, folder).outcomes()


def stream_declaration_outcomes(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keeps counts per product and outcome current; returns their sums per outcome."""
    def counts(t) -> DataFrame:
        return declarations.outcome_counts(t.log, "code")

    found = _apply_stream(spark, data_dir, folder, {"counts": counts}).read_report("counts")
    return found.groupBy("outcome").agg(*[F.sum(c).cast(t).alias(c) for c, t in (("declarations", "long"), ("batches", "long"), ("qty", "decimal(28,4)"))])


def stream_progress(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Keeps the progress of every product-date current."""
    def detail(t) -> DataFrame:
        return progress.progress_of_plan(t.plan, t.totals).select(*progress.DETAIL_COLUMNS)

    return _apply_stream(spark, data_dir, folder, {"progress": detail}).read_report("progress")


def stream_backlog(spark: SparkSession, data_dir: str, folder: str | None = None, as_of=None) -> DataFrame:
    """Keeps the queue of overdue work current."""
    as_of = _latest_day(spark, data_dir, as_of)

    def queue(t) -> DataFrame:
        return backlog.fifo_queue(backlog.pending_rows_of_plan(t.plan, t.totals).where(F.col("due_date") < F.lit(as_of)))

    return _apply_stream(spark, data_dir, folder, {"backlog": queue}).read_report("backlog")


def stream_daily_board(spark: SparkSession, data_dir: str, folder: str | None = None, day=None) -> DataFrame:
    """Keeps one day's status board current."""
    day = _latest_day(spark, data_dir, day)

    def board(t) -> DataFrame:
        return daily.daily_board(t.master, t.schedule, t.totals, day=day)

    return _apply_stream(spark, data_dir, folder, {"board": board}, day).read_report("board")


def backlog_age_buckets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Overdue work per line and age bucket (1-7, 8-30, 31+ days late)."""
    master, schedule, totals = _clean(spark, data_dir)
    resolved = backlog.resolve_as_of(schedule, as_of)
    return backlog.backlog_age_buckets(backlog.backlog_rows(master, schedule, totals, as_of), resolved)
