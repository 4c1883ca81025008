"""Daily schedule workbooks: from decoded workbook rows to the clean schedule.

One clean row is one planned batch.  The due date comes from the row's own
date cell; only a workbook in which no row has a valid date falls back to the
date in its file name.  That decision is made per workbook path with a
partial aggregate (one flag per path) joined back to the rows, instead of a
window over the path, so a huge workbook is never sorted inside one task.
"""

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodtrack.functions.cells import (
    blank_to_null,
    folder_of,
    is_daily_workbook,
    parse_due_raw,
    parse_qty_raw,
    stem_date,
    workbook_stem,
)
from prodtrack.schemas import CLEAN_SCHEDULE
from prodtrack.sources.stored import bucket_of, new_folder, read_buckets, replace_buckets, touched_buckets, write_table

CLEAN_COLUMNS = ["path", "folder", "stem", "code", "doc_no", "qty", "due_date", "remarks"]

ZIP_MAGIC = bytes([0x50, 0x4B, 0x03, 0x04])


def daily_rows(schedule_lines: DataFrame) -> DataFrame:
    """Rows of daily workbooks only, with cells cleaned and the own date parsed."""
    return (schedule_lines
            .where(is_daily_workbook("path"))
            .select(
                "path",
                folder_of("path").alias("folder"),
                workbook_stem("path").alias("stem"),
                blank_to_null("code").alias("code"),
                blank_to_null("doc_no").alias("doc_no"),
                parse_qty_raw("qty_raw").alias("qty"),
                parse_due_raw("due_raw").alias("own_date"),
                "remarks",
            ))


def path_fallback_flags(rows: DataFrame) -> DataFrame:
    """One row per workbook path: whether any of its rows has a valid own date."""
    return rows.groupBy("path").agg(F.max(F.col("own_date").isNotNull()).alias("has_own_date"))


def resolve_due_dates(rows: DataFrame) -> DataFrame:
    """Attach the resolved due date: the own date, or the file-name date for
    workbooks in which no row has one.  A path never mixes the two."""
    flags = path_fallback_flags(rows)
    return (rows.join(flags, "path")
            .select(*[c for c in CLEAN_COLUMNS if c != "due_date"],
                    F.when(F.col("has_own_date"), F.col("own_date"))
                    .otherwise(stem_date("stem")).alias("due_date"),
                    F.col("has_own_date")))


def ingest_schedules(schedule_lines: DataFrame) -> DataFrame:
    """The clean schedule: one row per planned batch of every daily workbook.

    Columns: path, folder, stem, code, doc_no, qty decimal(18,4), due_date, remarks.
    Repeated rows stay; workbooks whose names do not match the daily pattern
    are skipped.
    """
    return resolve_due_dates(daily_rows(schedule_lines)).select(*CLEAN_COLUMNS)


def schedule_files_matching(schedule_files: DataFrame) -> DataFrame:
    """Listed files whose name is a daily workbook name, with folder, stem and readability."""
    return (schedule_files
            .where(is_daily_workbook("path"))
            .select("path", folder_of("path").alias("folder"), workbook_stem("path").alias("stem"),
                    "size_bytes", "modified_at",
                    (F.substring("head", 1, 4) == F.lit(ZIP_MAGIC)).alias("readable")))


def refresh_changed_workbooks(stored: DataFrame, schedule_files: DataFrame, schedule_lines: DataFrame,
                              since) -> DataFrame:
    """The clean schedule with the rows of workbooks modified after ``since`` replaced.

    Each refreshed path's rows are re-resolved from its current rows as a
    whole (the date fallback is decided on the complete workbook); a refreshed
    workbook that can no longer be opened loses its rows.  Rows of other paths
    stay as stored.
    """
    changed = schedule_files_matching(schedule_files).where(F.col("modified_at") > F.lit(since).cast("timestamp_ntz"))
    readable = changed.where(F.col("readable")).select("path")
    fresh = ingest_schedules(schedule_lines.join(readable, "path", "left_semi"))
    kept = stored.join(changed.select("path"), "path", "left_anti")
    return kept.select(*CLEAN_COLUMNS).unionByName(fresh.select(*CLEAN_COLUMNS))


def last_refresh(spark: SparkSession, folder: str) -> datetime | None:
    """Until when the stored schedule in ``folder`` holds all changes; null if it was never refreshed."""
    try:
        return spark.read.schema("until timestamp_ntz").parquet(f"{folder}/refreshed").agg(F.max("until")).first()[0]
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def refresh_stored_schedule(folder: str, schedule_files: DataFrame, schedule_lines: DataFrame, since=None) -> DataFrame:
    """Brings the clean schedule stored in ``folder`` up to date with changed workbooks and returns it.

    ``since`` defaults to the time recorded by the last refresh; without one, all
    workbooks count as changed.  Only buckets of changed workbooks are rewritten,
    each in one step, so no workbook shows old and new rows together.  Changed
    workbooks that can no longer be opened are listed in ``quarantine``.
    """
    spark = schedule_files.sparkSession
    if since is None:
        since = last_refresh(spark, folder) or datetime(1, 1, 1)
    files = write_table(schedule_files_matching(schedule_files), new_folder(spark, "listing"))
    changed = files.where(F.col("modified_at") > F.lit(since).cast("timestamp_ntz"))
    buckets = touched_buckets(changed, "path")
    if buckets:
        stored = read_buckets(spark, f"{folder}/schedule", CLEAN_SCHEDULE, buckets)
        replace_buckets(refresh_changed_workbooks(stored, schedule_files, schedule_lines, since), f"{folder}/schedule", buckets, "path")
        unreadable = files.where(~F.col("readable") & bucket_of("path").isin(buckets))
        replace_buckets(unreadable.drop("readable"), f"{folder}/quarantine", buckets, "path")
        write_table(files.agg(F.max("modified_at").alias("until")), f"{folder}/refreshed")
    return read_buckets(spark, f"{folder}/schedule", CLEAN_SCHEDULE)


def rows_for_day(schedule_lines: DataFrame, day: str) -> DataFrame:
    """The raw rows that can resolve to ``day``, selected before any parsing.

    A row resolves to the day either through its own date text, which then
    starts with 'YYYY-MM-DD', or through the name fallback of a workbook named
    for that day; and a workbook that falls back keeps all its rows.  Keeping
    exactly those rows leaves the ingest of that day unchanged (a workbook's
    fallback flag only looks at its own rows), while both predicates reach the
    Parquet scan, so a one-day report does not read the whole schedule history.
    """
    stem = day.replace("-", "")
    return schedule_lines.where(F.col("due_raw").startswith(day)
                                | F.col("path").endswith(f"/{stem}.xlsx")
                                | (F.col("path") == f"{stem}.xlsx"))


def union_schedules(*frames: DataFrame) -> DataFrame:
    """Rows of several schedule sources (folders, plants) as one frame.

    Columns are matched by name; a column missing from a source is null there,
    and repeated rows are kept, since each row is a planned batch.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
