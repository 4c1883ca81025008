"""Reports over the listing of the schedule folders.

The listing (path, modification time, size, first bytes) is the manifest of
the ingest: it names workbooks that cannot be opened so they are reported
instead of silently skipped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prodtrack.functions.cells import folder_of, is_daily_workbook
from prodtrack.sources.schedules import schedule_files_matching

LATEST_STEMS = 8


def bad_schedule_files(schedule_files: DataFrame) -> DataFrame:
    """Daily-named workbooks that are not zip containers (corrupt, empty, other formats)."""
    return (schedule_files_matching(schedule_files).where(~F.col("readable"))
            .select("path", "folder", "stem", "size_bytes", "modified_at"))


def schedule_manifest(schedule_files: DataFrame, n: int = LATEST_STEMS) -> DataFrame:
    """Per folder: number of daily-named workbooks and the ``n`` latest stems, descending.

    ``row_number() <= n`` over a folder is planned as a window group limit, so
    each partition keeps only its n best stems per folder before the shuffle.
    """
    files = schedule_files_matching(schedule_files)
    counts = files.groupBy("folder").agg(F.count(F.lit(1)).alias("files"))
    w = Window.partitionBy("folder").orderBy(F.col("stem").desc())
    top = (files.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
           .groupBy("folder").agg(F.sort_array(F.collect_list("stem"), asc=False).alias("latest")))
    return counts.join(top, "folder").select("folder", "files", "latest")


def validate_inputs(product_master: DataFrame, schedule_files: DataFrame, schedule_lines: DataFrame) -> DataFrame:
    """A table of input checks: master rows; per folder, daily workbooks listed and
    schedule rows read from them.  ``ok`` is n > 0."""
    master = product_master.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("master_rows").alias("check"), F.lit(None).cast("string").alias("folder"), "n")
    listed = schedule_files.select(folder_of("path").alias("folder"), is_daily_workbook("path").alias("daily"))
    lines = schedule_lines.select(folder_of("path").alias("folder"), is_daily_workbook("path").alias("daily"))
    folders = listed.select("folder").union(lines.select("folder")).distinct()
    workbooks = listed.groupBy("folder").agg(F.count_if("daily").alias("n"))
    rows = lines.groupBy("folder").agg(F.count_if("daily").alias("n"))
    per_folder = (folders.join(workbooks, "folder", "left")
                  .select(F.lit("workbooks").alias("check"), "folder", F.coalesce("n", F.lit(0)).alias("n"))
                  .unionByName(folders.join(rows, "folder", "left")
                               .select(F.lit("schedule_rows").alias("check"), "folder",
                                       F.coalesce("n", F.lit(0)).alias("n"))))
    checks = master.unionByName(per_folder)
    return checks.select("check", "folder", F.col("n").cast("long").alias("n"), (F.col("n") > 0).alias("ok"))


def require_master(checks: DataFrame) -> DataFrame:
    """Fail the run when the master check is not ok; otherwise return the checks."""
    bad = checks.where((F.col("check") == "master_rows") & ~F.col("ok")).limit(1).collect()
    if bad:
        raise RuntimeError("the product master is missing or empty")
    return checks
