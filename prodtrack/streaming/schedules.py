"""Schedule workbooks ingested as their rows arrive.

Two streams feed the clean schedule: the rows of the workbooks and the listing of
the folders, which names workbooks that cannot be opened.  Rows are kept as they
came, in buckets of the workbook's path; a micro-batch resolves all workbooks of
the buckets it adds to again.  So a workbook may arrive in several parts, in any
order with its listing, and its dates are still decided on all of its rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodtrack.schemas import CLEAN_SCHEDULE, SCHEDULE_FILES, SCHEDULE_LINES
from prodtrack.sources.files import bad_schedule_files
from prodtrack.sources.schedules import ingest_schedules
from prodtrack.sources.stored import bucket_of, read_buckets, replace_buckets, touched_buckets


class ScheduleStream:
    """The clean schedule and the list of unreadable workbooks, kept current in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _keep(self, arrived: DataFrame, batch_id: int, name: str) -> None:
        # A repeated micro-batch replaces its own rows.
        (arrived.withColumns({"batch": F.lit(batch_id), "bucket": bucket_of("path")}).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket").parquet(f"{self.folder}/{name}"))

    def add_rows(self, arrived: DataFrame, batch_id: int) -> None:
        self._keep(arrived, batch_id, "rows")
        buckets = touched_buckets(arrived, "path")
        if buckets:
            schema = T.StructType([*SCHEDULE_LINES.fields, T.StructField("bucket", T.IntegerType())])
            rows = self.spark.read.schema(schema).parquet(f"{self.folder}/rows")
            clean = ingest_schedules(rows.where(F.col("bucket").isin(buckets)))
            replace_buckets(clean, f"{self.folder}/schedule", buckets, "path")

    def add_files(self, arrived: DataFrame, batch_id: int) -> None:
        self._keep(arrived, batch_id, "files")

    def run(self, rows: DataFrame, files: DataFrame, available_now: bool = True, interval: str = "60 seconds") -> "ScheduleStream":
        """Starts or resumes both streams; with ``available_now`` they end when what is there is ingested."""
        trigger = {"availableNow": True} if available_now else {"processingTime": interval}
        queries = [stream.writeStream.foreachBatch(add).option("checkpointLocation", f"{self.folder}/checkpoint-{name}").trigger(**trigger).start()
                   for name, stream, add in (("rows", rows, self.add_rows), ("files", files, self.add_files))]
        for query in queries if available_now else []:
            query.awaitTermination()
        return self

    def clean_schedule(self) -> DataFrame:
        return read_buckets(self.spark, f"{self.folder}/schedule", CLEAN_SCHEDULE)

    def quarantine(self) -> DataFrame:
        """Daily workbooks that cannot be opened, as last listed."""
        listed = self.spark.read.schema(SCHEDULE_FILES).parquet(f"{self.folder}/files")
        last = listed.groupBy("path").agg(F.max(F.struct("modified_at", "size_bytes", "head")).alias("last"))
        return bad_schedule_files(last.select("path", "last.*"))
