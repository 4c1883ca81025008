"""Recorded declarations: the log of their outcomes and the production totals that follow.

Both tables lie in buckets of the product code.  Declarations of one product-date
are always judged together, from the totals before any of them, so a late one
changes the outcomes behind it and a repeated one changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodtrack.functions.labels import sheet_timestamp
from prodtrack.plans import declarations as dec
from prodtrack.schemas import DECLARATIONS, OUTCOMES, TOTALS
from prodtrack.sources.stored import BUCKETS, new_folder, read_buckets, replace_buckets, touched_buckets, write_table

LOG = T.StructType([*OUTCOMES.fields, T.StructField("declared_at", T.TimestampNTZType())])
KEYS = ["due_date", "code"]


class Ledger:
    """The outcome log, the totals, and the totals before the first declaration, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def log(self, buckets: list[int] | None = None) -> DataFrame:
        return read_buckets(self.spark, f"{self.folder}/log", LOG, buckets)

    def totals(self, buckets: list[int] | None = None) -> DataFrame:
        return read_buckets(self.spark, f"{self.folder}/totals", TOTALS, buckets)

    def first_totals(self, buckets: list[int] | None = None) -> DataFrame:
        return read_buckets(self.spark, f"{self.folder}/first-totals", TOTALS, buckets)

    def open(self, sheet_totals: DataFrame) -> None:
        """Takes the totals to start from, unless declarations have been recorded already."""
        if self.log().isEmpty():
            everything = list(range(BUCKETS))
            replace_buckets(sheet_totals.select(*TOTALS.fieldNames()), f"{self.folder}/first-totals", everything, "code")
            replace_buckets(self.first_totals(), f"{self.folder}/totals", everything, "code")

    def record(self, outcomes: DataFrame) -> list[int]:
        """Replaces what is known of the outcomes' product-dates; returns the buckets it rewrote.

        ``outcomes`` holds every declaration of each product-date that it names.
        The log comes last: after a stop in between, a rerun judges and writes
        the same declarations again.
        """
        outcomes = write_table(outcomes.select(*LOG.fieldNames()), new_folder(self.spark, "outcomes"))
        buckets = touched_buckets(outcomes, "code")
        if buckets:
            merged = dec.upsert_actuals(self.totals(buckets), dec.totals_updates(outcomes))
            replace_buckets(merged, f"{self.folder}/totals", buckets, "code")
            others = self.log(buckets).join(outcomes.select(*KEYS).distinct(), KEYS, "left_anti").select(*LOG.fieldNames())
            replace_buckets(others.unionByName(outcomes), f"{self.folder}/log", buckets, "code")
        return buckets


def record_declarations(declarations: DataFrame, plan: DataFrame, sheet_totals: DataFrame, folder: str) -> DataFrame:
    """Applies declarations that the log in ``folder`` lacks and returns the published totals.

    A rerun on the same input, or after a stop at any point, gives the same log and totals.
    """
    ledger = Ledger(declarations.sparkSession, folder)
    ledger.open(sheet_totals)
    columns = DECLARATIONS.fieldNames()
    new = write_table(dec.dedupe_declarations(declarations.join(ledger.log().select("seq"), "seq", "left_anti")).select(*columns),
                      new_folder(ledger.spark, "new-declarations"))
    buckets = touched_buckets(new, "code")
    known = ledger.log(buckets).select(*columns).join(new.select(*KEYS).distinct(), KEYS, "left_semi").select(*columns)
    ledger.record(dec.apply_declarations(known.unionByName(new), plan, ledger.first_totals(buckets)))
    return ledger.totals()


def export_actuals_sheet(totals: DataFrame, clean_master: DataFrame) -> DataFrame:
    """Published totals in the sheet layout: key, batch_real, cant_real, timestamp,
    codigo, producto, fecha."""
    names = clean_master.where(F.col("code").isNotNull()).select("code", F.col("product").alias("producto"))
    return (totals.join(names, "code", "left")
            .select(F.col("record_key").alias("key"),
                    F.col("actual_batches").alias("batch_real"),
                    F.col("actual_qty").alias("cant_real"),
                    sheet_timestamp("updated_at").alias("timestamp"),
                    F.col("code").alias("codigo"),
                    "producto",
                    F.date_format("due_date", "yyyy-MM-dd").alias("fecha")))
