"""The cumulative production sheet: current totals per record key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodtrack.functions.cells import key_code, key_date, record_key
from prodtrack.schemas import QTY
from prodtrack.sources.sinks import EXACT_CSV


def _keyed(actual_rows: DataFrame) -> DataFrame:
    k = F.col("record_key")
    return actual_rows.where(k.isNotNull() & (k != ""))


def load_actuals(actual_rows: DataFrame) -> DataFrame:
    """Current totals: one row per record key, the highest sheet row winning.

    Later rows supersede earlier ones even with smaller values.  Due date and
    code are derived from the key; a malformed key keeps its row but with null
    date and code, so it matches no plan.  The written code, product and date
    columns of the sheet are ignored.  Null batches or quantity read as 0.
    Columns: record_key, due_date, code, actual_batches, actual_qty, updated_at.
    """
    # max_by on fixed-width values keeps this a hash aggregate with map-side
    # combining, so a key written many times is reduced before the shuffle.
    last = (_keyed(actual_rows)
            .groupBy("record_key")
            .agg(F.max_by("actual_batches", "row_no").alias("actual_batches"),
                 F.max_by("actual_qty", "row_no").alias("actual_qty"),
                 F.max_by("updated_at", "row_no").alias("updated_at")))
    return last.select(
        "record_key",
        key_date("record_key").alias("due_date"),
        key_code("record_key").alias("code"),
        F.coalesce(F.col("actual_batches"), F.lit(0).cast("long")).alias("actual_batches"),
        F.coalesce(F.col("actual_qty"), F.lit(0).cast(QTY)).alias("actual_qty"),
        F.col("updated_at").alias("updated_at"),
    )


def actuals_key_conflicts(actual_rows: DataFrame) -> DataFrame:
    """Sheet rows that lose to a later row of the same key, beside the row that wins.

    Columns: row_no, record_key, actual_batches, actual_qty (as stored),
    kept_row_no, kept_batches, kept_qty.
    """
    rows = _keyed(actual_rows).select("row_no", "record_key", "actual_batches", "actual_qty")
    kept = (rows.groupBy("record_key")
            .agg(F.max("row_no").alias("kept_row_no"),
                 F.max_by("actual_batches", "row_no").alias("kept_batches"),
                 F.max_by("actual_qty", "row_no").alias("kept_qty")))
    return (rows.join(kept, "record_key")
            .where(F.col("row_no") != F.col("kept_row_no"))
            .select("row_no", "record_key", "actual_batches", "actual_qty", "kept_row_no", "kept_batches",
                    "kept_qty"))


# A date with dashes or slashes, one or two bars, then the code.
DAMAGED_KEY = r"(?s)^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})[|]{1,2}([^|].*)"


def repair_actuals(actual_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Totals per product-date with damaged or missing record keys repaired, and the sheet rows beyond repair.

    Date and code come from the key if it can still be read, otherwise from the
    row's own columns.  Codes that lost leading zeros get them back.  The highest
    sheet row of a product-date wins; ``repaired`` says that its key was not in order.
    """
    def part(n: int):
        return F.regexp_extract("record_key", DAMAGED_KEY, n)

    key_day = F.concat_ws("-", part(1), part(3), part(4)).try_cast("date")
    rows = actual_rows.withColumns({"day": F.coalesce(key_day, "due_date"), "item": F.when(key_day.isNotNull(), part(5)).otherwise(F.col("code"))})
    known = F.col("day").isNotNull() & F.coalesce(F.col("item") != "", F.lit(False))
    code = F.when(F.col("item").rlike(r"^[0-9]{1,7}\z"), F.lpad("item", 8, "0")).otherwise(F.col("item"))
    found = rows.where(known).select(
        "row_no", F.col("day").alias("due_date"), code.alias("code"), F.col("record_key").alias("written"),
        F.coalesce("actual_batches", F.lit(0).cast("long")).alias("actual_batches"),
        F.coalesce("actual_qty", F.lit(0).cast(QTY)).alias("actual_qty"), "updated_at")
    found = found.withColumn("repaired", ~F.col("written").eqNullSafe(record_key("due_date", "code")))
    values = ["actual_batches", "actual_qty", "updated_at", "repaired"]
    totals = found.groupBy("due_date", "code").agg(*[F.max_by(c, "row_no").alias(c) for c in values])
    return totals.select(record_key("due_date", "code").alias("record_key"), "due_date", "code", *values), rows.where(~known).select(*actual_rows.columns)


def rows_for_day(actual_rows: DataFrame, day: str) -> DataFrame:
    """Sheet rows whose key can name ``day`` ('YYYY-MM-DD||...'), pushed to the scan."""
    return actual_rows.where(F.col("record_key").startswith(f"{day}||"))


# Columns of the actuals sheet, in sheet order (A to G).
SHEET_COLUMNS = ["key", "batch_real", "cant_real", "timestamp", "codigo", "producto", "fecha"]

SHEET_CSV = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("batch_real", T.LongType()),
    T.StructField("cant_real", QTY),
    T.StructField("timestamp", T.StringType()),
    T.StructField("codigo", T.StringType()),
    T.StructField("producto", T.StringType()),
    T.StructField("fecha", T.StringType()),
])


def read_actuals_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """The actuals sheet exported as CSV (header row, columns A to G) as actual_rows.

    The sheet position becomes ``row_no``: ids that grow with the position in
    the file (``monotonically_increasing_id`` follows partition and row
    order), which is all that "the highest row of a key wins" needs.
    """
    sheet = spark.read.schema(SHEET_CSV).option("header", True).option("mode", "FAILFAST").options(**EXACT_CSV).csv(path)
    return sheet.select(
        (F.monotonically_increasing_id() + 1).alias("row_no"),
        F.col("key").alias("record_key"),
        F.col("batch_real").alias("actual_batches"),
        F.col("cant_real").alias("actual_qty"),
        F.to_timestamp_ntz(F.col("timestamp")).alias("updated_at"),
        F.col("codigo").alias("code"),
        F.col("producto").alias("product"),
        F.col("fecha").try_cast("date").alias("due_date"),
    )


def write_actuals_sheet_csv(sheet: DataFrame, path: str) -> None:
    """Write rows in the sheet layout as one CSV file set with a header row."""
    sheet.select(*SHEET_COLUMNS).write.option("header", True).options(**EXACT_CSV).mode("errorifexists").csv(path)
