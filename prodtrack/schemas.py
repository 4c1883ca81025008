"""Explicit schemas for every table the package reads.

Inputs are never schema-inferred: a workbook column that happens to look
numeric in one file must not change the type of the whole table.
"""

from pyspark.sql import types as T

PRODUCT_MASTER = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("code", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCHEDULE_LINES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("code", T.StringType()),
    T.StructField("doc_no", T.StringType()),
    T.StructField("qty_raw", T.StringType()),
    T.StructField("due_raw", T.StringType()),
    T.StructField("remarks", T.StringType()),
])

SCHEDULE_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modified_at", T.TimestampNTZType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("head", T.BinaryType(), False),
])

QTY = T.DecimalType(18, 4)

ACTUAL_ROWS = T.StructType([
    T.StructField("row_no", T.LongType(), False),
    T.StructField("record_key", T.StringType()),
    T.StructField("actual_batches", T.LongType()),
    T.StructField("actual_qty", QTY),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("code", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("due_date", T.DateType()),
])

DECLARATIONS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("declared_at", T.TimestampNTZType(), False),
    T.StructField("due_date", T.DateType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("batches", T.LongType()),
    T.StructField("qty", QTY),
])

WORKBOOK_FILES = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("content", T.BinaryType(), False),
])

CLEAN_SCHEDULE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("folder", T.StringType()),
    T.StructField("stem", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("doc_no", T.StringType()),
    T.StructField("qty", QTY),
    T.StructField("due_date", T.DateType()),
    T.StructField("remarks", T.StringType()),
])

TOTALS = T.StructType([
    T.StructField("record_key", T.StringType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("code", T.StringType()),
    T.StructField("actual_batches", T.LongType()),
    T.StructField("actual_qty", QTY),
    T.StructField("updated_at", T.TimestampNTZType()),
])

OUTCOMES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("code", T.StringType()),
    T.StructField("batches", T.LongType()),
    T.StructField("qty", QTY),
    T.StructField("outcome", T.StringType()),
    T.StructField("batches_after", T.LongType()),
    T.StructField("qty_after", QTY),
])

TABLES = {
    "product_master": PRODUCT_MASTER,
    "schedule_lines": SCHEDULE_LINES,
    "schedule_files": SCHEDULE_FILES,
    "actual_rows": ACTUAL_ROWS,
    "declarations": DECLARATIONS,
    "workbook_files": WORKBOOK_FILES,
}
