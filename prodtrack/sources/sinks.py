"""Writing report files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Headers of the exported board, in file order; the first carries the UTF-8
# byte-order mark so spreadsheet programs detect the encoding.
BOARD_CSV_HEADERS = ["CÓDIGO", "PRODUCTO", "LÍNEA", "BATCH Plan", "Cant. Plan", "BATCH Real", "Cant. Real",
                     "BATCH Pend.", "Cant. Pend.", "Avance %", "Estado"]
# Spaces at the ends of a value are part of it, and quotes are doubled, as
# ordinary CSV readers expect.
EXACT_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
BOM = "﻿"


def _plain(c: str, scale: int):
    return F.col(c).cast(f"decimal(38,{scale})").cast("string")


def board_csv_frame(rows: DataFrame) -> DataFrame:
    """Board rows in file order with the report headers and plain numbers."""
    ordered = rows.repartition(1).sortWithinPartitions("row_no")
    cols = [
        F.col("code"), F.col("product"), F.col("line"), F.col("plan_batches").cast("string"),
        _plain("plan_qty", 4), F.col("actual_batches").cast("string"), _plain("actual_qty", 4),
        F.col("pending_batches").cast("string"), _plain("pending_qty", 4), _plain("pct", 1), F.col("status"),
    ]
    names = [BOM + BOARD_CSV_HEADERS[0]] + BOARD_CSV_HEADERS[1:]
    return ordered.select(*[c.alias(n) for c, n in zip(cols, names)])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def export_board_csv(rows: DataFrame, folder: str, day_text: str) -> str:
    """Write the board as one file ``produccion_<day>.csv`` in ``folder``; returns its path.

    The board has one row per master product, so a single writer task is
    bounded by the master size.  Spark writes a part file into a work folder
    made by this call; the part is then renamed to the final name and the
    work folder removed.
    """
    spark = rows.sparkSession
    work = f"{folder.rstrip('/')}/_export-{uuid.uuid4().hex[:12]}"
    (board_csv_frame(rows).write.option("header", True).option("encoding", "UTF-8")
     .option("emptyValue", "").options(**EXACT_CSV).mode("errorifexists").csv(work))
    fs, work_path = _hadoop_fs(spark, work)
    parts = [s.getPath() for s in fs.listStatus(work_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {work}, found {len(parts)}")
    target = f"{folder.rstrip('/')}/produccion_{day_text}.csv"
    _, target_path = _hadoop_fs(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the export to {target}")
    fs.delete(work_path, True)
    return target
