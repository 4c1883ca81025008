"""The product master: one row per product code, the first listed row winning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.functions.cells import blank_to_null


def _cells(product_master: DataFrame) -> DataFrame:
    return product_master.select(
        "row_no",
        blank_to_null("code").alias("code"),
        blank_to_null("product").alias("product"),
        blank_to_null("line").alias("line"),
    )


def ingest_products(product_master: DataFrame) -> DataFrame:
    """Clean master: blank tokens become null, the lowest ``row_no`` per code wins.

    Null codes form one group.  The minimum of a struct led by ``row_no`` picks
    the first row with a partial (map-side) aggregate, so repeated codes never
    gather in one task.  Columns: row_no, code, product, line.
    """
    first = (_cells(product_master)
             .groupBy("code")
             .agg(F.min(F.struct("row_no", "product", "line")).alias("r")))
    return first.select(F.col("r.row_no").alias("row_no"), "code",
                        F.col("r.product").alias("product"), F.col("r.line").alias("line"))


def master_duplicate_codes(product_master: DataFrame) -> DataFrame:
    """Master rows discarded because an earlier row has the same code.

    Columns: row_no, code, product, line, kept_row_no (the group's lowest row_no).
    """
    cells = _cells(product_master).alias("c")
    kept = cells.groupBy("code").agg(F.min("row_no").alias("kept_row_no")).alias("k")
    return (cells.join(kept, F.col("c.code").eqNullSafe(F.col("k.code")))
            .where(F.col("c.row_no") != F.col("k.kept_row_no"))
            .select("c.row_no", "c.code", "c.product", "c.line", "k.kept_row_no"))
