"""Stored tables: Parquet folders that a rerun replaces.

A table that is updated in parts is partitioned into a fixed number of hash
buckets of its key.  An update rewrites the buckets it touches and leaves the
others as they are; repeating it gives the same table.
"""

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodtrack.session import shared_dir

BUCKETS = 16


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Replaces the table at ``path`` and returns it as stored, partitioned ``by`` a column if given."""
    writer = (df.hint("rebalance", by) if by else df).write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def bucket_of(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")


def touched_buckets(df: DataFrame, *key: str) -> list[int]:
    """The buckets of the rows' keys; at most ``BUCKETS`` numbers."""
    return [r[0] for r in df.select(bucket_of(*key)).distinct().collect()]


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """The table at ``path``, or only the given buckets; without a table, no rows."""
    stored = T.StructType([*schema.fields, T.StructField("filled", T.BooleanType()), T.StructField("bucket", T.IntegerType())])
    try:
        table = spark.read.schema(stored).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    chosen = table if buckets is None else table.where(F.col("bucket").isin(list(buckets)))
    return chosen.where("filled").select(*schema.fieldNames())


def replace_buckets(df: DataFrame, path: str, buckets: list[int], *key: str) -> None:
    """Replaces the given buckets by ``df``, whose keys all lie in them."""
    # A row that holds nothing stands in each bucket, so that one left empty is replaced too.
    ids = df.sparkSession.range(BUCKETS).select(F.lit(False).alias("filled"), F.col("id").cast("int").alias("bucket")).where(F.col("bucket").isin(buckets))
    rows = df.withColumns({"filled": F.lit(True), "bucket": bucket_of(*key)}).unionByName(ids, allowMissingColumns=True)
    (rows.hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
