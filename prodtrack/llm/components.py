"""Connected components of a link table, without gathering it anywhere."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node reachable, for every linked node.

    links: a, b (long).  Each round hangs every larger neighbour of a node, and
    then every smaller one, on the node's smallest neighbour, until the links
    form stars.  A round's links are checkpointed, so that a lost executor costs
    no earlier round.  Null ends and loops are ignored.
    """
    shared_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())

    def mark(e: DataFrame) -> tuple:
        return e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()

    before = mark(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a"), F.col("low").alias("b")))).alias("link")).select("link.*")
            .where("a <> b").distinct().checkpoint())
        now = mark(links)
        if now == before:
            break
        before = now
    return links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(
        links.select("b", "b").distinct())
