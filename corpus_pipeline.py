"""From raw documents to token ids: five stages, each on all that the one before kept.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again before the next one begins, so a failure costs
one stage at most.  All stages but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodtrack.llm import byte_bpe, contamination, line_spread, quality_rules, simhash
from prodtrack.llm.queries import rank_file, table
from prodtrack.llm.storage import stored

KEY = "id_and_text"


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops what the quality rules reject."""
    weights = quality_rules.fit_weights(docs, table(spark, data_dir, "labels"))
    return quality_rules.rate(docs, weights).where("kept").select("row.*")


def unique_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts lines that stand on many sites out of the texts."""
    clean = line_spread.remove_boilerplate(docs)
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one of the lowest id, or any if none has an id."""
    keyed = docs.withColumn(KEY, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed.select(F.col(KEY).alias("doc_id"), "text")).select(F.col("doc_id").alias(KEY), "component_id")
    rows = keyed.groupBy(KEY).agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    first = stored(rows.join(groups.distinct(), KEY).groupBy("component_id")
                   .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", KEY, "n")).alias("x")).select(f"x.{KEY}", "x.n"), "first-copies")
    # Spark takes this table, a row per group, for as small as its file and would broadcast it.
    first = first.hint("merge")
    # Only rows that are repeated as they stand need to be told apart.
    once = keyed.join(first.where("n = 1"), KEY, "left_semi")
    repeated = keyed.join(first.where("n > 1"), KEY, "left_semi").dropDuplicates([KEY])
    return once.union(repeated).drop(KEY)


def without_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark's test item."""
    found = stored(contamination.find_leaks(docs, table(spark, data_dir, "benchmark")), "leaks")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_bpe.encode_documents(docs, rank_file()).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unique_lines),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order on the table ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
