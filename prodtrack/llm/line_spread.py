"""Removes boilerplate: lines that stand on many sites.

The sites of a line are counted with one HyperLogLog sketch per line hash, merged
by aggregation, so a line on a third of all pages costs no more than any other.
Only lines whose estimate lies near the threshold get an exact distinct count.

A widespread line stays in one document, that of the lowest id, and goes from all
others.  So a page that was copied to many sites survives once, and no text is
lost everywhere.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.storage import stored
from prodtrack.llm.text import BLANKS

MIN_SITES = 10
SKETCH_BITS = 10
# Four standard errors of a sketch with 2^10 registers.
NEAR = 0.13


def line_hashes(text: Column) -> Column:
    """Place and hash of every line that is not blank."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    placed = F.transform(lines, lambda line, i: F.struct(
        i.alias("at"), F.when(F.btrim(line, F.lit(BLANKS)) != "", F.xxhash64(line)).alias("line")))
    return F.filter(placed, lambda x: x["line"].isNotNull())


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``line``, the hash of each line on at least ``min_sites`` distinct sites, and ``keeper``, the document it stays in.

    lines: line, site, doc (comparable); null sites are not counted.
    """
    # A line on n sites occurs n times at least, which most lines do not.
    spread = (lines.groupBy("line").agg(F.count("site").alias("n"), F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.min("doc").alias("keeper"))
              .where(F.col("n") >= min_sites)
              .select("line", "keeper", F.hll_sketch_estimate("sites").alias("sites")))
    spread = stored(spread.where(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = (lines.join(near, "line").groupBy("line", "site").count()
             .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= min_sites).select("line"))
    return (spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line", "keeper")
            .union(spread.join(exact, "line", "left_semi").select("line", "keeper")))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """One row per document: doc_id, ``text`` without boilerplate lines, ``n_lines``, ``n_removed``, and its ``row``.

    docs: doc_id, text, source (the site) and any others, which ``row`` keeps.  A null text stays null.  Rows
    that share an id and a text get the same result.  Documents without an id keep a line only if no other has it.
    """
    docs = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row.doc_id", "row.text"))
    doc = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "key")
    lines = (docs.select(doc.alias("doc"), F.col("row.source").cast("string").alias("site"), F.explode(line_hashes(F.col("row.text"))).alias("x"))
             .select("doc", "site", "x.*"))
    common = stored(boilerplate(lines.select("line", "site", "doc"), min_sites), "boilerplate")
    # One way to join at every size: what is sent to all tasks would grow with the documents.
    places = (lines.select("line", "at", "doc").join(common.hint("merge"), "line").where(F.col("doc") != F.col("keeper"))
              .groupBy(F.col("doc.key").alias("key")).agg(F.collect_set("at").alias("places")))
    text = F.col("row.text")
    marked = docs.join(places.hint("merge"), "key", "left").select("row", "places", F.size(line_hashes(text)).cast("long").alias("n_lines"))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("places", i)), "\n")
    return marked.select("row.doc_id", F.when(F.col("places").isNull(), text).otherwise(kept).alias("text"), "n_lines",
                         F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_removed"), "row")
