"""Quality rules for documents: fixed limits, then a log-likelihood ratio.

A document fails the fixed limits when it is short or mostly repeats itself.
The others are scored by how much likelier their words and word pairs are under
trusted documents than under the whole corpus.  The score is the mean log ratio
per word and pair, so it does not depend on length, and one threshold decides
every document.

Everything runs as DataFrame expressions.  Words and pairs are counted in a fixed
number of hashed buckets over all documents.  The buckets' weights are one string
that every task holds, a byte each, so each text is scored where it is read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.storage import stored
from prodtrack.llm.text import BLANKS, let, narrow, words_of

SYMBOLS = "#*$%&|<>"
THRESHOLD = -0.06
PRIOR = 1.0
# Occurrences at the corpus's own ratio that are added to those of each feature, so that rare ones weigh little.
SMOOTHING = 30
# Weights are whole numbers of steps, at most LIMIT either way; a byte holds one, and sums do not depend on their order.
STEP = 0.03
LIMIT = 63
BUCKETS = 1 << 20
# So many neighbouring buckets are counted in one row.
NEIGHBOURS = 8
# Trusted documents that are used at most, chosen by the hash of their id.
MAX_TRUSTED = 1 << 16
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    hashes: one per word, in order.  Most texts repeat no window, which a set of
    hashes tells.  For the others, windows are sorted by hash, so equal ones are
    neighbours; the cost stays n log n for texts of any length.
    """
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def starts(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: same(x, F.get(s, i - 1)) | same(x, F.get(s, i + 1))), lambda x: x["i"])))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
                          lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
               .otherwise(let(starts(w), covered)))


def figures(text: Column, words: Column, hashes: Column) -> dict[str, Column]:
    """The numbers behind the fixed limits, and some more that describe a text."""
    text = F.coalesce(text, F.lit(""))
    with_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": (F.size(F.split(text, f"[{SYMBOLS}]")) - 1).cast("long"),
        "n_dup_lines": let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(hashes),
    }


def bucket(*parts: Column) -> Column:
    """The bucket of a word's hash, or of the hashes of a word and its successor (null for the last word)."""
    # The number of parts keeps a last word apart from the word itself.
    return F.pmod(F.xxhash64(F.lit(len(parts)), *parts), F.lit(BUCKETS)).cast("int")


def count_buckets(found: DataFrame) -> DataFrame:
    """How often each bucket occurs, as ``n``, and how often in trusted documents, as ``good``.

    found: bucket, and trusted, which is null outside trusted documents.  A task
    that reads much text finds nearly all buckets and sends counts for each.
    Neighbours share a row and its key, which takes about half the space.
    """
    place = F.col("bucket") % NEIGHBOURS
    # Keys without gaps, which Spark's hash tables find faster than multiples.
    together = found.withColumn("part", F.expr(f"int(bucket div {NEIGHBOURS})")).groupBy("part").agg(
        *[F.count(F.when(place == i, 1)).alias(f"n{i}") for i in range(NEIGHBOURS)],
        *[F.count(F.when(place == i, F.col("trusted"))).alias(f"good{i}") for i in range(NEIGHBOURS)])
    return together.select(F.inline(F.array(*[
        F.struct((F.col("part") * NEIGHBOURS + i).alias("bucket"), F.col(f"n{i}").alias("n"), F.col(f"good{i}").alias("good"))
        for i in range(NEIGHBOURS)]))).where("n > 0")


def fit_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row with ``weights``, a character per bucket: the log ratio of the trusted to the corpus probability.

    docs: doc_id, text; all of them make up the corpus.  labels: doc_id,
    quality; documents of quality 1 are trusted.  A bucket that occurs once says
    nothing about other documents and weighs 0, as all do without any trusted document.
    """
    trusted = (narrow(labels, "doc_id", "quality").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED).withColumn("trusted", F.lit(1)))
    words = (narrow(docs, "doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
             .select("trusted", hashes_of(words_of(F.col("text"))).alias("words")))
    # Each word in a row with its successor, so that counting runs as compiled code.
    pairs = words.select("trusted", F.inline(F.arrays_zip(
        F.col("words").alias("word"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))))
    found = pairs.select("trusted", F.explode(F.array(bucket(F.col("word")), bucket(F.col("word"), F.col("next")))).alias("bucket"))
    counted = stored(count_buckets(found), "bucket-counts")
    total, good = counted.agg(F.sum("n"), F.sum("good")).first()
    share = (good or 0) / (total or 1)
    ratio = (F.col("good") + SMOOTHING * share) / ((F.col("n") + SMOOTHING) * F.lit(share))
    # The trusted side is mixed with the corpus, so a word that trusted documents
    # happen to lack counts against a text only a little.
    steps = F.greatest(F.least(F.round(F.log((ratio + PRIOR) / (1 + PRIOR)) / STEP), F.lit(LIMIT)), F.lit(-LIMIT))
    weighed = counted.where((F.col("n") > 1) & F.lit(share > 0)).select("bucket", steps.cast("int").alias("steps"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"), F.lit(0).alias("steps"))
    whole = weighed.union(every).groupBy("bucket").agg(F.char(F.sum("steps") + LIMIT + 1).alias("steps"))
    placed = F.sort_array(F.collect_list(F.struct("bucket", "steps")))
    return stored(whole.agg(F.array_join(F.transform(placed, lambda x: x["steps"]), "").alias("weights")), "bucket-weights")


def score(hashes: Column, weights: Column) -> Column:
    """The mean weight of a text's words and pairs; 0 without words."""
    def weight(at: Column) -> Column:
        return F.ascii(F.substring(weights, at + 1, F.lit(1)).cast("string")) - (LIMIT + 1)

    both = F.transform(hashes, lambda h, i: weight(bucket(h)) + weight(bucket(h, F.get(hashes, i + 1))))
    total = F.aggregate(both, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.round(F.coalesce(F.try_divide(total * STEP, 2 * F.size(hashes)), F.lit(0.0)), 6)


def rate(docs: DataFrame, weights: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS,
         max_repeated_percent: int = MAX_REPEATED_PERCENT) -> DataFrame:
    """One row per document: its ``row``, the figures of its text, ``score``, ``base_failed`` and ``kept``.

    docs: doc_id, text and any others, which ``row`` keeps.
    """
    # As a constant of the plan: lambda functions cannot hold a subquery.
    found = F.lit(weights.first()["weights"]).cast("binary")

    def measured(words: Column) -> Column:
        return let(hashes_of(words), lambda hashes: F.struct(
            *[c.alias(name) for name, c in figures(F.col("row.text"), words, hashes).items()], score(hashes, found).alias("score")))

    rated = docs.select(F.struct("*").alias("row"))
    rated = rated.select("row", F.inline(F.array(let(words_of(F.col("row.text")), measured))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def judge(docs: DataFrame, weights: DataFrame, **limits: float) -> DataFrame:
    """One row per document: doc_id and the fields of its rating.

    docs: doc_id, text.  A null text counts as empty and fails; repeated rows
    are judged alike, each on its own; an empty table gives an empty result.
    """
    return rate(narrow(docs, "doc_id", "text"), weights, **limits).select("row.doc_id", "*").drop("row")
