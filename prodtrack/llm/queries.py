"""The text operators applied to the tables of a data folder.

Each function takes the session and the folder and returns its full result for
every row; digests stand for long outputs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prodtrack.llm import (byte_bpe, contamination, filter_audit, line_spread, minhash, quality_rules, repeated_windows,
                           secret_scan, simhash, surrogates, token_counts, warc_zip)
from prodtrack.llm.storage import new_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: how many of each fixed kind, and where all of them are."""
    found = secret_scan.scan(table(spark, data_dir, "documents"), secret_scan.common_words(rank_file()))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    fixed = F.filter("secrets", lambda x: x["kind"] != "guess")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), number("guess"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a test item, with the item."""
    return contamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that stand on many sites."""
    return line_spread.remove_boilerplate(table(spark, data_dir, "documents")).drop("row")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur twice in the corpus."""
    left = repeated_windows.remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the quality rules on each document, with its figures."""
    docs = table(spark, data_dir, "documents")
    weights = quality_rules.fit_weights(docs, table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, weights).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    coded = byte_bpe.encode_documents(table(spark, data_dir, "documents"), rank_file())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens per document."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), rank_file())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the first document of its near-duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "prodtrack") -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.replace_entities(table(spark, data_dir, "documents"), key)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to packaged web archives and read back from them."""
    pages = warc_zip.mark_revisits(table(spark, data_dir, "pages"))
    return warc_zip.read_packages(warc_zip.write_packages(pages, new_folder(spark, "warc"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by the similarity of their word pairs, with the one of each group to keep."""
    return minhash.near_duplicates(table(spark, data_dir, "documents"))


def filter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
