"""Column helpers shared by the text operators."""

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII blanks.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def replace_blanks(text: Column, blanks: str, new: str) -> Column:
    for blank in blanks:
        text = F.replace(text, F.lit(blank), F.lit(new))
    return text


def words_of(text: Column) -> Column:
    """The words of a text in order; none for an empty or null text."""
    # Splitting at one plain character is much faster than at a pattern.
    return F.array_remove(F.split(replace_blanks(F.coalesce(text, F.lit("")), BLANKS[1:], " "), " "), "")


def narrow(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the columns an operator reads, so that further columns cannot clash with its own."""
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``doc_id`` and the columns of ``schema`` that ``run`` makes from batches of documents."""
    # As text, ids stay exact beside missing ones.
    named = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    return named.mapInPandas(run, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast("long"))
