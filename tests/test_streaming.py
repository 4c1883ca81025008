"""Streaming jobs: their final state equals the batch reports, across restarts."""

import pyarrow.parquet as pq
import pytest

from prodtrack import jobs
from prodtrack.schemas import DECLARATIONS
from prodtrack.streaming.declarations import DeclarationStream


def add_to_feed(table, folder, chunks: int, some: slice = slice(None)) -> None:
    """Adds the chosen ones of a table's parts, in its own row order, to a stream's folder."""
    folder.mkdir(exist_ok=True)
    size = -(-table.num_rows // chunks)
    for i in range(chunks)[some]:
        pq.write_table(table.slice(i * size, size), folder / f"part_{i:03d}.parquet")


def feed(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_a_restart_reads_the_plan_anew(spark, sf0001, scratch, tmp_path):
    master, schedule, totals = jobs._clean(spark, sf0001)
    rows = pq.read_table(f"{sf0001}/declarations.parquet")
    for some, plan in ((slice(0, 1), schedule.limit(0)), (slice(1, None), schedule)):
        add_to_feed(rows, tmp_path / "feed", 2, some)
        stream = DeclarationStream(spark, scratch, master, plan, totals).run(feed(spark, tmp_path / "feed", DECLARATIONS))
        found = {r["outcome"] for r in stream.outcomes().select("outcome").distinct().collect()}
        assert ("accepted" in found) == (some.start == 1)
