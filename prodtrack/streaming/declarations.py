"""Production declarations applied as they arrive.

Spark's state store keeps the declarations of every product-date, in a few
hundred groups of product-dates.  A new one is judged together with those that
are there, in seq order, so the outcomes do not depend on the order of arrival
and a repeated delivery changes nothing.  Nothing expires: late production for
any past date is applied.

Every micro-batch writes the outcomes of the product-dates it touches to the
ledger and brings the reports up to date in the ledger's buckets it rewrote.  A
micro-batch that is repeated after a stop writes the same again.  The plan is
read anew whenever the stream starts.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from prodtrack.operators.plan import plan_by_product_date
from prodtrack.plans import declarations as dec
from prodtrack.plans.declarations import ACCEPTED, FOLD_SCHEMA, QTY_UNITS, fold_step
from prodtrack.plans.recording import Ledger
from prodtrack.sources.stored import BUCKETS, bucket_of, read_buckets, replace_buckets, write_table

STATE_GROUPS = 256
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Spark prepares the state in a Python process that packages are not shipped to,
# so the code that judges declarations travels by value.
for module in (__name__, dec.__name__):
    cloudpickle.register_pickle_by_value(sys.modules[module])


class JudgeDeclarations(StatefulProcessor):
    """Keeps all declarations of each product-date and judges them again when one arrives."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.declared = handle.getMapState(
            "declared", "due_date date, code string",
            "seq array<long>, declared_at array<timestamp_ntz>, batches array<long>, qty array<decimal(18,4)>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timers: object) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(rows)
        out = []
        for day, own in arrived.groupby(["due_date", "code"], sort=False):
            known = dict(zip(*self._columns(day))) if self.declared.containsKey(day) else {}
            known |= {r.seq: (r.declared_at.to_pydatetime(), None if r.batches is None else int(r.batches), r.qty) for r in own.itertuples()}
            known = dict(sorted(known.items()))
            self.declared.updateValue(day, ([*known], *map(list, zip(*known.values()))))
            plan, made = (own["plan_batches"].iat[0], own["plan_units"].iat[0]), [own["start_batches"].iat[0], own["start_units"].iat[0]]
            for seq, (declared_at, batches, qty) in known.items():
                units = int((qty or 0) * QTY_UNITS)
                outcome = fold_step(*plan, *made, batches or 0, units)
                if outcome == ACCEPTED:
                    made = [made[0] + batches, made[1] + units]
                out.append((seq, declared_at, *day, batches, qty, outcome, *made))
        yield pd.DataFrame(out, columns=FOLD_SCHEMA.fieldNames(), dtype=object)

    def _columns(self, day: tuple) -> tuple:
        seq, *values = self.declared.getValue(day)
        return [int(s) for s in seq], zip(*values)


@dataclass(frozen=True)
class Tables:
    """What reports are made from, restricted to the products of some buckets."""

    master: DataFrame
    schedule: DataFrame
    plan: DataFrame
    totals: DataFrame
    log: DataFrame


class DeclarationStream:
    """Applies a stream of declarations in ``folder`` and keeps reports current there.

    reports: name to a function of ``Tables``; each looks at one product at a
    time, and its rows have the product's ``code`` or already sum up a bucket.
    ``schedule`` may be cut to the rows that the reports read.
    """

    def __init__(self, spark: SparkSession, folder: str, master: DataFrame, schedule: DataFrame, sheet_totals: DataFrame,
                 reports: dict[str, Callable[[Tables], DataFrame]] | None = None, report_schedule: DataFrame | None = None):
        self.spark, self.folder, self.reports = spark, folder.rstrip("/"), reports or {}
        self.ledger = Ledger(spark, f"{self.folder}/ledger")
        self.ledger.open(sheet_totals)
        self.plan = write_table(dec.declaration_plan(schedule, master), f"{self.folder}/plan")
        if self.reports:
            inputs = {"master": master, "named-plan": plan_by_product_date(schedule, master)}
            inputs["schedule"] = report_schedule if report_schedule is not None else schedule.limit(0)
            self.inputs = {k: write_table(v.withColumn("bucket", bucket_of("code")), f"{self.folder}/{k}", "bucket") for k, v in inputs.items()}
            self.report(list(range(BUCKETS)))

    def report(self, buckets: list[int]) -> None:
        def own(name: str) -> DataFrame:
            return self.inputs[name].where(F.col("bucket").isin(buckets)).drop("bucket")

        for name, make in self.reports.items():
            rows = make(Tables(own("master"), own("schedule"), own("named-plan"), self.ledger.totals(buckets), self.ledger.log(buckets)))
            replace_buckets(rows, f"{self.folder}/reports/{name}", buckets, "code")

    def publish(self, outcomes: DataFrame, batch_id: int) -> None:
        units = F.col("qty_after_units").cast("decimal(38,0)") / F.lit(QTY_UNITS)
        buckets = self.ledger.record(outcomes.withColumn("qty_after", units.cast("decimal(18,4)")))
        if buckets and self.reports:
            self.report(buckets)

    def run(self, declarations: DataFrame, available_now: bool = True, interval: str = "60 seconds") -> "DeclarationStream":
        """Starts or resumes; with ``available_now`` it ends when the input present now is applied."""
        # As decimals, batches stay exact beside missing ones.
        judged = dec.fold_inputs(declarations, self.plan, self.ledger.first_totals()).withColumns({
            "batches": F.col("batches").cast("decimal(20,0)"), "group": F.pmod(F.xxhash64("due_date", "code"), F.lit(STATE_GROUPS))})
        outcomes = judged.groupBy("group").transformWithStateInPandas(JudgeDeclarations(), FOLD_SCHEMA, "Update", "None")
        before = self.spark.conf.get(STATE_STORE, None)
        self.spark.conf.set(STATE_STORE, ROCKSDB)
        try:
            query = (outcomes.writeStream.outputMode("update").foreachBatch(self.publish)
                     .option("checkpointLocation", f"{self.folder}/checkpoint")
                     .trigger(**{"availableNow": True} if available_now else {"processingTime": interval}).start())
        finally:
            self.spark.conf.set(STATE_STORE, before) if before else self.spark.conf.unset(STATE_STORE)
        if available_now:
            query.awaitTermination()
        return self

    def outcomes(self) -> DataFrame:
        return self.ledger.log().drop("declared_at")

    def read_report(self, name: str) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.folder}/reports/{name}").drop("filled", "bucket").schema
        return read_buckets(self.spark, f"{self.folder}/reports/{name}", schema)
