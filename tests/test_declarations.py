"""Declarations: validation, the ordered fold and the merge of totals."""

import pytest

from prodtrack import jobs
from prodtrack.plans import declarations as dec

DATA = ["sf001", "odd"]


def test_fold_is_independent_of_partitioning(spark, sf001):
    decl, plan, totals = jobs._declaration_inputs(spark, sf001)
    one = dec.apply_declarations(decl, plan, totals, partitions=1).drop("declared_at")
    many = dec.apply_declarations(decl.repartition(13), plan, totals, partitions=17).drop("declared_at")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_every_outcome_occurs(spark, sf001):
    seen = {r["outcome"] for r in jobs.apply_declarations(spark, sf001).select("outcome").distinct().collect()}
    assert seen == set(dec.OUTCOMES)


def test_upsert_is_idempotent(spark, sf001):
    decl, plan, totals = jobs._declaration_inputs(spark, sf001)
    updates = dec.totals_updates(dec.apply_declarations(decl, plan, totals))
    once = dec.upsert_actuals(totals, updates)
    twice = dec.upsert_actuals(once, updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.select("record_key").distinct().count() == once.count()


def test_one_product_date_rewrites_one_bucket(spark, sf0001, scratch):
    import os

    from prodtrack.plans import recording

    def written() -> dict:
        return {d: sorted(os.listdir(f"{scratch}/totals/{d}")) for d in os.listdir(f"{scratch}/totals") if d.startswith("bucket=")}

    decl, plan, totals = jobs._declaration_inputs(spark, sf0001)
    last = decl.orderBy("seq").tail(1)[0]["seq"]
    recording.record_declarations(decl.where(f"seq <> {last}"), plan, totals, scratch)
    before = written()
    recording.record_declarations(decl, plan, totals, scratch)
    after = written()
    assert len(after) == len(before) and sum(before[b] != after[b] for b in before) == 1


def test_actuals_sheet_csv_round_trip(spark, sf001, scratch):
    from prodtrack.sources.actuals import load_actuals, read_actuals_sheet_csv, write_actuals_sheet_csv

    published = jobs.record_declarations(spark, sf001, folder=f"{scratch}/store")
    sheet = jobs.export_actuals_sheet(spark, sf001, folder=f"{scratch}/store2")
    write_actuals_sheet_csv(sheet, f"{scratch}/sheet")
    back = load_actuals(read_actuals_sheet_csv(spark, f"{scratch}/sheet"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, published.collect()), key=repr)
