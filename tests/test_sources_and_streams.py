"""Ingest, CSV staging, history merges and streams on small hand-built rows."""

import datetime
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stepwise.operators import profile as P
from stepwise.operators import sequences as Q
from stepwise.sources import csv_stage as CSV
from stepwise.sources import history_table as HT
from stepwise.sources import ingest as ING
from stepwise.sources.tables import CAREER_STEPS
from stepwise.streaming import steps as ST

T = [datetime.datetime(2024, 1, d, 8, 30, 0, 123456) for d in range(1, 10)]

# Made-up rows for the test: awkward text (quotes, commas, newlines, tabs, a
# non-breaking space, accents, words that look like null markers), a null next
# to an empty string, repeats, a late row, a correction and a null step.
ROWS = [
    (1, 10, 0, "cook", "d", "Cook", ' "Chef", de cuisine ', None, 'Cook: says "hi",\nthen\tleaves', "train", T[0]),
    (2, 10, 1, "chef", "d", "Chef", "Chef Répétiteur", None, "", "train", T[1]),
    (3, 10, 1, "chef", "d", "Chef", "Chef Répétiteur", None, "", "train", T[2]),
    (4, 11, 0, None, "d", "NA", "None", None, None, "validation", T[3]),
    (5, 11, 2, "", "d", "Pilot", "  Pilot  ", None, "Pilot:", "validation", T[4]),
    (6, 10, 2, "manager", "d", "Manager", "Manager", None, "x: y: z", "train", T[8]),
    (7, 11, 1, "pilot", "d", "Pilot", "Pilot", None, "late row", "validation", T[7]),
    (8, 10, 1, "chef", "d", "Chef", "Head Chef", None, "corrected", "train", T[5]),
    (9, 12, None, "cook", "d", "Cook", "Cook", None, None, "test", T[6]),
    (10, 13, -1, "cook", "d", "Cook", "Cook", None, None, "TRAIN", T[6]),
]


@pytest.fixture
def steps(spark):
    return spark.createDataFrame(ROWS, CAREER_STEPS)


def rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_csv_round_trip_is_lossless(spark, steps, scratch):
    path = f"{scratch}/csv"
    CSV.write_splits_csv(steps, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("split=")) == [
        "split=TRAIN", "split=test", "split=train", "split=validation"]
    back = CSV.read_splits_csv(spark, path)
    cols = [f.name for f in CSV.STAGED_SCHEMA.fields]
    assert rows(back, cols) == rows(steps, cols)


def test_ingest_quarantines_and_reruns(spark, steps, scratch):
    src = f"{scratch}/src"
    steps.write.parquet(src)
    for _ in range(2):
        out = ING.ingest_career_steps(spark, src, f"{scratch}/clean", f"{scratch}/bad")
        assert out.count() == 8
    bad = spark.read.parquet(f"{scratch}/bad")
    assert sorted((r["row_id"], r["reason"]) for r in bad.collect()) == [
        (9, "null step"), (10, "negative step")]
    steps.drop("split").write.parquet(f"{scratch}/broken")
    with pytest.raises(ValueError):
        ING.ingest_career_steps(spark, f"{scratch}/broken", f"{scratch}/c2", f"{scratch}/b2")


def test_history_merge_is_order_and_rerun_independent(spark, steps, scratch):
    expected = rows(_upsert_by_hand(steps), HT.KEY + ["row_id", "versions"])
    parts = [steps.where(F.col("row_id") <= 4), steps.where(F.col("row_id") > 4)]
    a = HT.HistoryTable(spark, f"{scratch}/a", fan_in=2)
    for p in parts:
        a.merge(p)
    b = HT.HistoryTable(spark, f"{scratch}/b", fan_in=3)
    for p in [parts[1], parts[0], parts[1], steps]:
        b.merge(p)
    for t in (a, b):
        assert rows(t.current(), HT.KEY + ["row_id", "versions"]) == expected


def test_small_deliveries_leave_earlier_files_alone(spark, steps, scratch):
    def files():
        return {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}

    table = HT.HistoryTable(spark, scratch, fan_in=4)
    assert table.current().count() == 0
    before = {}
    for row_id in range(1, 9):
        table.merge(steps.where(F.col("row_id") == row_id))
        after = files()
        assert before.items() <= after.items()
        before = after
    assert len(table._manifest()[1]) < 5                       # runs have been merged
    # A merge that stopped before its manifest was written leaves no trace.
    table._write_run(steps.select(*HT.KEY, F.struct(*HT.WINNER).alias("w")), steps)
    known = steps.where("row_id between 1 and 8")
    assert rows(HT.HistoryTable(spark, scratch).current(), HT.KEY + ["row_id", "versions"]) == rows(
        _upsert_by_hand(known), HT.KEY + ["row_id", "versions"])


def _upsert_by_hand(steps):
    pdf = steps.where(F.col("experience_order").isNotNull()).toPandas()
    pdf = pdf.sort_values(["loaded_at", "row_id"])
    last = pdf.groupby(["person_id", "experience_order"]).tail(1).copy()
    last["versions"] = last.apply(lambda r: int(((pdf.person_id == r.person_id) &
                                                 (pdf.experience_order == r.experience_order)).sum()),
                                  axis=1)
    return steps.sparkSession.createDataFrame(last[HT.KEY + ["row_id", "versions"]])


def _deliver(df, folder, n_files):
    for i in range(n_files):
        df.where(F.pmod(F.col("row_id"), F.lit(n_files)) == i).coalesce(1) \
          .write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_streams_match_batch_and_survive_restart(spark, steps, scratch):
    src = f"{scratch}/deliveries"
    _deliver(steps.where(F.col("row_id") <= 6), f"{src}/first", 3)
    out = {}
    for attempt in range(2):
        if attempt == 1:
            _deliver(steps.where(F.col("row_id") > 6), f"{src}/second", 2)
        glob = f"{src}/*/*"
        out["freq"] = ST.stream_item_frequency(spark, glob, f"{scratch}/s1", f"{scratch}/c1", 1)
        out["steps"] = ST.stream_career_steps(spark, glob, f"{scratch}/s2", f"{scratch}/c2", 1)
        out["seq"] = ST.stream_career_sequences(spark, glob, f"{scratch}/s3", f"{scratch}/c3", 1)
    assert rows(out["freq"], ["title", "n"]) == rows(P.item_frequency(steps), ["title", "n"])
    assert rows(out["steps"], ["row_id", "copies"]) == rows(
        HT.dedupe_steps(steps), ["row_id", "copies"])
    batch = Q.build_sequences(steps)
    assert rows(out["seq"], ["entity_id", "split", "items", "n_steps"]) == rows(
        batch, ["entity_id", "split", "items", "n_steps"])
