"""Global positions and segments, whatever the partitions, gaps and ties of groups."""

import random

from pyspark.sql import functions as F

from stepwise.operators.ranking import global_row_number, segment_numbers


def rows(n=700):
    draw = random.Random(8)
    # Most ids lie close together, a few far away.
    ids = random.Random(9).sample(range(1000), n - 3) + [10**9, 10**12, 10**15]
    return [(i, draw.choice(["a", "b", None]), draw.random() < 0.2) for i in ids]


def test_positions_restart_in_every_group(spark):
    data = rows()
    frame = spark.createDataFrame(data, "id long, g string, flag boolean").repartition(7)
    got = global_row_number(frame, ["id"], "at", group_cols=["g"]).collect()
    assert len(got) == len(data)
    for g in ("a", "b", None):
        assert [r.at for r in sorted(r for r in got if r.g == g)] == list(range(1, 1 + sum(r[1] == g for r in data)))
    ranked = global_row_number(frame, ["id"]).orderBy("rn").collect()
    assert [r.id for r in ranked] == sorted(r[0] for r in data) and [r.rn for r in ranked] == list(range(1, len(data) + 1))
    assert global_row_number(frame.limit(0), ["id"]).count() == 0


def test_segments_run_from_start_to_start(spark):
    data = sorted(rows())
    frame = spark.createDataFrame(data, "id long, g string, flag boolean").repartition(7)
    got = {r.id: r.segment for r in segment_numbers(frame, ["id"], F.col("flag"), "segment").collect()}
    number = 0
    for i, _, flag in data:
        number += flag
        assert got[i] == number
    assert segment_numbers(frame.limit(0), ["id"], F.col("flag"), "segment").count() == 0
