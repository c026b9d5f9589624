"""Career paths: sequences of clusters that many people follow in order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.operators.sequences import build_sequences
from stepwise.session import materialize


def cluster_histories(steps: DataFrame, label_groups: DataFrame) -> DataFrame:
    """``entity_id`` and ``clusters`` of everyone with a clustered step: steps
    without a cluster are skipped, then equal neighbours count once."""
    grouped = steps.join(label_groups.select("preferred_label", "cluster_id"), "preferred_label", "left")
    known = build_sequences(grouped, item="cluster_id").select(
        "entity_id", F.filter("items", lambda c: c.isNotNull()).alias("known")).where(F.size("known") > 0)
    return known.select("entity_id", F.filter(
        "known", lambda c, i: (i == 0) | (c != F.get("known", i - 1))).alias("clusters"))


def frequent_career_paths(steps: DataFrame, label_groups: DataFrame, min_persons: int = 10,
                          min_share: float = 0.002) -> DataFrame:
    """All paths of two or more clusters, however long, that at least
    ``min_persons`` persons and the share ``min_share`` of all persons with a
    cluster follow. A person may take detours between a path's clusters.

    The paths are grown by their frequent beginnings (PrefixSpan), so only
    continuations of frequent paths are ever counted."""
    histories = materialize(cluster_histories(steps, label_groups).select(
        F.transform("clusters", lambda c: F.array(c)).alias("sequence")))
    total = histories.count()
    least = max(min_persons, math.ceil(min_share * total - 1e-9))
    if total < least:
        return steps.sparkSession.createDataFrame([], "path string, length int, n_persons long, share double")
    longest = histories.agg(F.max(F.size("sequence"))).first()[0]
    # The support is half a person lower, as it is multiplied and rounded up again.
    found = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest).findFrequentSequentialPatterns(histories)
    return found.where(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("length"),
        F.col("freq").alias("n_persons"), (F.col("freq") / F.lit(total)).alias("share"))
