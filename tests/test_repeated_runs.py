"""Jobs give the same result whatever ran before them."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stepwise.operators import metrics as M
from stepwise.plans import jobs, training
from stepwise.sources import csv_stage as CSV


def test_staging_again_replaces_all_splits(spark, sf_dir, scratch):
    steps = spark.read.parquet(f"{sf_dir}/career_steps.parquet")
    CSV.write_splits_csv(steps, f"{scratch}/staged")
    CSV.write_splits_csv(steps.where("split = 'train'"), f"{scratch}/staged")
    assert [r.split for r in CSV.read_splits_csv(spark, f"{scratch}/staged").select("split").distinct().collect()] == ["train"]


def test_accuracy_has_a_row_for_groups_without_scores(spark):
    rows = [(1, 0, 1, "test", 7, 1, [0.0, 2.0]), (1, 0, 1, "test", 7, 1, [0.0, 2.0]), (2, 0, 1, "test", 7, 0, None), (3, 0, 2, "test", 7, 0, None)]
    scored = spark.createDataFrame(rows, "sample_id long, config_id int, epoch int, split string, batch_id long, actual int, logits array<double>")
    found = {r.epoch: (r.n, r.correct, r.accuracy) for r in M.accuracy_of_scores(scored).collect()}
    assert found == {1: (1, 1, 1.0), 2: (0, 0, 0.0)}


def test_tuning_leaves_predictions_alone(spark, sf_dir, scratch, monkeypatch):
    monkeypatch.setattr(training, "DEFAULT_GRID", [training.EP.EpochConfig()])
    first = training.predict_next_cluster(spark, sf_dir, out_path=f"{scratch}/first")
    training.train_next_cluster_model(spark, sf_dir)
    second = training.predict_next_cluster(spark, sf_dir)
    assert first.count() > 0 and spark.read.parquet(f"{scratch}/first").count() == first.count()
    digest = lambda frame: frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))).first()
    assert digest(first) == digest(second)


def test_results_never_replace_what_a_folder_holds(spark, sf_dir, scratch):
    spark.range(3).write.parquet(f"{scratch}/taken")
    for job in (jobs.kmeans_assign, jobs.refresh_taxonomy, jobs.write_cluster_report):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            job(spark, sf_dir, out_path=f"{scratch}/taken")
    assert spark.read.parquet(f"{scratch}/taken").count() == 3
