"""A training serves only once it is complete."""

import pytest

from gridcast import jobs


def test_training_that_stops_midway_leaves_the_one_before(spark, tmp_path, monkeypatch):
    data, trained = str(tmp_path), []

    def train(spark, data_dir, out, params):
        """Stands in for a training: the second one stops after it wrote its model."""
        trained.append(out)
        spark.range(len(trained)).write.parquet(f"{out}/model")
        if len(trained) == 2:
            raise RuntimeError("stopped")
        record = f'{{"trained_at": "2025-01-0{len(trained)}T10:00:00+00:00", "mae": {len(trained)}.0}}'
        spark.createDataFrame([(record,)], "value string").coalesce(1).write.text(f"{out}/record")
        return spark.read.json(f"{out}/record")

    monkeypatch.setattr(jobs, "train", train)
    first = jobs._model_home(spark, data)  # trains, as there is no model yet
    assert trained == [first]
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.retrain(spark, data)
    assert jobs._model_home(spark, data) == first and spark.read.parquet(f"{first}/model").count() == 1
    jobs.retrain(spark, data)
    assert jobs._model_home(spark, data) == trained[2] != first
    records = jobs.stored_training_records(spark, data).orderBy("recency").collect()
    assert [(r.record_id, r.mae, r.mae_change) for r in records] == [(2, 3.0, 2.0), (1, 1.0, None)]
    jobs.restore_training(spark, data, 1)
    assert jobs._model_home(spark, data) == first and len(trained) == 3
    with pytest.raises(ValueError, match="no training 9"):
        jobs.restore_training(spark, data, 9)
