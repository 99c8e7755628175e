"""Trained models in the registry: equal scores, repeated jobs, aliases."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from fleetwatch.operators.model_rows import additive_terms, tree_nodes, tree_odds
from fleetwatch.operators.stored_model import log_odds, score_odds
from fleetwatch.plans import lifecycle_jobs
from fleetwatch.sources import model_registry
from fleetwatch.sources.commit_log import append_log, read_log


@pytest.fixture
def folder(scratch_dir):
    return os.path.join(scratch_dir, uuid.uuid4().hex)


def test_log_takes_one_write_for_each_key(spark, folder):
    rows = lambda *r: spark.createDataFrame(r, "log_key string, v int")
    values = lambda **how: sorted(r.v for r in read_log(spark, folder, "v int", **how).collect())
    assert values() == []
    append_log(rows(("a", 1), ("a", 2), ("b", 3)), folder)
    append_log(rows(("a", 10), ("c", 4)), folder)
    assert values() == [1, 2, 3, 4] and values(latest=True) == [3, 4, 10] and values(key="a") == [1, 2]
    append_log(rows().limit(0), folder, keys=spark.createDataFrame([("b",)], "log_key string"))
    assert values(latest=True) == [4, 10] and values() == [1, 2, 3, 4]
    rows(("d", 9)).write.parquet(f"{folder}/rows/attempt=w0")  # written, never committed
    assert values() == [1, 2, 3, 4]
