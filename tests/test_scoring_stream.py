import json
import math

from pyspark.sql import functions as F

from fleetwatch.operators.stored_model import load_terms, pack_versions, score_stored, score_versions
from fleetwatch.streaming.scoring import rejected_requests, score_request_stream, scored_requests

from records import RECORD

TERMS = [  # made-up models: m1 has versions 1 and 2, m2 has version 1
    (1, "m1", 1, "constant", "intercept", None, None, -1.0), (2, "m1", 1, "linear", "age", None, None, 0.1),
    (3, "m1", 2, "constant", "intercept", None, None, 0.5), (4, "m1", 2, "step", "hours_per_week", None, 40.0, 2.0),
    (5, "m1", 2, "level", "sex", "Female", None, -3.0), (6, "m2", 1, "constant", "intercept", None, None, 0.0)]
STORE = ("term_id long, model_name string, version int, kind string, feature string, level string, "
         "threshold double, weight double")


def _p(odds):
    return 1 / (1 + math.exp(-odds))


def _store(spark):
    return spark.createDataFrame(TERMS, STORE)


def test_all_versions_at_once_equal_one_version(spark):
    rows = spark.createDataFrame([dict(RECORD, model_name="m1", age=47.0), dict(RECORD, model_name="m1", age=20.0, hours_per_week=60)])
    got = {(r.version, r.age): r.probability for r in score_versions(rows, pack_versions(_store(spark))).collect()}
    assert len(got) == 4 and abs(got[1, 47.0] - _p(3.7)) < 1e-12 and abs(got[2, 20.0] - _p(-0.5)) < 1e-12
    for version in (1, 2):
        for r in score_stored(rows, load_terms(_store(spark), "m1", version)).collect():
            assert got[version, r.age] == r.probability


def _land(spark, folder, model, name):
    bodies = [(f"{name}-good", model, json.dumps({"records": [RECORD, dict(RECORD, age=60)]})),
              (f"{name}-bad", model, json.dumps({"records": [dict(RECORD, age=39.5)]}))]
    spark.createDataFrame(bodies, "request_id string, model_name string, body string").withColumn(
        "received_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(folder)


def test_versions_follow_the_alias_across_restarts(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, f"{root}/in", "m1", "a")

    def run(alias):  # every call is a restart from the checkpoint
        stream = spark.readStream.schema(spark.read.parquet(f"{root}/in").schema).parquet(f"{root}/in")
        score_request_stream(stream, lambda: spark.createDataFrame([("m1", alias)], "model_name string, version int"),
                             lambda: _store(spark), f"{root}/out", f"{root}/chk").trigger(
            availableNow=True).start().awaitTermination()

    run(1)
    run(1)  # nothing new, nothing repeated
    _land(spark, f"{root}/in", "m1", "b")
    run(9)  # not in the store: version 1 goes on serving
    _land(spark, f"{root}/in", "m1", "c")
    run(None)  # the alias was deleted
    scored = scored_requests(spark, f"{root}/out").collect()
    assert sorted((r.request_id, r.position, r.model_version) for r in scored) == [
        ("a-good", 0, "1"), ("a-good", 1, "1"), ("b-good", 0, "1"), ("b-good", 1, "1")]
    assert all(r.batch_size == 2 and r.prediction == 1 and r.label == ">50K" for r in scored)
    refused = sorted((r.request_id, r.kind, r.status_code) for r in rejected_requests(spark, f"{root}/out").collect())
    assert refused == [("a-bad", "validation_error", 422), ("b-bad", "validation_error", 422),
                       ("c-bad", "validation_error", 422), ("c-good", "model_not_loaded", 503)]
