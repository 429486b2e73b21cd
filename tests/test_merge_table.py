"""The merged table against a dictionary, over random changes, removals, repeats and a restart."""

import os
import random
import tempfile

from fieldops.sources.merge_table import GONE, MergeTable
from pyspark.sql.types import LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("id", LongType()), StructField("value", StringType())])


def test_equals_a_dictionary(spark):
    path = tempfile.mkdtemp(prefix="fieldops-merge-")
    table, model, rng = MergeTable(spark, path, SCHEMA, "id"), {}, random.Random(1)
    assert table.read().count() == 0
    for step in range(12):
        keys = rng.sample(range(60), 40 if step == 0 else rng.randint(1, 9))
        rows = [(k, None if rng.random() < 0.2 else f"{step}.{k}", rng.random() < 0.3) for k in keys]
        changes = spark.createDataFrame(rows, f"id long, value string, {GONE} boolean")
        table.append(changes, step)
        table.append(changes, step)  # a repeated step changes nothing
        for key, value, gone in rows:
            model.pop(key, None)
            if not gone:
                model[key] = value
        if step == 6:
            table = MergeTable(spark, path, SCHEMA, "id")
        assert dict(map(tuple, table.read().collect())) == model
        assert dict(map(tuple, table.read(10, 30).collect())) == {k: v for k, v in model.items() if 10 <= k <= 30}
    assert table.read().count() == len(model)
    assert len(table.runs()) <= 6
    assert len(os.listdir(f"{path}/data")) < 2 * 12  # replaced runs are removed


def test_appends_write_only_the_changes(spark):
    path = tempfile.mkdtemp(prefix="fieldops-merge-")
    table = MergeTable(spark, path, SCHEMA, "id")
    table.append(spark.range(1000).selectExpr("id", "'a' AS value", f"false AS {GONE}"), 0)
    for step in (1, 2, 3):
        table.append(spark.range(step).selectExpr("id", "'b' AS value", f"false AS {GONE}"), step)
    written = sum(spark.read.parquet(f"{path}/data/{name}").count() for name in os.listdir(f"{path}/data"))
    assert written <= 1000 + 20
    assert table.read().where("value = 'b'").count() == 3
