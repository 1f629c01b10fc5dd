"""The ban-risk model beats the majority class on users it did not train on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickflow.plans import ads


def test_held_out_accuracy_beats_majority(spark, data_root):
    scored = ads.ban_risk_model(spark, os.path.join(data_root, "sf0.1")).cache()
    test = scored.where(F.col("split") == "test")
    acc = test.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
    positive = test.select(F.avg("label")).first()[0]
    assert acc > max(positive, 1 - positive)
    assert scored.select("userid").distinct().count() == scored.count()


def test_training_reads_stored_observations_only(spark, data_root):
    scored = ads.ban_risk_model(spark, os.path.join(data_root, "sf0.01"))
    assert scored.inputFiles() and not [f for f in scored.inputFiles() if "/observations/" not in f]
