"""Early-warning model for the blacklist: which users will be banned.

Each user is observed at the first arrival batch in which any of their
(day, ad) counters reaches ``early`` clicks (a third of the ban threshold by
default), counting the stored snapshot. Features use only the clicks up to
that batch, so a user is scored before the threshold is reached; the label is
whether the blacklist bans the user at any time. A logistic regression
(Spark ML, trained with distributed aggregation) scores every observed user.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["max_key_total", "clicks_so_far", "distinct_ads", "distinct_days", "span_batches", "prior_max"]


def observations(running: DataFrame, bans: DataFrame, early: int, threshold: int) -> DataFrame:
    """Per user: the observation batch, features up to it, and the ban label.

    ``running`` holds (dt, userid, adid, batch_id, n, prior, running) per key
    and batch. A user's rows number at most one per key and batch, whatever
    the user's click volume.
    """
    first = {name: F.min(F.when(F.col("running") >= n, F.col("batch_id"))) for name, n in (("observed_batch", early), ("_reached", threshold))}
    observed = running.groupBy("userid").agg(*(batch.alias(name) for name, batch in first.items()))
    # Users whose counter reaches the threshold in the very batch that shows them are banned before they can be scored.
    observed = observed.where(F.col("observed_batch") < F.coalesce("_reached", F.col("observed_batch") + 1)).drop("_reached")
    upto = running.join(observed, "userid").where(F.col("batch_id") <= F.col("observed_batch"))
    feats = upto.groupBy("userid", "observed_batch").agg(
        F.max("running").cast("double").alias("max_key_total"),
        F.sum("n").cast("double").alias("clicks_so_far"),
        F.countDistinct("adid").cast("double").alias("distinct_ads"),
        F.countDistinct("dt").cast("double").alias("distinct_days"),
        (F.max("batch_id") - F.min("batch_id")).cast("double").alias("span_batches"),
        F.max(F.coalesce("prior", F.lit(0))).cast("double").alias("prior_max"),
    )
    return feats.join(bans.select("userid", F.lit(1).alias("_b")), "userid", "left").select(
        "userid", "observed_batch", *FEATURES, F.coalesce("_b", F.lit(0)).cast("double").alias("label")
    )


def fit_and_score(obs: DataFrame, seed: int = 7, test_fraction: float = 0.25) -> DataFrame:
    """Train on part of the users, chosen by a hash of their ids, and score all: (userid, split, label, score)."""
    held_out = F.pmod(F.xxhash64("userid", F.lit(seed)), F.lit(1000)) < int(1000 * test_fraction)
    train, test = obs.where(~held_out), obs.where(held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(
        train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
    )
    return scored.select(
        "userid",
        "observed_batch",
        "split",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )
