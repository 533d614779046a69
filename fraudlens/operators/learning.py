"""Learning from investigations: labelled transactions, a fraud classifier, model comparison, feature drift."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.audit import case_verdicts
from fraudlens.operators.detector import FEATURE_COLUMNS
from fraudlens.operators.models import N_FEATURES, scaler_stats, standardize, usable_models, with_linear_answer

ALERT_SCORE = 0.5
PENALTY = 0.005
BINS = 10
LEAST_SHARE = 0.0001


def labelled_transactions(transactions: DataFrame, alerts: DataFrame, cases: DataFrame) -> DataFrame:
    """The transactions whose outcome is known, with ``label`` 1 for confirmed fraud and 0 for none.

    One confirmed alert makes a transaction fraud. Without one it counts as legitimate if it never
    alerted or if an investigation cleared an alert. Alerts still undecided teach nothing.
    """
    outcome = (alerts.select("id", "transaction_id").join(case_verdicts(cases), "id", "left")
               .groupBy("transaction_id").agg(
                   F.max(F.coalesce(F.col("verdict") == "confirmed", F.lit(False))).alias("confirmed"),
                   F.max(F.coalesce(F.col("verdict") == "cleared", F.lit(False))).alias("cleared")))
    label = F.when(F.col("confirmed"), 1).when(F.col("confirmed").isNull() | F.col("cleared"), 0)
    return (transactions.join(outcome, "transaction_id", "left").withColumn("label", label)
            .drop("confirmed", "cleared").filter("label is not null"))


def fit_fraud_classifier(labelled: DataFrame) -> DataFrame:
    """A logistic regression over the scaled features, as one row; no row unless both labels occur.

    ``loss`` is the mean of -ln(probability of the true label) plus ``PENALTY`` times the sum of
    squared weights. ``labelled`` is read several times, so materialize it first.
    """
    stats = scaler_stats(labelled)
    counts = labelled.agg(F.count(F.lit(1)).alias("training_rows"), F.sum("label").alias("frauds"))
    rows, frauds = counts.first()
    if not frauds or frauds == rows:
        weights, intercept = [0.0] * N_FEATURES, 0.0
    else:
        scaled = standardize(labelled, stats).select(
            array_to_vector("scaled").alias("features"), F.col("label").cast("double").alias("label"))
        # regParam is halved in the loss of the estimator
        model = LogisticRegression(regParam=2 * PENALTY, standardization=False, maxIter=500, tol=1e-10).fit(scaled)
        weights, intercept = model.coefficients.toArray().tolist(), float(model.intercept)
    margin = F.lit(intercept)
    for k, weight in enumerate(weights):
        margin = margin + F.lit(weight) * F.col("scaled")[k]
    against = F.when(F.col("label") == 1, -margin).otherwise(margin)
    # ln(1 + e^x) without overflow
    miss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    loss = standardize(labelled, stats).agg((F.avg(miss) + F.lit(PENALTY * sum(w * w for w in weights))).alias("loss"))
    return (counts.crossJoin(stats).crossJoin(loss).filter("frauds > 0 and frauds < training_rows")
            .select(F.lit("probability").alias("kind"), F.array(*map(F.lit, weights)).alias("weights"),
                    F.lit(intercept).alias("intercept"), F.col("mean").alias("means"), F.col("scale").alias("scales"),
                    "training_rows", F.col("frauds").cast("bigint").alias("frauds"), "loss"))


def _score_bucket(score: Column) -> Column:
    """A bucket that grows with the score and stays narrow near 0 and 1, where scores crowd."""
    inner = (score > 0) & (score < 1)
    odds = F.ln(F.when(inner, score / (1 - F.when(inner, score).otherwise(0.5))))
    return F.when(score <= 0, -100_000).when(score >= 1, 100_000).otherwise(F.floor(odds * 64)).cast("int")


def compare_fraud_models(labelled: DataFrame, models: DataFrame) -> DataFrame:
    """How well each usable saved model and the rules (``model_id`` rules) find confirmed fraud.

    ``labelled`` has features, the rule score ``raw_score`` and the label, and is read once for the
    models and once for the rules. ``auc`` is the exact share of pairs of a fraud and a legitimate
    transaction that a model puts in the right order, ties counting half. Rows are summed per
    distinct score first, and scores are ranked inside narrow buckets, so no task sorts them all.
    """
    usable = usable_models(models).withColumnRenamed("id", "model_id")
    by_model = (with_linear_answer(labelled.select("features", "label").crossJoin(usable))
                .select("model_id", "label", F.coalesce("answer", F.lit(0.0)).alias("score")))
    scores = by_model.union(labelled.select(F.lit("rules"), "label", "raw_score"))
    summed = (scores.groupBy("model_id", "score").agg(F.sum("label").alias("fraud"), F.count(F.lit(1)).alias("n"))
              .withColumn("legit", (F.col("n") - F.col("fraud")).cast("double"))
              .withColumn("bucket", _score_bucket(F.col("score"))))
    lower_buckets = Window.partitionBy("model_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (summed.groupBy("model_id", "bucket").agg(F.sum("legit").alias("in_bucket"))
               .select("model_id", "bucket", F.coalesce(F.sum("in_bucket").over(lower_buckets), F.lit(0.0)).alias("before")))
    lower = Window.partitionBy("model_id", "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("before") + F.coalesce("lower", F.lit(0.0)) + F.col("legit") / 2
    flagged = F.col("score") >= ALERT_SCORE
    found = (summed.withColumn("lower", F.sum("legit").over(lower)).join(offsets, ["model_id", "bucket"])
             .groupBy("model_id").agg(
                 F.sum("fraud").alias("frauds"), F.sum("legit").alias("legit"),
                 F.sum(F.when(flagged, F.col("n"))).alias("flagged"),
                 F.sum(F.when(flagged, F.col("fraud"))).alias("caught"),
                 F.sum(F.col("fraud") * below).alias("ordered")))
    every = usable.select("model_id").union(models.sparkSession.range(1).select(F.lit("rules")))
    filled = every.join(found, "model_id", "left").fillna(0, ["frauds", "flagged", "caught", "legit"])

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.when(F.col(whole) > 0, F.col(whole))).otherwise(F.lit(0.0))

    pairs = F.when((F.col("frauds") > 0) & (F.col("legit") > 0), F.col("frauds") * F.col("legit"))
    return filled.select("model_id", "frauds", "flagged", "caught", share("caught", "flagged").alias("precision"),
                         share("caught", "frauds").alias("recall"), (F.col("ordered") / pairs).alias("auc"))


def feature_drift_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per feature, its mean in the old and the new transactions and how far its distribution moved.

    ``psi`` is the population stability index over ten equal bins of 0 to 1; bins hold at least the
    share ``LEAST_SHARE``. There is no row if either side is empty.
    """
    entries = (old.select("features", F.lit("old").alias("side"))
               .union(new.select("features", F.lit("new").alias("side")))
               .select("side", F.posexplode("features").alias("position", "value")))
    # a value that rounding left just below an edge belongs above it
    place = F.least(F.floor((F.col("value") + 1e-9) * BINS), F.lit(BINS - 1))
    counted = entries.groupBy("position", "side").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"),
        F.array(*[F.count_if(place == b) for b in range(BINS)]).alias("bins"))
    shares = F.transform("bins", lambda c: F.greatest(c / F.col("n"), F.lit(LEAST_SHARE))).alias("shares")
    sides = {side: counted.filter(F.col("side") == side).select(
        "position", F.col("mean").alias(f"{side}_mean"), shares.alias(f"{side}_shares")) for side in ("old", "new")}
    moved = F.zip_with("old_shares", "new_shares", lambda a, b: (b - a) * F.ln(b / a))
    names = F.array(*map(F.lit, FEATURE_COLUMNS))
    return (sides["old"].join(sides["new"], "position").orderBy("position")
            .select(names[F.col("position")].alias("feature"), "old_mean", "new_mean",
                    F.aggregate(moved, F.lit(0.0), lambda total, x: total + x).alias("psi")))
