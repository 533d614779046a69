"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target in words. A source whose target is at least its size gives certain whole
copies of all its documents first. What is left is sampled: every document draws a random odds,
divides it by the odds of its inclusion, and the lowest ranked are taken until the source's words
are reached. Longer documents of a source have better odds than short ones. The draws are hashes of
the rows, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.text import WORD
from fraudlens.session import materialize

BUCKETS = 4096
MIDDLE = 256


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1),
                   most: float = 2.0) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The sources, ordered by name with null last, take the weights in turn and divide ``share``
    times all words by weight. No target exceeds ``most`` times the size of its source; the
    excess goes to the others by weight. The common level that achieves this is the highest that
    any number of filled sources leaves for the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.pmod(turn, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(most)))
    every = Window.partitionBy(F.lit(0))
    filled = every.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("level", level)
            .select("source", "source_size",
                    F.least("cap", F.col("weight") * F.max("level").over(every)).alias("target")))


def _draw(seed: int):
    """A uniform draw between 0 and 1, both excluded, that depends on the row's id and text alone."""
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def _lean():
    """How strongly a document's length speaks for it, in 1024ths: half at ``MIDDLE`` words."""
    return F.floor(F.col("size") * 1024 / (F.col("size") + MIDDLE))


def inclusion():
    """The chance of a document to be sampled. Weighted by words these chances average ``part`` in each source.

    They lie between ``part`` squared and its mirror image, so none is certain and none impossible.
    """
    return F.col("part") + F.col("part") * (1 - F.col("part")) * (_lean() - F.col("mean_lean")) / 1024


def _rank():
    """The random odds over the inclusion odds. Documents that are not sampled have none."""
    odds = inclusion() / (1 - inclusion())
    return F.when((F.col("part") > 0) & (F.col("size") > 0), F.col("draw") / (1 - F.col("draw")) / odds)


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, part, mean_lean, cut): certain copies, and the highest rank taken once more.

    ``sized`` has (source, size, draw). Ranks are summed in buckets first; only the bucket in which
    a source reaches its words is put in order, so no source is sorted whole.
    """
    # whole numbers, whose sum does not depend on the order of the rows
    leans = sized.groupBy(F.col("source").alias("lean_source")).agg(
        F.try_divide(F.sum(F.col("size") * _lean()), F.sum("size")).alias("mean_lean"))
    targets = (targets.join(leans, F.col("source").eqNullSafe(F.col("lean_source")))
               .drop("lean_source").fillna(0.0, ["mean_lean"]))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = (targets.withColumn("whole", F.floor(ratio)).withColumn("part", ratio - F.floor(ratio))
            .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size")))
    ranked = (sized.join(plan.select(F.col("source").alias("s"), "part", "mean_lean", "need"), F.col("source").eqNullSafe(F.col("s")))
              .where("part > 0 and size > 0").withColumn("rank", _rank())
              .withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * BUCKETS)))
    in_order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    reached = (ranked.groupBy("source", "bucket", "need").agg(F.sum("size").alias("words"), F.min("rank").alias("low"))
               .withColumn("upto", F.sum("words").over(in_order))
               .where("upto >= need and upto - words < need")
               .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "low", (F.col("upto") - F.col("words")).alias("before")))
    inside = (ranked.drop("s").join(reached, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
              .withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))))
    # The words are reached best by one of these ranks, or by leaving the whole bucket out.
    cuts = (inside.groupBy("source").agg(
        F.min_by("rank", F.struct(F.abs(F.col("upto") - F.col("need")), "rank")).alias("at"),
        F.min(F.abs(F.col("upto") - F.col("need"))).alias("miss"), F.min("low").alias("low"),
        F.min(F.col("need") - F.col("before")).alias("without"))
        .select(F.col("source").alias("s"), F.when(F.col("miss") <= F.col("without"), F.col("at"))
                .otherwise(F.col("low") * (1 - 1e-12)).alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "target", "whole", "part", "mean_lean", F.coalesce("cut", F.lit(-1.0)).alias("cut")))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with what the mix takes of it.

    Adds ``size`` (words; a null text has none), ``source_size``, ``target`` (of its source) and
    ``copies``; columns of these names are replaced. The words taken of a source miss its target by
    half a document at most. Documents without words count as certain copies only. A null source
    is a source of its own. Texts are not moved: the plan is joined to the rows by source.
    """
    base = docs.drop("size", "source_size", "target", "copies")
    # the row travels in one column, so that its other columns may have any names
    rows = base.select(F.struct("*").alias("row"), "source", word_count().alias("size"), _draw(seed).alias("draw"))
    sized = materialize(rows.select("source", "size", "draw"), "sizes")
    plan = materialize(sampling_plan(sized, source_targets(sized, share, weights, most)), "mix-plan")
    joined = rows.join(plan.withColumnRenamed("source", "plan_source"), F.col("source").eqNullSafe(F.col("plan_source")), "left")
    taken = F.col("whole") + F.when(_rank() <= F.col("cut"), 1).otherwise(0)
    return joined.select("row.*", "size", "source_size", "target", taken.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as it is taken."""
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
