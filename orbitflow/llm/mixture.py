"""Mixes sources to target weights with Pareto order sampling.

Each document has an expected number of copies. Its whole part is certain. The
rest is an inclusion probability: documents are ranked by the odds of a random
number over the odds of inclusion, and the first ones are taken until the
source's target is met. The sample thus has a fixed size in words, and likelier
documents are taken more often.

The order is cut by counting words in ever narrower ranges of ranks, so no task
sorts a source. What remains is one row of cut values per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitflow.llm.keys import text_key, word_count
from orbitflow.session import saved

#: Each step cuts the range of ranks in 2**STEP parts.
STEP, STEPS = 10, 2


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and divide
    ``share`` of all words. No target exceeds ``most`` times the source's size;
    what is cut off goes to the others by weight.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.partitionBy().orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    sources = (sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
               .withColumn("words", share * F.sum("source_size").over(everything)))
    # The first sources to reach their cap are those with the least room for their weight.
    order = Window.partitionBy().orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = (order.rowsBetween(Window.unboundedPreceding, -1),
                      order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    sources = sources.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return sources.select("source", "source_size", F.when(F.col("full"), F.col("cap"))
                          .otherwise(shared * F.col("weight")).alias("target"))


def _document(docs: DataFrame, weight: Column | None, seed: int) -> DataFrame:
    """The row, its source, size and weight, a random number between 0 and 1, and a tie-breaker."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_key(F.col("text"))), 11) + 0.5) / 2.0 ** 53
    usable = F.lit(1.0) if weight is None else F.greatest(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    return docs.select(F.struct("*").alias("row"), F.col("source").alias("of"), word_count(F.col("text")).alias("size"),
                       usable.alias("weight"), chance.alias("chance"),
                       F.xxhash64("doc_id", F.lit(seed + 1), text_key(F.col("text"))).alias("tie"))


def _expected(most: float) -> tuple[Column, Column]:
    """Certain copies, and the rank of a further one between 0 and 1; null without any chance."""
    copies = F.least(F.col("rate") * F.col("weight"), F.lit(float(most)))
    rest = copies - F.floor(copies)
    odds = F.try_divide(F.col("chance") * (1 - rest), (1 - F.col("chance")) * rest)
    return F.floor(copies), F.when(rest > 0, odds / (1 + odds))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2,
                document_weight: Column | None = None, seed: int = 1) -> DataFrame:
    """(row, size, source_size, target, copies) for each row of ``docs`` (doc_id,
    text, source, ...), ``row`` holding all its columns.

    Targets are those of :func:`source_targets`. ``copies`` is 0 to ``most``, a
    whole number, and in proportion to ``document_weight`` on average; all are
    alike without it. Each source comes within half a document of its target
    unless the weights leave it too few copies. Wordless documents and null
    texts have size 0 and do not matter to any target. The same rows and seed
    give the same result; rows equal in doc_id and text are ranked alike.
    """
    slim = saved(_document(docs, document_weight, seed).drop("row"), "sizes")
    sizes = slim.groupBy(F.col("of").alias("source")).agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighted"))
    targets = source_targets(sizes.drop("weighted"), weights, share, most)
    plan = saved(targets.alias("t").join(sizes.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
                 .select("t.*", F.coalesce(F.try_divide("target", "weighted"), F.lit(0.0)).alias("rate")), "targets")

    def planned(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(table, F.col("of").eqNullSafe(F.col("source")))

    certain, rank = _expected(most)
    ranked = planned(slim, plan).select("of", "size", "tie", "target", certain.alias("certain"), rank.alias("rank"))
    ranked = saved(ranked, "ranks")
    cut = ranked.groupBy(F.col("of").alias("source")).agg(
        (F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("need")).withColumn("part", F.lit(0).cast("long"))
    run = Window.partitionBy("of").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    for step in range(1, STEPS + 1):
        at = F.floor(F.col("rank") * 2 ** (STEP * step)).cast("long")
        inside = planned(ranked.where("rank is not null"), cut).where(
            F.floor(F.col("rank") * 2 ** (STEP * (step - 1))).cast("long") == F.col("part"))
        sums = inside.groupBy("of", at.alias("at")).agg(F.sum("size").alias("size"), F.first("need").alias("need"))
        reached = sums.withColumn("before", F.coalesce(F.sum("size").over(run), F.lit(0))).where("before <= need")
        cut = saved(reached.groupBy(F.col("of").alias("source")).agg(F.max_by(F.struct(
            F.col("at").alias("part"), (F.col("need") - F.col("before")).alias("need")), "at").alias("cut"))
            .select("source", "cut.*"), "cuts")
    inside = planned(ranked.where("rank is not null"), cut).where(
        F.floor(F.col("rank") * 2 ** (STEP * STEPS)).cast("long") == F.col("part"))
    order = Window.partitionBy("of").orderBy("rank", "tie").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    last = (inside.where(F.col("before") + F.col("size") / 2 <= F.col("need")).groupBy(F.col("of").alias("last_of"))
            .agg(F.max(F.struct("rank", "tie")).alias("last")))
    cut = (cut.join(last, F.col("source").eqNullSafe(F.col("last_of")), "left")
           .select(F.col("source").alias("cut_of"), "part", "last"))
    plan = saved(plan.join(cut, F.col("source").eqNullSafe(F.col("cut_of")), "left").drop("cut_of"), "plan")
    further = (F.floor(rank * 2 ** (STEP * STEPS)) < F.col("part")) | (F.struct(rank.alias("rank"), "tie") <= F.col("last"))
    return planned(_document(docs, document_weight, seed), plan).select(
        "row", "size", "source_size", "target",
        (certain + F.when(F.coalesce(further, F.lit(False)) & rank.isNotNull(), 1).otherwise(0)).cast("int").alias("copies"))
