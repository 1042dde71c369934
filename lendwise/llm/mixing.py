"""Mixing sources to target weights along a curriculum that changes over time.

Every source has a target number of words and a weight that moves linearly
from a start to an end value while training runs from 0 to 1.  The integral of
that schedule is the source's cumulative demand; inverting it at the words
already supplied gives each document its position in training.  Sorting by
position mixes the sources in the wanted, changing proportions.

Words are runs of characters other than space and the control characters tab
to carriage return.  A null text has none, and a null source is a source of its
own, ordered last.  A source is read in the order of a hash of doc_id; when its
target exceeds its size it is read again, and the last document read may be cut.
Documents without words, and all documents of an empty table, are taken 0 times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.work import written

WORD = r"[^\x20\x09-\x0D]+"

#: Parts into which the hash order of one source is cut, so that no task has to
#: number all the documents of a large source.
ORDER_PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: int) -> DataFrame:
    """One row per source: its size, weight and target number of words.

    ``share`` times all words are given out by weight.  No target exceeds
    ``max_repeats`` times its source; the excess goes to the others by weight.
    Targets are min(cap, level * weight) for the one level that spends it all.
    With the sources in the order in which they reach their caps, the level left
    after filling the first k rises to that value and falls after it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (rank % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    supply = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ((supply - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "weight",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def training_position(supplied: Column, target: Column, start: Column, end: Column) -> Column:
    """The time in [0, 1] by which a source's schedule has asked for ``supplied`` words.

    With the weight moving from ``start`` to ``end``, the demand by time t is
    target * (start * t + (end - start) * t^2 / 2) / ((start + end) / 2).
    """
    part = supplied / F.nullif(target, F.lit(0.0))
    return (start + end) * part / (start + F.sqrt(start * start + (end * end - start * start) * part))


def curriculum(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
               max_repeats: int = 2) -> DataFrame:
    """How much of each document the mix takes, and when.

    Every source starts with weight 1 and moves to its own weight, so training
    begins with an even mix and ends with the favoured sources.  Returns doc_id, source,
    size, source_size, target, taken (words, repeats counted) and positions, an
    array with the training position and the words of each copy taken.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                    .withColumn("order", F.xxhash64("doc_id"))
                    .withColumn("part", F.shiftright("order", 64 - ORDER_PARTS.bit_length() + 1)),
                    "mix-sizes")
    targets = source_targets(sizes, weights, share, max_repeats)
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    so_far = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(so_far), F.lit(0)))
    parts = parts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "part_start",
                "source_size", "weight", "target")
    within = (Window.partitionBy("source", "part").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sizes.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
              .withColumn("before", F.col("before") + F.col("part_start")))
    copies = []
    for repeat in range(max_repeats):
        supplied = F.col("before") + F.col("source_size") * repeat
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - supplied))
        copies.append(F.struct(
            F.when(words > 0, training_position(supplied, F.col("target"), F.lit(1.0), F.col("weight")))
            .alias("position"), words.cast("long").alias("words")))
    return (placed.withColumn("positions", F.filter(F.array(*copies), lambda c: c["words"] > 0))
            .withColumn("taken", F.aggregate("positions", F.lit(0).cast("long"),
                                             lambda total, c: total + c["words"]))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "positions"))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(words, 1, count.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for every copy taken, in training order.

    A copy that is cut keeps its first words.  The columns are those of ``docs``.  Rows that
    share a doc_id, or have none, each follow a plan of their own.
    """
    same = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), "source", "size")
    # Rows alike in id, source and size may take each other's plans, which are nearly always one.
    plans = (curriculum(docs, **options).where("taken > 0")
             .groupBy(same.alias("_mix_key")).agg(F.array_sort(F.collect_list("positions")).alias("_mix_plans")))
    sized = docs.withColumns({"_mix_size": word_count(F.col("text"))})
    key = F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.col("doc_id").isNull(), "source", "_mix_size")
    nth = F.row_number().over(Window.partitionBy("_mix_key").orderBy("_mix_size"))
    copy = F.col("_mix_copy")
    text = F.when(copy["words"] < F.col("_mix_size"), first_words(F.col("text"), copy["words"])).otherwise(F.col("text"))
    mixed = (sized.withColumn("_mix_key", key).join(plans.hint("merge"), "_mix_key")
             .withColumn("_mix_plan", F.get("_mix_plans", nth - 1)).drop("_mix_plans")
             .withColumn("_mix_copy", F.explode("_mix_plan")).withColumn("text", text))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.orderBy("_mix_copy.position", "doc_id").select(*docs.columns)
