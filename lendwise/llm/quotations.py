"""Rebuilding conversations from the quotations in their messages.

A reply quotes earlier messages in lines that begin with one ">" for each level
of quoting.  Consecutive lines of one level are a passage.  Every passage is
normalised and hashed sentence by sentence, whatever its line breaks, and line
by line, for lists and verses.  Each hash is joined to the latest earlier message of
the conversation that wrote the same itself.  A message replies to the one that
it quotes at the lowest level; among several, to the one with the most quoted
sentences and lines, then to the latest.  Following the links up to the message that
quotes nothing gives the thread, in which a reply always comes after what it answers.

Passages count as equal when their letters match in lower case with white space
collapsed.  A null text has no passages.  Messages without a turn, and quotations
whose source is missing or comes later, link to nothing, so their message
begins a thread of its own.  Repeated rows are returned as often as they occur.
Roles and other columns stay as they are.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.work import written

_MARKS = r"^((?:[ \t]*>)*)"

#: Turns among which one task looks for the writer of a passage.
STRETCH = 4096


def quote_level(line: Column) -> Column:
    """Number of ">" marks, which may be spaced, that begin the line."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), r"[^>]", ""))


def normalised(line: Column) -> Column:
    """The line without quote marks, in lower case, with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def own_text(text: Column) -> Column:
    """The text without its quoted lines."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: quote_level(line) == 0)
    return F.trim(F.array_join(lines, "\n"))


def passages(text: Column) -> Column:
    """The sentences and the lines of a text, each with its level and normalised."""
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.struct(
        quote_level(line).alias("level"), normalised(line).alias("words")))
    # A line goes on with the passage of the line before it, unless that one is blank.
    before = F.concat(F.array(F.lit(-1)), F.transform(
        lines, lambda line: F.when(line.words == "", -1).otherwise(line.level)))
    joined = F.array_join(F.zip_with(lines, before, lambda line, level: F.concat(
        F.when(line.level == level, " ").otherwise(F.concat(F.lit("\n"), line.level, F.lit(">"))), line.words)), "")
    sentences = F.flatten(F.transform(F.split(joined, "\n"), lambda passage: F.transform(
        F.split(F.regexp_replace(passage, r"^\d+>", ""), r"(?<=[.!?]) "),
        lambda words: F.struct(F.regexp_extract(passage, r"^\d+", 0).try_cast("int").alias("level"),
                               words.alias("words")))))
    return F.concat(sentences, lines)


def _spoken(messages: DataFrame) -> DataFrame:
    """Each hash of a message once: whether the message wrote it itself, and the level at which it quotes it."""
    found = (messages.select("conv_id", "turn", F.explode(passages(F.col("text"))).alias("passage"))
             .select("conv_id", "turn", "passage.level", "passage.words").where("words != ''"))
    return (found.groupBy("conv_id", F.xxhash64("words").alias("a"), F.xxhash64(F.lit(1), "words").alias("b"), "turn")
            .agg(F.max(F.when(F.col("level") == 0, F.col("turn"))).alias("wrote"),
                 F.min(F.when(F.col("level") > 0, F.col("level"))).alias("level")))


def reply_links(messages: DataFrame) -> DataFrame:
    """conv_id, turn and parent_turn of every message that quotes an earlier one.

    The latest earlier writer of a passage is looked up within a stretch of turns, and
    then among the latest writers of earlier stretches, so that no task gets all
    messages of a long conversation that share a phrase.
    """
    spoken = written(_spoken(messages.where("turn IS NOT NULL"))
                     .withColumn("stretch", F.floor(F.col("turn") / STRETCH)), "message-passages")
    phrase = ["conv_id", "a", "b"]
    latest = F.max("wrote").over(Window.partitionBy(*phrase, "stretch").orderBy("turn")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (spoken.groupBy(*phrase, "stretch").agg(F.max("wrote").alias("wrote"))
               .select(*phrase, "stretch", F.max("wrote").over(
                   Window.partitionBy(*phrase).orderBy("stretch")
                   .rowsBetween(Window.unboundedPreceding, -1)).alias("long_ago")).where("long_ago IS NOT NULL"))
    quoted = (spoken.withColumn("latest", latest).where("level IS NOT NULL")
              .join(earlier, [*phrase, "stretch"], "left")
              .withColumn("parent_turn", F.coalesce("latest", "long_ago")).where("parent_turn IS NOT NULL"))
    return (quoted.groupBy("conv_id", "turn", "parent_turn")
            .agg(F.min("level").alias("level"), F.count(F.lit(1)).alias("passages"))
            .groupBy("conv_id", "turn")
            .agg(F.max(F.struct(-F.col("level"), "passages", "parent_turn")).alias("best"))
            .select("conv_id", "turn", "best.parent_turn"))


def _threads(links: DataFrame) -> DataFrame:
    """For each linked message the thread's first turn and the number of replies up to it.

    Each round doubles the distance that a message looks up its chain.  Messages that
    have reached the first turn of their thread are settled and only looked up by others.
    """
    moving = known = written(links.select("conv_id", "turn", F.col("parent_turn").alias("top"),
                                          F.lit(1).cast("long").alias("depth")), "reply-chains")
    settled = None
    while True:
        above = known.select(F.col("conv_id").alias("c"), F.col("turn").alias("t"),
                             F.col("top").alias("next_top"), F.col("depth").alias("more"))
        longer = moving.join(above, (F.col("conv_id") == F.col("c")) & (F.col("top") == F.col("t")), "left")
        longer = written(longer.select("conv_id", "turn", F.coalesce("next_top", "top").alias("top"),
                                       (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                       F.col("more").isNotNull().alias("moved")), "reply-chains")
        arrived, moving = [longer.where(F.col("moved") == moved).drop("moved") for moved in (False, True)]
        settled = arrived if settled is None else settled.union(arrived)
        if moving.isEmpty():
            return settled
        known = settled.union(moving)


def link_quotations(messages: DataFrame) -> DataFrame:
    """The messages in reply order, without quotations.

    Returns conv_id, thread (the turn that began it), depth (replies up to
    there), turn, parent_turn, role and text, sorted by conversation, thread,
    depth and turn.
    """
    links = written(reply_links(messages), "reply-links")
    placed = links.join(_threads(links), ["conv_id", "turn"]).select(
        F.col("conv_id").alias("c"), F.col("turn").alias("t"), "parent_turn", "top", "depth")
    rows = messages.select("conv_id", "turn", "role", own_text(F.col("text")).alias("text"))
    return (rows.join(placed, (F.col("conv_id") == F.col("c")) & (F.col("turn") == F.col("t")), "left")
            .select("conv_id", F.coalesce("top", "turn").alias("thread"),
                    F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "turn", "parent_turn",
                    "role", "text")
            .orderBy("conv_id", "thread", "depth", "turn"))
