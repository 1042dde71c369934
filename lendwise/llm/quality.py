"""A quality classifier: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of character n-grams.
Characters rather than words, because most words of a web corpus are too rare
to count and junk shows in how its characters follow each other.  The counts are
tables: continuation counts, history totals and discounts are aggregations, and
the probabilities of all n-grams that the documents hold come from joining them
order by order.  Each block of documents then receives the probabilities of its
own n-grams and sums them per document.

A document is kept when its perplexity is at most that of nearly all trusted
documents of its language.  A fifth of the trusted documents only sets these
limits: the model knows the texts that it counted too well to judge by them.  Short texts vary more, so every text is averaged
with a stretch of typical text first.  Languages without trusted documents, and
a null language, use the limit of all trusted documents together.  A null or
empty text has typical perplexity and is kept.  Without any trusted text nothing
can be judged, and everything is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.blocks import deliver, delivered, in_blocks
from lendwise.llm.work import written

#: Characters in an n-gram, and bits that a character takes in its number.
ORDER = 5
BITS = 12

#: Characters tallied at a time.
TALLIED = 1_500_000


def ngrams(text: str) -> np.ndarray:
    """For each character the number of the n-gram that ends with it.

    A text begins after ORDER - 1 characters numbered 0.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.concatenate([np.zeros(ORDER - 1, np.int64), codes % ((1 << BITS) - 1) + 1])
    total = codes[:codes.size - ORDER + 1]
    for i in range(1, ORDER):
        total = (total << BITS) + codes[i:codes.size - ORDER + 1 + i]
    return total


def _tally(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes with their summed counts."""
    order = np.argsort(codes)
    codes = codes[order]
    begins = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[begins], np.add.reduceat(counts[order], begins)


class _Tally:
    """Distinct n-grams of a block and how often trusted texts hold them."""

    def __init__(self):
        self._parts, self._size = [], 0

    def add(self, codes: np.ndarray, trusted: bool) -> None:
        self._parts.append((codes, np.full(codes.size, int(trusted))))
        self._size += codes.size
        if self._size > TALLIED:
            self._parts = [self.result()]
            self._size = self._parts[0][0].size // 2

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        return _tally(*(np.concatenate(x) for x in zip(*self._parts)))


def _count(trusted_folder: str):
    """Task code that lists the n-grams of each block with their trusted counts."""
    def rows(block: int, tally: _Tally) -> pa.RecordBatch:
        codes, counts = tally.result()
        return pa.RecordBatch.from_arrays([pa.array(np.full(codes.size, block)), pa.array(codes),
                                           pa.array(counts)], ["block", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, tally, trusted = None, None, set()
        for batch in batches:
            for this, doc_id, text in zip(batch["block"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"]):
                if this != block:
                    if tally:
                        yield rows(block, tally)
                    trusted = set(delivered(trusted_folder, this, ["doc_id"])["doc_id"].to_pylist())
                    block, tally = this, None
                if text := text.as_py():
                    tally = tally or _Tally()
                    tally.add(ngrams(text), doc_id in trusted)
        if tally:
            yield rows(block, tally)
    return count


def _score(folder: str):
    """Task code that sums the costs of each document's n-grams."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, grams, costs = None, None, None
        for batch in batches:
            totals, lengths = [], []
            for this, text in zip(batch["block"].to_pylist(), batch["text"]):
                text = text.as_py()
                if not text:
                    totals.append(0.0), lengths.append(0)
                    continue
                if this != block:
                    table = delivered(folder, this, ["gram", "cost"])
                    order = np.argsort(table["gram"].to_numpy())
                    block, grams, costs = this, table["gram"].to_numpy()[order], table["cost"].to_numpy()[order]
                # Sorted questions walk through the sorted answers once.
                totals.append(float(costs[np.searchsorted(grams, np.sort(ngrams(text)))].sum()))
                lengths.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array(totals, pa.float64()), pa.array(lengths, pa.int64())],
                ["doc_id", "lang", "cost", "chars"])
    return score


def _suffix(order: int):
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))


def ngram_costs(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """gram and cost, -log P(last character | the others), for each n-gram of ``wanted``.

    ``counts`` has each trusted n-gram and its count n.  Shorter n-grams count
    the distinct characters before them, as Kneser-Ney smoothing asks.
    """
    tables = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = written(tables[order + 1].groupBy(_suffix(order).alias("gram"))
                                .agg(F.count(F.lit(1)).alias("n")), "ngram-counts")
    chars = max(1, tables[1].count())
    known = None
    for order in range(1, ORDER + 1):
        grams = tables[order]
        seen = grams.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
        one, two, three, four = (x or 0 for x in seen)
        part = one / (one + 2 * two) if one else 0.5
        off = [max(0.05, i - (i + 1) * part * more / less) if less else 0.5 * i
               for i, less, more in ((1, one, two), (2, two, three), (3, three, four))]
        discount = F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2])
        grams = grams.select("gram", "n", discount.alias("discount"))
        history = F.shiftright("gram", BITS)
        histories = (grams.groupBy(history.alias("history"))
                     .agg(F.sum("n").alias("total"), F.sum("discount").alias("kept_back")))
        needed = wanted.select(_suffix(order).alias("gram")).distinct()
        found = (needed.withColumn("history", history).join(grams, "gram", "left")
                 .join(histories, "history", "left"))
        if known is None:
            found = found.withColumn("shorter", F.lit(1.0 / chars))
        else:
            found = (found.withColumn("tail", _suffix(order - 1))
                     .join(known.select(F.col("gram").alias("tail"), F.col("p").alias("shorter")), "tail"))
        own = F.coalesce((F.col("n") - F.col("discount")) / F.col("total"), F.lit(0.0))
        left = F.coalesce(F.col("kept_back") / F.col("total"), F.lit(1.0))
        known = written(found.select("gram", (own + left * F.col("shorter")).alias("p")), "ngram-probabilities")
    return known.select("gram", (-F.log("p")).cast("float").alias("cost"))


def score_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, margin: float = 1.2,
                  typical_chars: int = 200) -> DataFrame:
    """One row per document: doc_id, lang, perplexity, limit and kept.

    ``trusted`` holds the doc_id of documents known to be good.  The limit is the
    ``quantile`` of perplexities among those not counted, by language, times ``margin``.
    """
    texts = in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text"))
    good = (trusted.select(F.col("doc_id").alias("good")).distinct()
            .withColumn("judges", F.pmod(F.xxhash64("good"), F.lit(5)) == 0))
    counted = good.where("NOT judges")
    folder = deliver(texts.select("block", "doc_id").join(counted, F.col("doc_id") == F.col("good"))
                     .select("block", "doc_id"), texts, "trusted-documents")
    held = written(texts.select("block", "doc_id", "text")
                   .mapInArrow(_count(folder), "block long, gram long, n long"), "block-ngrams")
    grams = written(held.groupBy("gram").agg(F.sum("n").alias("n")), "ngram-counts")
    costs = ngram_costs(grams.where("n > 0"), grams.select("gram"))
    answers = deliver(held.select("block", "gram").join(costs, "gram"), texts, "ngram-costs")
    scored = written(texts.mapInArrow(_score(answers), "doc_id long, lang string, cost double, chars long")
                     .join(good, F.col("doc_id") == F.col("good"), "left"), "text-costs")
    typical = scored.where("judges").agg(F.sum("cost") / F.nullif(F.sum("chars"), F.lit(0))).first()[0]
    typical = typical or 0.0
    scored = scored.withColumn("perplexity", F.exp((F.col("cost") + typical * typical_chars)
                                                   / (F.col("chars") + typical_chars)))
    high = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * margin
    good_ones = scored.where("judges")
    overall = good_ones.agg(high).first()[0]
    limits = good_ones.where("lang IS NOT NULL").groupBy(F.col("lang").alias("of")).agg(high.alias("own_limit"))
    limit = F.coalesce("own_limit", F.lit(overall if overall is not None else float("inf")))
    return (scored.join(limits, F.col("lang") == F.col("of"), "left")
            .select("doc_id", "lang", "perplexity", limit.alias("limit"),
                    (F.col("perplexity") <= limit).alias("kept")))
