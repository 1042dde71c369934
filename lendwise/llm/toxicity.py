"""Toxicity scores for texts that may hide their words.

Writers disguise words with look-alike symbols ("1d10t"), letters set apart
("i d i o t"), marks inside ("id.iot") and repetition ("idiooot").  Such a spelling is a noisy copy of
the word meant: every character opens the letters it may stand for, and the
Viterbi path through this lattice that is likeliest under a character language
model of the corpus restores the word.  The score then rests on restored words.

Words, and their first letters, that labelled toxic documents hold far more
often than others are the evidence.  The few strongest in a document are
summed and turned into a probability on labelled documents that were not counted.
A null or empty text has no evidence.  Repeated rows are scored alike, and an
unlabelled corpus scores 0 throughout.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of the language model: a to z and those of Latin-1; 0 is a word's edge.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SIZE = 64
_INDEX = {letter: i for i, letter in enumerate(LETTERS, 1)}
_BY_CODE = np.zeros(256, np.int64)
_BY_CODE[[ord(letter) for letter in LETTERS]] = range(1, len(LETTERS) + 1)

#: Letters that a symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
              "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "¡": "i"}

#: Costs, in nats, of a look-alike, of dropping a symbol, and of dropping a repeated letter.
SUBSTITUTED, DROPPED, REPEATED = 1.0, 6.0, 0.5

_APART = re.compile(r"(?<![^\W_])[^\W_](?:[ .\-_*/][^\W_]){2,}(?![^\W_])")
_WORDS = re.compile(r"[^\W\d_]+")
_ODD = re.compile(r"(.)\1\1|([a-zß-ÿ])\2|[a-zß-ÿ][^\w\s][a-zß-ÿ]")
_EDGES = ".,;:?!\"'()[]{}<>*#%&$-_=~`/\\|"

#: Leading letters of a word that count as evidence for its other forms.
STEM = 5

#: Standard errors taken off the log odds of a feature, so that chance finds weigh nothing.
DOUBT = 2.5

#: Features of a text that count; all of them would let long texts gather weak
#: evidence until they pass for toxic.
STRONGEST = 3

#: Tokens whose reading a task remembers; this only bounds memory.
REMEMBERED = 300_000


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter triples in the texts of a task."""
    total = np.zeros(SIZE ** 3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            codes = np.frombuffer((text.as_py() or "").lower().encode("utf-32-le", "replace"), np.uint32)
            letters = np.concatenate([[0, 0], np.where(codes < 256, _BY_CODE[codes & 255], 0), [0]])
            triples = (letters[:-2] * SIZE + letters[1:-1]) * SIZE + letters[2:]
            if triples.size > SIZE ** 2:
                total += np.bincount(triples, minlength=total.size)
            else:
                np.add.at(total, triples, 1)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["triple", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Costs -log P(c | a, b) of all letter triples, counted over all documents.

    Its size is fixed by the alphabet: 64^3 numbers.
    """
    counts = np.zeros(SIZE ** 3)
    for row in (docs.select("text").mapInArrow(_trigrams, "triple long, n long")
                .groupBy("triple").agg(F.sum("n").alias("n")).collect()):
        counts[row.triple] = row.n
    counts = counts.reshape(SIZE, SIZE, SIZE)
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + SIZE)
    two = (counts.sum(0) + 5 * one) / (counts.sum((0, 2))[:, None] + 5)
    return -np.log((counts + 5 * two) / (counts.sum(2)[:, :, None] + 5)).astype(np.float32)


def restore(written_form: str, costs: np.ndarray) -> str:
    """The likeliest words behind a disguised spelling, parted by spaces."""
    paths = {(0, 0): (0.0, "")}
    before = ""
    for char in written_form:
        if char in _INDEX:
            options = [(char, 0.0)] + [("", REPEATED)] * (char == before)
        elif char in LOOKALIKES:
            options = [(letter, SUBSTITUTED) for letter in LOOKALIKES[char]] + [("", DROPPED)]
        elif char.isalpha():
            options = [(char, 0.0)]
        else:
            options = [("", 0.0), (" ", 0.0)]
        before = char
        reached: dict = {}
        for (a, b), (cost, text) in paths.items():
            for letter, price in options:
                if letter:
                    c = _INDEX.get(letter, 0)
                    state, total = (b, c), cost + price + float(costs[a, b, c])
                else:
                    state, total = (a, b), cost + price
                if state not in reached or total < reached[state][0]:
                    reached[state] = total, text + letter
        paths = reached
    return min((cost + float(costs[a, b, 0]), text) for (a, b), (cost, text) in paths.items())[1]


def token_words(token: str, costs: np.ndarray) -> list[str]:
    """The words that a lower-case token between spaces stands for."""
    core = token.strip(_EDGES)
    odd = _ODD.search(core)
    if core.isalpha() and not odd:
        return [core]
    words = _WORDS.findall(core)
    if words and (odd or any(c in LOOKALIKES for c in token)):
        words += restore(core, costs).split()
        if core != token:
            words += restore(token, costs).split()
    return words


def _features(words: Iterable[str]) -> set[str]:
    return {f for word in words for f in (word, word[:STEM] + "-")}


class Reader:
    """Finds features in texts, reading each distinct token once."""

    def __init__(self, costs: np.ndarray, wanted: set[str] | None = None):
        self._costs, self._wanted, self._known = costs, wanted, {}

    def _read(self, token: str) -> tuple[str, ...]:
        found = _features(token_words(token, self._costs))
        return tuple(found if self._wanted is None else found & self._wanted)

    def features(self, text: str) -> set[str]:
        text = text.lower()
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        found: set[str] = set()
        for token in set(text.split()):
            if (features := known.get(token)) is None:
                features = known[token] = self._read(token)
            if features:
                found.update(features)
        for spaced in _APART.findall(text):
            features = _features(restore(spaced, self._costs).split())
            found |= features if self._wanted is None else features & self._wanted
        return found


def _count(costs: np.ndarray):
    """Task code that counts the labelled documents holding each feature."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, totals = Reader(costs), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                totals[toxic].update(reader.features(text.as_py() or ""))
        names = list(totals[0] | totals[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string())] + [pa.array([t[n] for n in names], pa.int64()) for t in totals],
            ["feature", "clean", "toxic"])
    return count


def _weigh(costs: np.ndarray, weights: dict[str, float]):
    """Task code that sums the strongest evidence in each text."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(costs, set(weights))
        for batch in batches:
            found = [sum(nlargest(STRONGEST, (weights[f] for f in reader.features(text.as_py() or ""))))
                     for text in batch["text"]]
            rest = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([batch[name] for name in rest] + [pa.array(found, pa.float64())],
                                             rest + ["evidence"])
    return weigh


def _calibrated(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labelled evidence, by Newton's method."""
    rows = np.stack([evidence, np.ones(evidence.size)], 1)
    fitted = np.array([0.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-rows @ fitted))
        slope = rows.T @ (toxic - chance) - 0.01 * fitted
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.01 * np.eye(2)
        fitted = fitted + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return max(0.0, float(fitted[0])), float(fitted[1])


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> DataFrame:
    """doc_id and score, between 0 and 1, of every document.

    ``labels`` (doc_id, toxic) are the rows to learn from.  At most
    ``labelled_rows`` of them, chosen by a hash of doc_id, are used: three
    quarters to weigh the features, and the rest to turn evidence into a
    probability.  Only features of several labelled toxic documents get a
    weight, so their number is bounded by the sample.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order: Column = F.xxhash64("doc_id")
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"),
                      (F.pmod(order, F.lit(4)) == 0).alias("calibrates"))
              .orderBy(F.xxhash64("labelled"), "labelled").limit(labelled_rows))
    learned = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    costs = letter_model(texts)
    totals = {bool(r.toxic): r["count"] for r in
              sample.where("NOT calibrates").groupBy("toxic").count().collect()}
    toxic, clean = (totals.get(x, 0) + 1.0 for x in (True, False))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    counted = (learned.where("NOT calibrates").select("text", "toxic")
               .mapInArrow(_count(costs), "feature string, clean long, toxic long")
               .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    telling = counted.select("feature", (odds - DOUBT * doubt).alias("weight")).where("weight > 0.8")
    weights = {r.feature: r.weight for r in telling.collect()}
    rows = (learned.where("calibrates").select("text", "toxic")
            .mapInArrow(_weigh(costs, weights), "toxic int, evidence double").collect())
    slope, offset = _calibrated(np.array([r.evidence for r in rows], float),
                                np.array([r.toxic for r in rows], float)) if rows else (1.0, -math.inf)
    value = 1 / (1 + F.exp(-(F.col("evidence") * slope + F.lit(max(offset, -700.0)))))
    return (texts.mapInArrow(_weigh(costs, weights), "doc_id long, evidence double")
            .select("doc_id", value.alias("score")))
