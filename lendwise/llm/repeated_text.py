"""Removing long strings that repeat across documents, by distributed prefix doubling.

Two strings of length 2h are equal when their halves are, so naming all strings
of length h names those of length 2h by pairs of names at offset h.  Doubling
stops past the threshold, and a position whose string is unique is out of the
race: everything longer that begins there is unique too.

Up to 16 bytes the names are computed where the text lies.  Of the 16-byte
strings in each window of threshold length only the one with the smallest name
is chosen, and doubled to the side where the window holds more; equal windows choose
alike, so a window whose choice is unique is unique.  Consecutive windows with one
choice form a segment.  Spark then brings equal names together, packed by range, in three rounds:

1. the chosen strings, to drop those found in one document only;
2. whole segments, which settles all windows of passages copied with their
   surroundings, and the chosen strings that have several surroundings;
3. single windows of those, where a string continues differently in different documents.

Every round needs only the smallest and the largest value of each name, so a string
that most documents hold costs each part of the corpus two entries.

Texts are compared as UTF-8 bytes, and matches never cross documents.  A null
text is empty, and texts shorter than the threshold keep everything.  Rows
repeated with one doc_id are one document, so they do not remove each other's
text.  A null doc_id counts as larger than all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.blocks import deliver, delivered, in_blocks

#: Length of the strings that choose, and of the strings to remove.
CHOSEN = 16
LENGTH = 50

#: Window starts handled at a time, and the bits that number them.
STRETCH = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)

#: Bytes of short texts that are handled together.
JOINED = 1 << 17

#: Names gathered before they leave a task, and names that one task sorts.
GATHERED = 1_000_000
SORTED = 500_000

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_LAST = np.iinfo(np.int64).max
_PACKED = "range long, block long, names binary, values binary"
_ANSWER = "block long, names binary, lows binary"


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of two names in a row."""
    total = (a * _A) ^ (b + _B)
    total = (total ^ (total >> np.uint64(32))) * _B
    total = (total ^ (total >> np.uint64(29))) * _A
    return total ^ (total >> np.uint64(32))


class Segments(NamedTuple):
    """Runs of windows with one chosen string, and the names of all 16-byte strings."""

    first: np.ndarray
    last: np.ndarray
    chosen: np.ndarray
    whole: np.ndarray
    strings: np.ndarray

    @property
    def windows(self) -> np.ndarray:
        """The names of all windows."""
        return window_names(self.strings, np.arange(self.strings.size + CHOSEN - LENGTH))


def window_names(strings: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The names of the windows at some places, from those of the 16-byte strings."""
    later = places + LENGTH - 2 * CHOSEN
    return _pair(_pair(strings[places], strings[places + CHOSEN]), _pair(strings[later], strings[later + CHOSEN]))


def segments(data: np.ndarray, ends: np.ndarray | None = None) -> Segments:
    """The segments of up to STRETCH windows of bytes; none holds a window across one of the ``ends``."""
    names, length = data.astype(np.uint64), 1
    while length < 8:
        names = (names[:-length] << np.uint64(8 * length)) | names[length:]
        length *= 2
    strings = _pair(names[:-8], names[8:])
    least = (strings & ~_PLACE) | np.arange(strings.size, dtype=np.uint64)
    reach, width = 1, LENGTH - CHOSEN + 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & _PLACE).astype(np.int64)
    before = np.arange(place.size) < place - CHOSEN
    place -= CHOSEN * before
    choice = 2 * place + before
    if ends is not None:
        across = (ends[:, None] - np.arange(1, LENGTH)).ravel()
        choice[across[(across >= 0) & (across < place.size)]] = -1
    first = np.flatnonzero(np.diff(choice, prepend=-2))
    last = np.append(first[1:], place.size) - 1
    inside = choice[first] >= 0
    first, last = first[inside], last[inside]
    place = place[first]
    shape = ((last - first) * LENGTH + place - first).astype(np.uint64)
    return Segments(first, last, _pair(strings[place], strings[place + CHOSEN]),
                    _pair(_pair(window_names(strings, first), window_names(strings, last)), shape), strings)


def _stretches(text: str | None, ends: np.ndarray | None = None) -> Iterator[tuple[int, Segments]]:
    """The segments of a text, or of texts with these ends, with the byte at which each stretch begins."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    for begin in range(0, data.size - LENGTH + 1, STRETCH):
        yield begin, segments(data[begin:begin + STRETCH + LENGTH - 1], None if ends is None else ends - begin)


class _Texts(NamedTuple):
    """Neighbouring documents of one block with their texts joined."""

    block: int
    ids: pa.Array
    text: str
    ends: np.ndarray

    def stretches(self) -> Iterator[tuple[int, Segments]]:
        return _stretches(self.text, self.ends)

    def docs(self, places: np.ndarray) -> np.ndarray:
        """The doc_id at each byte; a missing one is the largest."""
        return self.ids.fill_null(_LAST).to_numpy()[np.searchsorted(self.ends, places, "right")]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[_Texts]:
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks, texts = batch["block"].to_numpy(), batch["text"].fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(ends // JOINED) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            yield _Texts(int(blocks[a]), batch["doc_id"].slice(a, b - a), "".join(texts.slice(a, b - a).to_pylist()),
                         ends[a:b] - (ends[a - 1] if a else 0))


class _Answers:
    """What a round found for the names of a block: those with several values, and the smallest of these."""

    def __init__(self, folder: str, block: int):
        table = delivered(folder, block, ["names", "lows"])
        names, lows = (np.frombuffer(b"".join(table[c].to_pylist()), kind)
                       for c, kind in (("names", np.uint64), ("lows", np.int64)))
        order = np.argsort(names)
        self.names, self.lows = names[order], lows[order]

    def find(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each name has several values, and the smallest one."""
        if not self.names.size:
            return np.zeros(names.size, bool), np.full(names.size, _LAST)
        place = np.minimum(np.searchsorted(self.names, names), self.names.size - 1)
        known = self.names[place] == names
        return known, np.where(known, self.lows[place], _LAST)


def _planes(values: np.ndarray) -> bytes:
    """The values byte by byte, first bytes first: the many zeros of ids then compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(planes: bytes) -> bytes:
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.tobytes()


def _extremes(names: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The order that sorts the names, where each begins in it, and its smallest and largest value."""
    order = np.argsort(names)
    ordered = names[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    values = values[order]
    return order, begins, np.minimum.reduceat(values, begins), np.maximum.reduceat(values, begins)


def _packed(block: int, ranges: int, parts: list) -> pa.RecordBatch:
    """The names of a block with their smallest and, if it differs, largest value, cut into ranges of names."""
    names, values = (np.concatenate(x) for x in zip(*parts))
    order, begins, low, high = _extremes(names, values)
    counts = 1 + (low != high)
    names, values = np.repeat(names[order[begins]], counts), np.repeat(low, counts)
    values[np.cumsum(counts) - 1] = high
    which = (names >> np.uint64(32)).astype(np.int64) * ranges >> 32
    cuts = np.searchsorted(which, np.arange(ranges + 1))
    rows = [(r, block, names[a:b].tobytes(), _planes(values[a:b]))
            for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64()] * 2 + [pa.binary()] * 2)],
        ["range", "block", "names", "values"])


def _gather(ranges: int, folders: list[str], choose: Callable):
    """Task code that sends the names and values that ``choose`` picks from the texts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers, parts, size = None, [], [], 0
        for texts in _joined(batches):
            if texts.block != block or size > GATHERED:
                if size:
                    yield _packed(block, ranges, parts)
                if texts.block != block:
                    block, answers = texts.block, [_Answers(f, texts.block) for f in folders]
                parts, size = [], 0
            for begin, found in texts.stretches():
                names, values = choose(found, lambda places: texts.docs(begin + places), *answers)
                if names.size:
                    parts.append((names, values))
                    size += names.size
        if size:
            yield _packed(block, ranges, parts)
    return gather


def _sort(table: pa.Table) -> pa.Table:
    """Sort one range of names and tell each block about those with several values."""
    packed = table["names"].to_pylist()
    sizes = [len(x) // 8 for x in packed]
    names = np.frombuffer(b"".join(packed), np.uint64)
    values = np.frombuffer(b"".join(map(_from_planes, table["values"].to_pylist())), np.int64)
    order, begins, low, high = _extremes(names, values)
    counts = np.diff(begins, append=names.size)
    keep, lows = np.empty(names.size, bool), np.empty(names.size, np.int64)
    keep[order], lows[order] = np.repeat(low != high, counts), np.repeat(low, counts)
    ends = np.cumsum(sizes)
    rows = []
    for block, begin, end in zip(table["block"].to_pylist(), ends - sizes, ends):
        if (own := keep[begin:end]).any():
            rows.append((block, *(x[begin:end][own].tobytes() for x in (names, lows))))
    return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in
                     enumerate([pa.int64()] + [pa.binary()] * 2)], ["block", "names", "lows"])


def _chosen_strings(found: Segments, docs: Callable) -> tuple[np.ndarray, np.ndarray]:
    return found.chosen, docs(found.first)


def _whole_segments(found: Segments, docs: Callable, strings: _Answers) -> tuple[np.ndarray, np.ndarray]:
    """Segments with their documents, and chosen strings with their segments."""
    known, _ = strings.find(found.chosen)
    whole = found.whole[known]
    return (np.concatenate([whole, found.chosen[known]]),
            np.concatenate([docs(found.first[known]), whole.view(np.int64)]))


def _within(found: Segments, some: np.ndarray) -> np.ndarray:
    """The windows of the segments marked in ``some``."""
    counts = (found.last - found.first + 1)[some]
    ends = np.cumsum(counts)
    return np.repeat(found.first[some] - ends + counts, counts) + np.arange(counts.sum())


def _open_windows(found: Segments, docs: Callable, wholes: _Answers) -> tuple[np.ndarray, np.ndarray]:
    """Windows of segments that are the first of their kind but share their chosen string."""
    several, _ = wholes.find(found.chosen)
    several[several] = wholes.find(found.whole[several])[1] >= docs(found.first[several])
    places = _within(found, several)
    return window_names(found.strings, places), docs(places)


def _report(wholes_folder: str, windows_folder: str):
    """Task code that removes the repeated bytes of each document."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, wholes, windows = None, None, None
        for texts in _joined(batches):
            if texts.block != block:
                block = texts.block
                wholes, windows = _Answers(wholes_folder, block), _Answers(windows_folder, block)
            data = np.frombuffer(texts.text.encode("utf-8", "replace"), np.uint8)
            steps = np.zeros(data.size + 1, np.int64)
            for begin, found in texts.stretches():
                copied = wholes.find(found.whole)[1] < texts.docs(begin + found.first)
                unsure = ~copied
                unsure[unsure] = wholes.find(found.chosen[unsure])[0]
                unsure = _within(found, unsure)
                open_copies = windows.find(window_names(found.strings, unsure))[1] < texts.docs(begin + unsure)
                starts = begin + np.concatenate([_within(found, copied), unsure[open_copies]])
                steps[starts] += 1
                steps[starts + LENGTH] -= 1
            removed = np.cumsum(steps[:-1]) > 0
            begins = np.concatenate([[0], texts.ends[:-1]])
            runs = np.diff(removed, prepend=False) & removed
            inner = begins[begins < data.size]
            runs[inner] = removed[inner]
            gone, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], texts.ends])])
                           for x in (removed, runs))
            kept = [hashlib.sha256(data[a:b][~removed[a:b]] if n else data[a:b]).hexdigest()
                    for a, b, n in zip(begins.tolist(), texts.ends.tolist(), gone.tolist())]
            yield pa.RecordBatch.from_arrays(
                [texts.ids, *(pa.array(x, pa.int64()) for x in (texts.ends - begins, gone, spans)), pa.array(kept)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return report


def repeated_text(docs: DataFrame) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that begin in an earlier one.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and
    kept_sha256, the checksum of the remaining bytes.  Documents are earlier by
    doc_id, and strings are judged on the texts as given.
    """
    texts = in_blocks(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = total // (CHOSEN * SORTED) + 1

    def compared(choose: Callable, *folders: str) -> str:
        sent = texts.select("block", "doc_id", "text").mapInArrow(_gather(ranges, list(folders), choose), _PACKED)
        return deliver(sent.groupBy("range").applyInArrow(_sort, _ANSWER), texts, "repeated-names")

    strings = compared(_chosen_strings)
    wholes = compared(_whole_segments, strings)
    windows = compared(_open_windows, wholes)
    return texts.select("block", "doc_id", "text").mapInArrow(
        _report(wholes, windows),
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
