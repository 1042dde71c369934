"""Encoding texts with a public tokenizer file, each distinct word once.

Tokenizers that split a text before merging never merge across a single space or line break
between two words, nor from a letter to the punctuation after it.  So a text's ids
are those of such pieces in a row, and a corpus has far fewer distinct pieces than words.
Many texts are looked up together, which costs one dictionary access per piece.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

#: Stands before a piece that follows the one before it without a space.
_CLOSE = "\0"

#: Punctuation at a word's end; the letters are some that every version of Unicode has.
_ENDING = re.compile(r"""[!-/:-@\[-`{-~](?<=[a-zA-ZÀ-ÖØ-öø-ɏЀ-ҁ一-鿿].)[!-/:-@\[-`{-~]*(?=[ \n]|\Z)""")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_DOUBLED = ("  ", " \n", "\n ", "\n\n")

#: Characters of texts encoded at a time, and pieces remembered; both only bound memory.
PIECE_CHARS = 1_000_000
REMEMBERED_PIECES = 600_000

#: New words encoded as one text.
ROW_WORDS = 1_000

#: How byte-level tokenizers write a space in their vocabulary.
SPACE_MARK = "\u0120"


class _Column:
    """An array that grows by doubling."""

    def __init__(self, kind: type):
        self.values, self.used = np.zeros(1024, kind), 0

    def add(self, more: np.ndarray) -> None:
        if self.used + more.size > self.values.size:
            larger = np.zeros(2 * (self.used + more.size), self.values.dtype)
            larger[:self.used] = self.values[:self.used]
            self.values = larger
        self.values[self.used:self.used + more.size] = more
        self.used += more.size


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        number = self[piece] = len(self)
        return number


def pieces(text: str, added: tuple[str, ...] = ()) -> Iterator[list[str]]:
    """The text's pieces, in lists of about PIECE_CHARS characters.

    Punctuation stays with its word where the text holds a token from ``added``, such as
    the name of a special one, which is found before the text is split.
    """
    plain = text.replace("\n", " ")
    if (len(text) <= PIECE_CHARS and plain.isprintable() and plain[:1] != " " != plain[-1:]
            and not any(pair in text for pair in _DOUBLED) and not any(token in text for token in added)):
        yield (_CLOSE + _ENDING.sub(r" \0\g<0>", text).replace("\n", " \n")).split(" ")
        return
    begin = 0
    while begin < len(text):
        cut = _SINGLE_SPACE.search(text, begin + PIECE_CHARS)
        end = cut.start() if cut else len(text)
        words = _SINGLE_SPACE.split(text[begin:end])
        # A word that itself begins with the mark gets its space written out.
        marked = [f"{_CLOSE} {w}" if w.startswith(_CLOSE) else w for w in words]
        if begin == 0:
            marked[0] = _CLOSE + words[0]
        yield marked
        begin = end + 1


class WordEncoder:
    """Encodes texts to the ids that the tokenizer gives them by itself."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = tuple(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._normalizer = self._tokenizer.normalizer
        content = json.loads(tokenizer_json)
        self._plain = Tokenizer.from_str(json.dumps({**content, "normalizer": None}))
        ending = content["model"].get("end_of_word_suffix")
        self._leading = not ending
        self._edges = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, bool)
        self._edges[[i for piece, i in self._tokenizer.get_vocab().items()
                     if (piece.endswith(ending) if ending else piece.startswith(SPACE_MARK))]] = True
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._starts, self._lengths, self._ids = _Column(np.int64), _Column(np.int64), _Column(np.uint32)

    def _normalized(self, words: list[str]) -> list[str] | None:
        """All words normalized at once, if each stays a word of its own and none names an added token."""
        text = " ".join(words)
        if text.count(" ") != len(words) - 1 or len(text.split()) != len(words):
            return None
        normal = self._normalizer.normalize_str(text)
        found = normal.split(" ")
        return None if len(found) != len(words) or any(token in normal for token in self._added) else found

    def _in_a_row(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters alone, encoded as one text, and how many each word has.

        A word's first id names a piece with a space before it, or its last one a piece that
        ends a word, whichever the tokenizer marks.
        """
        ids = np.array(self._plain.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        edges = np.flatnonzero(self._edges[ids])
        if edges.size != len(words):
            each = [e.ids for e in self._plain.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each))
        return ids, np.diff(edges, append=ids.size) if self._leading else np.diff(edges, prepend=-1)

    def _add(self, ids: np.ndarray, lengths: np.ndarray, order: np.ndarray) -> None:
        """Remember the ids of encoded texts; ``order`` gives the text of each new piece."""
        starts = self._ids.used + np.cumsum(lengths) - lengths
        self._starts.add(starts[order])
        self._lengths.add(lengths[order])
        self._ids.add(ids)

    def _learn(self) -> None:
        """Encode the pieces that were asked for the first time; words alike once normalized only once."""
        new, self._numbers.new = self._numbers.new, []
        words = [i for i, piece in enumerate(new) if piece.isalpha()]
        spelt = [new[i] for i in words]
        if self._normalizer and spelt:
            spelt = self._normalized(spelt)
        if not spelt or not self._edges.any():
            words, spelt = [], []
        distinct = {word: i for i, word in enumerate(dict.fromkeys(spelt))}
        names, ids, lengths = list(distinct), [], []
        for begin in range(0, len(names), ROW_WORDS):
            part = self._in_a_row(names[begin:begin + ROW_WORDS])
            ids.append(part[0]), lengths.append(part[1])
        order = np.full(len(new), -1, np.int64)
        order[words] = np.fromiter(map(distinct.__getitem__, spelt), np.int64, len(spelt))
        others = np.flatnonzero(order < 0)
        order[others] = len(distinct) + np.arange(others.size)
        rest = [e.ids for e in self._tokenizer.encode_batch_fast(
            [p[1:] if p[:1] == _CLOSE else p if p[:1] == "\n" else " " + p for p in map(new.__getitem__, others)],
            add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(rest), np.uint32))
        lengths.append(np.fromiter(map(len, rest), np.int64, len(rest)))
        self._add(np.concatenate(ids), np.concatenate(lengths), order)

    def _looked_up(self, group: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and where those of each piece end."""
        if len(self._numbers) > REMEMBERED_PIECES:
            self._forget()
        numbers = np.fromiter(map(self._numbers.__getitem__, group), np.int64, len(group))
        if self._numbers.new:
            self._learn()
        lengths = self._lengths.values[numbers]
        ends = np.cumsum(lengths)
        places = np.repeat(self._starts.values[numbers] - ends + lengths, lengths)
        places += np.arange(places.size)
        return self._ids.values[places], ends

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        group: list[str] = []
        counts: list[int] = []
        chars = 0

        def flushed() -> Iterator[np.ndarray]:
            if counts:
                ids, ends = self._looked_up(group)
                last = np.cumsum(counts)
                cuts = np.where(last > 0, ends[np.maximum(last, 1) - 1], 0) if ends.size else np.zeros(last.size, int)
                yield from np.split(ids, cuts[:-1])
        for text in texts:
            if len(text) > PIECE_CHARS:
                yield from flushed()
                group, counts, chars = [], [], 0
                yield np.concatenate([self._looked_up(part)[0] for part in pieces(text, self._added)])
                continue
            before = len(group)
            for part in pieces(text, self._added) if text else ():
                group += part
            counts.append(len(group) - before)
            chars += len(text)
            if chars >= PIECE_CHARS:
                yield from flushed()
                group, counts, chars = [], [], 0
        yield from flushed()

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))


def id_type(tokenizer_json: str) -> type:
    """The smallest unsigned integer type that holds all ids of a tokenizer."""
    from tokenizers import Tokenizer
    return np.uint16 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else np.uint32


_encoders: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This process's encoder for a tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def encoded(texts: Iterable, tokenizer_json: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text with ``end_id`` after them; a null text has only that."""
    end = np.array([end_id], np.uint32)
    for ids in encoder(tokenizer_json).encode_all(text.as_py() or "" for text in texts):
        yield np.concatenate([ids, end])


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` from ``folder`` (default: TOKENIZER_DIR), read on Spark's driver.

    Its content travels to the tasks with their code, so executors need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
