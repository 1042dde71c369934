"""Hashing the words of a text and runs of them, in vectorised form."""

from __future__ import annotations

import numpy as np

_POWER_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """The finalizer of a 64-bit hash: every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, count - 1), _POWER_BASE)]),
                      dtype=np.uint64)


_SHORT_POWERS = _powers(256)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, in text order, whatever its case."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    letters = np.flatnonzero(data > 32)
    if not letters.size:
        return np.zeros(0, np.uint64)
    begins = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    lengths = np.diff(begins, append=letters.size)
    place = np.arange(letters.size) - np.repeat(begins, lengths)
    longest = int(lengths.max())
    powers = _SHORT_POWERS if longest <= 256 else _powers(longest)
    return mixed(np.add.reduceat(data[letters].astype(np.uint64) * powers[place], begins)
                 + lengths.astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; a shorter text is one run."""
    width = min(width, words.size)
    if not width:
        return words
    total = np.zeros(words.size - width + 1, np.uint64)
    for i in range(width):
        total = mixed(total + words[i:words.size - width + 1 + i])
    return total


def numbered(values: np.ndarray) -> np.ndarray:
    """Hashes of (value, how often it occurred before), so that all of them differ."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if new.all():
        return values
    place = np.arange(values.size)
    occurrence = np.empty(values.size, np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(occurrence > 0, mixed(values + occurrence * _POWER_BASE), values)
