"""Words of a text as numbers, for the operators that compare word sequences.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
letters count in lower case. Everything is computed on the UTF-8 bytes with
numpy, so a text costs a few array operations instead of a Python object per
word. Hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

_PIECE = 1 << 22  # bytes of text worked on at once, which bounds the memory


def _byte_values() -> np.ndarray:
    """A random odd 64-bit value per word byte; 0 for bytes between words."""
    values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for b in range(128):
        if not chr(b).isalnum():
            values[b] = 0
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_PLACES = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = np.random.default_rng(13).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _piece_words(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = _VALUES[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], values != 0, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    place = np.arange(len(raw), dtype=np.int64)
    place -= np.repeat(starts, np.diff(np.append(starts, len(raw)))) if starts[0] == 0 else np.concatenate(
        (np.zeros(starts[0], np.int64), np.repeat(starts, np.diff(np.append(starts, len(raw))))))
    values *= _PLACES[place & 255]
    return mix(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64)), starts, ends


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Hash, first byte and end byte of every word, and the text's UTF-8 bytes.
    A null text has no words."""
    data = (text or "").encode("utf-8", "replace")
    raw = np.frombuffer(data, np.uint8)
    if len(raw) <= _PIECE:
        return *_piece_words(raw), data
    parts, at = [], 0
    while at < len(raw):
        end = min(at + _PIECE, len(raw))
        if end < len(raw):  # cut between words where there is a place for it
            gaps = np.flatnonzero(_VALUES[raw[at:end]] == 0)
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        h, s, e = _piece_words(raw[at:end])
        parts.append((h, s + at, e + at))
        at = end
    return *(np.concatenate(x) for x in zip(*parts)), data


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; a shorter text is one run of its own."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = words[: len(words) - n + 1] * _STEPS[0]
    for k in range(1, n):
        out += words[k : len(words) - n + 1 + k] * _STEPS[k]
    return mix(out)
