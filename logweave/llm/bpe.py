r"""Byte-level BPE as a streaming transducer.

Text is encoded from left to right and tokens leave as soon as nothing that
follows can change them. That needs only a bounded look ahead:

* A space followed by a visible character always begins a new piece, so text is
  cut there after looking one character past the space. The pieces between cuts
  are mostly words, whose tokens are remembered.
* Inside one long run (a text without spaces, a page of dashes) the merge list
  itself bounds the look ahead. :func:`sufficient_lookahead` walks the merges in
  order and works out how far to the left an unknown byte on the right can be
  felt. Tokens that end further from the end of the window are final.

Memory is therefore constant beside the text and its tokens. Decoding is the
reverse machine: token bytes are fed to an incremental UTF-8 decoder, which
holds back an unfinished character until its last byte has arrived.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.session import ship_package

# The split pattern of byte-level vocabularies of this family.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CUT = regex.compile(r" (?=\S)")
UNEVEN = regex.compile(r" (?:\s|$)")
PORTION = 1 << 18  # characters worked on together
TEXTS = 256  # texts taken out of an Arrow batch at once
NEVER = 1 << 40  # rank of a pair that isn't merged


@lru_cache
def members(kind: str) -> str:
    """The characters of a class like ``\\p{L}`` as ranges for a regular expression.
    The tokenizers library says which they are, since versions of Unicode differ."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    split, ranges = Split(Regex(kind), "removed"), []
    for first, last in ((0, 0xD7FF), (0xE000, 0x10FFFF)):  # without surrogates
        for at in range(first, last + 1, 1 << 16):
            end = min(at + (1 << 16), last + 1)
            others = [span for _, span in split.pre_tokenize_str("".join(map(chr, range(at, end))))]
            edges = [0, *(x for span in others for x in span), end - at]
            ranges += [f"\\U{at + a:08x}-\\U{at + b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]) if b > a]
    return "".join(ranges)


@lru_cache
def split_pattern(pattern: str) -> re.Pattern:
    """A vocabulary's split pattern, compiled with the library's classes."""
    for kind in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(f"[{kind}]", kind)
        pattern = re.sub(r"(\[\^[^]]*)" + re.escape(kind), lambda m: m[1] + members(kind), pattern)
        pattern = pattern.replace(kind, f"[{members(kind)}]")
    space = members(r"\s")
    return re.compile(pattern.replace(r"[^\s", "[^" + space).replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]"))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file:
    visible Latin-1 characters are themselves, the other bytes follow from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: list[int]) -> int:
    """Bytes of right context after which a token is final.

    ``merges`` lists (left, right, merged) token ids in order of priority and
    ``sizes`` the bytes of each token. Take two texts that agree up to a point.
    Their symbols differ from some frontier on, which starts at that point and
    moves left only when a symbol before it merges with the one behind it in one
    of the texts. Later merges then meet, behind the new frontier, either the
    left symbol alone or the merged one. ``reach[s]`` is the furthest the frontier
    can have moved when symbol ``s`` stands behind it; merges happen in the order
    of their priority, so one pass over the list finds the bound.
    """
    reach = [0] * len(sizes)
    for left, right, merged in merges:
        moved = reach[right] + sizes[left]
        reach[merged] = max(reach[merged], reach[left], moved)
        reach[left] = max(reach[left], moved)
    return max(reach, default=0)


class Transducer:
    """Encoder for one vocabulary file. The tokens of words met so far
    are kept until the words pass ``memory`` characters (16 more for each); then
    the memory is emptied and filled anew."""

    def __init__(self, vocabulary: str, memory: int = 5_000_000):
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        self.bytes_of = token_bytes(vocabulary)
        self.single = np.array([ids[c] for c, _ in sorted(byte_letters().items(), key=lambda x: x[1])])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        top = max(self.bytes_of, default=-1) + 1
        self.lookahead = sufficient_lookahead(merges, [len(self.bytes_of.get(i, b"")) for i in range(top)])
        self.merge = {(a, b): (rank, ab) for rank, (a, b, ab) in enumerate(merges)}
        keys = np.array([a << 32 | b for a, b, _ in merges] + [1 << 62])
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], np.where(order < len(merges), order, NEVER)
        self.merged = np.array([ab for _, _, ab in merges] + [0])

        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.split = split_pattern(PATTERN)
        self.words: dict[str, bytes] = {}  # tokens of what follows a cut, with its space
        self.runs: dict[str, bytes] = {}  # tokens of what the split pattern leaves whole
        self.memory, self.held = memory, 0

    def _merge_run(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one list of symbols, best pair first."""
        none = (NEVER, -1)
        while len(symbols) > 1:
            found = [self.merge.get(p, none) for p in zip(symbols, symbols[1:])]
            best = min(found)
            if best is none:
                break
            out, i = [], 0
            while i < len(symbols):
                if i < len(found) and found[i] == best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def stream(self, data: bytes) -> Iterator[int]:
        """Tokens of a run of any length. It passes through a window, and a token
        leaves once it ends at least the sufficient look ahead before its end."""
        window = 4 * self.lookahead + 64
        at = 0
        while len(data) - at > window:
            stable = at + window - self.lookahead
            for token in self._merge_run(self.single[np.frombuffer(data[at : at + window], np.uint8)].tolist()):
                if at + len(self.bytes_of[token]) > stable:
                    break
                at += len(self.bytes_of[token])
                yield token
        yield from self._merge_run(self.single[np.frombuffer(data[at:], np.uint8)].tolist())

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.ranks[at], NEVER)

    def _merge_short_runs(self, runs: list[str], datas: list[bytes]) -> None:
        """Merge many short runs side by side: a row of symbols each, and in every
        step each row applies its first pair of the best rank."""
        width = max(map(len, datas))
        packed = np.frombuffer(b"".join(d.ljust(width, b"\0") for d in datas), np.uint8).reshape(-1, width)
        held = np.arange(width) < np.array([len(d) for d in datas])[:, None]
        rows = np.hstack([np.where(held, self.single[packed], -1), np.full((len(runs), 1), -1)])
        ranks = self._rank(rows[:, :-1], rows[:, 1:])
        names, columns = np.arange(len(runs)), np.arange(width + 1)
        while len(rows):
            at = ranks.argmin(1)
            each = np.arange(len(rows))
            best = ranks[each, at]
            if (best == NEVER).any():
                going = best != NEVER
                done = rows[~going]
                held = done >= 0
                ends = (4 * held.sum(1).cumsum()).tolist()
                tokens = done[held].astype("<u4").tobytes()
                for name, start, end in zip(names[~going].tolist(), [0, *ends], ends):
                    self.runs[runs[name]] = tokens[start:end]
                rows, ranks, names, at, best = rows[going], ranks[going], names[going], at[going], best[going]
                each = each[: len(rows)]
                if not len(rows):
                    break
            source = np.minimum(columns + (columns > at[:, None]), width)
            rows = np.take_along_axis(rows, source, 1)
            rows[each, at] = self.merged[best]
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 1), 1)
            ranks[each, at] = self._rank(rows[each, at], rows[each, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[each, before] = self._rank(rows[each, before], rows[each, before + 1])

    def _learn(self, heads: list[str], words: set[str]) -> None:
        """Put the tokens of all of these into memory."""
        if self.held > self.memory:
            self.words, self.runs, self.held = {}, {}, 0
        new = [w for w in words if w not in self.words]
        self.held += sum(map(len, new)) + 16 * len(new)
        parts = [self.split.findall(" " + w) for w in new]
        runs = {r for p in (*parts, *map(self.split.findall, heads)) for r in p}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for r in runs:
            if r not in self.runs:
                data = r.encode("utf-8", "replace")
                if len(data) <= 32:
                    by_size.setdefault(len(data) + 3 & ~3, []).append((r, data))
                else:
                    self.runs[r] = np.fromiter(self.stream(data), "<u4").tobytes()
        for group in by_size.values():
            self._merge_short_runs(*map(list, zip(*group)))
        for w, p in zip(new, parts):
            self.words[w] = self.runs[p[0]] if len(p) == 1 else b"".join([self.runs[r] for r in p])

    def _portions(self, text: str) -> Iterator[str | bytes]:
        """The text in portions that end at a cut, special tokens as their ids."""
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                yield np.array([self.special[part]], "<u4").tobytes()
                continue
            at = 0
            while len(part) - at > PORTION:
                cut = CUT.search(part, at + PORTION)
                if not cut:
                    break
                yield part[at : cut.start()]
                at = cut.start()
            yield part[at:]

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers. A
        special token written out in a text becomes that token; a null text is
        empty."""
        done: list[list[bytes]] = []
        waiting: list[tuple[list[bytes], int, str, list[str]]] = []
        size = 0

        def flush():
            self._learn([head for _, _, head, _ in waiting], set().union(*(words for *_, words in waiting)))
            for out, place, head, words in waiting:
                first = [self.runs[r] for r in self.split.findall(head)]
                out[place] = b"".join([*first, *map(self.words.__getitem__, words)])
            waiting.clear()

        for text in texts:
            out: list[bytes] = []
            done.append(out)
            for portion in self._portions(text or ""):
                if isinstance(portion, bytes):
                    out.append(portion)
                    continue
                head, *words = CUT.split(portion) if UNEVEN.search(portion) else portion.split(" ")
                waiting.append((out, len(out), head, words))
                out.append(b"")
                size += len(portion)
                if size > PORTION:
                    flush()
                    size = 0
        flush()
        return [b"".join(out) for out in done]


@lru_cache(maxsize=2)
def transducer(vocabulary: str) -> Transducer:
    return Transducer(vocabulary)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes of each token id, special tokens as their names."""
    spec, letters = json.loads(vocabulary), byte_letters()
    known = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    return known | {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}


def decode(ids: bytes | None, known: dict[int, bytes], step: int = 65536) -> str:
    """The text of some token ids; bytes that aren't UTF-8 become U+FFFD and ids
    outside the vocabulary are left out."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    tokens = np.frombuffer(ids or b"", "<u4")
    parts = []
    for at in range(0, len(tokens), step):
        parts.append(machine.decode(b"".join([known.get(t, b"") for t in tokens[at : at + step].tolist()])))
    return "".join([*parts, machine.decode(b"", True)])


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text (JSON of the tokenizers library). Without a path
    it is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, token_ids (4 little-endian bytes each), decoded, the
    text they decode to, and intact, whether that is the document's text.

    Null and empty texts have no tokens. Repeated rows stay; other columns are
    left out. A task works on a few hundred texts at a time and sends them on.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)  # one file of a few MB
    ids = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = StructType([ids.schema[0], *StructType.fromDDL("token_ids binary, decoded string, intact boolean")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(shared.value)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                texts = [text or "" for text in part.column(1).to_pylist()]
                tokens = machine.encode_all(texts)
                decoded = [decode(t, machine.bytes_of) for t in tokens]
                intact = [a == b for a, b in zip(texts, decoded)]
                columns = [part.column(0), pa.array(tokens, pa.binary()), pa.array(decoded, pa.string()), pa.array(intact, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return ids.mapInArrow(encode, schema)
