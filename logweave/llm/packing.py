"""Packing of tokenised documents into training sequences of equal cost.

A sequence costs a linear part for its tokens and a quadratic part for the
attention within each of its documents. Sequences of one step run side by side, so
the dearest one sets the pace. Documents are therefore taken from the longest to
the shortest, and each goes to the sequence with the lowest cost that still has
room for it. A document for which no sequence has room is cut.

The rooms are laid out before anything is placed: as many whole sequences as the
tokens fill, and for the rest one sequence for each power of two in it, which needs
no padding either. So the rooms hold exactly the tokens.

Each task packs its own documents, about a million tokens at a time. Nothing is
shuffled, and the memory doesn't grow with the table.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.llm.bpe import byte_letters, split_pattern
from logweave.session import ship_package

WORD_END = b"\xff"
PORTION = 1 << 18  # characters tokenised together
# The split pattern of vocabularies of this family.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
PIECE = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def fill(sizes: np.ndarray, length: int, width: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, size, sequence, offset) of every piece of some documents with
    ``sizes`` tokens, in sequences of ``length`` or a power of two.

    For a model of ``width`` channels, attention over n tokens costs as much as the
    rest of the model over n * n / (6 * width) tokens.
    """
    cost = lambda n: n + n * n / (6 * width)
    pieces, rest, made = [], [], 0
    for doc, size in enumerate(sizes.tolist()):
        for start in range(0, size - length + 1, length):  # whole sequences of their own
            pieces.append((doc, start, length, made, 0))
            made += 1
        if size % length:
            rest.append((size % length, doc))
    full, odd = divmod(sum(size for size, _ in rest), length)
    room = np.array([length] * full + [1 << b for b in reversed(range(odd.bit_length())) if odd >> b & 1])
    rooms, costs = room.copy(), np.zeros(len(room))
    for size, doc in sorted(rest, key=lambda x: (-x[0], x[1])):
        start = int(sizes[doc]) - size
        while size:
            fits = room >= size
            at = int(np.where(fits if fits.any() else room > 0, costs, np.inf).argmin())
            part = min(size, int(room[at]))
            pieces.append((doc, start, part, made + at, int(rooms[at] - room[at])))
            room[at] -= part
            costs[at] += cost(part)
            start, size = start + part, size - part
    return pieces


class Tokeniser:
    """Token ids as the tokenizers library gives them for a byte-level vocabulary that
    lower-cases text and ends tokens at the end of a word.

    Text is taken apart at spaces. Words that aren't in memory yet are normalised and
    merged by tiktoken: it joins the pair whose token has the lowest id, which is the
    order of the merge list, and knows the end of a word as a byte that UTF-8 doesn't
    have. The memory is emptied when it holds ``most`` words.
    """

    def __init__(self, vocabulary: str, most: int = 400_000):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.normalise = Tokenizer.from_str(vocabulary).normalizer.normalize_str
        spec, byte_of = json.loads(vocabulary), byte_letters()
        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in spec.get("added_tokens", [])}
        names = sorted(self.special, key=len, reverse=True)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        as_bytes = lambda token: bytes(byte_of[c] for c in token.removesuffix("</w>")) + WORD_END * token.endswith("</w>")
        ranks = {as_bytes(token): i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self.merges = Encoding("words", pat_str=".+", mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.split = split_pattern(PIECES)
        self.words: dict[str, bytes] = {}
        self.most = most

    def _merged(self, piece: str) -> bytes:
        """The ids of what the split pattern leaves whole."""
        if (ids := self.words.get(piece)) is None:
            ids = self.words[piece] = array("I", self.merges.encode_single_piece(piece.encode() + WORD_END)).tobytes()
        return ids

    def _word(self, word: str) -> bytes:
        word = word.lower() if word.isascii() else self.normalise(word)
        if word.isascii() and word.isalpha():
            return self._merged(word)
        if word[:-1].isascii() and word[:-1].isalpha() and word[-1] in ".,":
            return self._merged(word[:-1]) + self._merged(word[-1])
        return b"".join(map(self._merged, self.split.findall(word)))

    def _plain(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self.words) > self.most:
            self.words = {}
        known = self.words
        for word in set(words).difference(known):
            known[word] = self._word(word)
        return b"".join([known[word] for word in words])

    def ids(self, text: str | None) -> bytes:
        """The ids, 4 little-endian bytes each. A special token written out in the text
        becomes that token; a null text is empty."""
        out = []
        for i, part in enumerate(self.specials.split(text or "") if self.specials else [text or ""]):
            if i % 2:
                out.append(self.special[part])
                continue
            at = 0
            while len(part) - at > PORTION and (cut := part.find(" ", at + PORTION)) >= 0:
                out.append(self._plain(part[at:cut]))
                at = cut
            out.append(self._plain(part[at:]))
        return b"".join(out)


@lru_cache(maxsize=2)
def tokeniser(vocabulary: str) -> Tokeniser:
    return Tokeniser(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text (JSON of the tokenizers library). Without a path
    it is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 1,
    width: int = 1024,
    window: int = 1 << 20,
) -> DataFrame:
    """One row per piece: the document's id, start (its tokens before the piece),
    length, token_ids (4 little-endian bytes each), doc_tokens, sequence_id and offset
    (the tokens before the piece in its sequence).

    ``end_id`` follows every document, also an empty one; a null text is empty. Every
    token lies in exactly one piece, and no sequence needs padding: it has ``length``
    tokens or a power of two. Repeated rows are packed each, a null id stays null, and
    other columns are left out. The vocabulary must end tokens at white space.
    ``window`` is the number of tokens that are packed together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)  # one file of a few MB
    texts = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    schema = StructType([texts.schema[0], *StructType.fromDDL(PIECE)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        machine, end = tokeniser(shared.value), np.array([end_id], "<u4").tobytes()
        held, names, size = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = sorted(fill(np.array([len(ids) for ids in held]), length, width), key=lambda p: p[3:])
            for at in range(0, len(pieces), 4096):
                doc, start, part, sequence, offset = map(list, zip(*pieces[at : at + 4096]))
                columns = [
                    pa.array([names[d] for d in doc], kind),
                    pa.array(start, pa.int64()),
                    pa.array(part, pa.int64()),
                    pa.array([held[d][s : s + n].tobytes() for d, s, n in zip(doc, start, part)], pa.binary()),
                    pa.array([len(held[d]) for d in doc], pa.int64()),
                    pa.array([first + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
            first += pieces[-1][3] + 1

        for batch in batches:
            kind = batch.schema.types[0]
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    tokens = np.frombuffer(machine.ids(text) + end, "<u4")
                    held.append(tokens)
                    names.append(name)
                    size += len(tokens)
                    if size >= window:
                        yield from packed()
                        held, names, size = [], [], 0
        if held:
            yield from packed()

    return texts.mapInArrow(pack, schema)
