"""Packing: every token once, no padding, balanced cost. The texts are made up here."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweave.llm import packing

VOCABULARY = packing.read_vocabulary()
LIBRARY = Tokenizer.from_str(VOCABULARY)
PARTS = st.sampled_from([" ", "\n", "\t", "　", "\x1c", "'S", "it's", "É", "É", "ΟΔΟΣ", "İ", "漢字", "12", "!?", "<|endoftext|>", "<|end", "Word"])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.one_of(PARTS, st.text(max_size=4)), max_size=20).map("".join))
def test_same_tokens_as_the_library(text):
    ids = np.frombuffer(packing.tokeniser(VOCABULARY).ids(text), "<u4").tolist()
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids


def test_every_character_is_split_as_the_library_does():
    every = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    text = " ".join(f":{c}:" for c in every[::7])
    ids = np.frombuffer(packing.tokeniser(VOCABULARY).ids(text), "<u4").tolist()
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids


def test_every_token_of_the_vocabulary_is_what_its_letters_merge_to():
    """Then joining the pair with the lowest id gives the same as the merge list."""
    vocabulary = LIBRARY.get_vocab(with_added_tokens=False)
    whole = {t: i for t, i in vocabulary.items() if t.endswith("</w>")}
    assert all([x.id for x in LIBRARY.model.tokenize(t.removesuffix("</w>"))] == [i] for t, i in whole.items())


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=60))
def test_pieces_fill_their_sequences(sizes):
    pieces = packing.fill(np.array(sizes), 64, 1024)
    covered, filled = {}, {}
    for doc, start, size, sequence, offset in sorted(pieces, key=lambda p: (p[0], p[1])):
        assert size > 0 and covered.get(doc, 0) == start
        covered[doc] = start + size
    assert covered == dict(enumerate(sizes))
    for *_, size, sequence, offset in sorted(pieces, key=lambda p: p[3:]):
        assert filled.get(sequence, 0) == offset
        filled[sequence] = offset + size
    assert sum(n == 64 for n in filled.values()) == sum(sizes) // 64
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())


def test_costs_are_more_even_than_in_reading_order():
    """Against the same documents put one after another into sequences, none cut."""
    rng = random.Random(3)
    sizes = [rng.choice([30, 100, 200, 400]) for _ in range(3000)]
    plain, room = [0], 2048
    for n in sizes:
        if n > room:
            plain.append(0)
            room = 2048
        plain[-1] += n * n
        room -= n
    pieces = packing.fill(np.array(sizes), 2048, 1024)
    packed = np.bincount([p[3] for p in pieces], [p[2] ** 2 for p in pieces])[: sum(sizes) // 2048]
    assert packed.max() < max(plain) and packed.std() < np.std(plain) / 2


def test_documents_survive_packing(spark):
    rng = random.Random(2)
    texts = [None, "", "One", "one two", "Word " * 5000] + ["".join(rng.choices("ab c\n.", k=rng.randint(1, 3000))) for _ in range(200)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, "one two", 0), (None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    pieces = packing.pack_documents(docs.repartition(3), VOCABULARY, window=50_000).collect()
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert len(p.token_ids) == 4 * p.length and sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
        whole.setdefault(p.doc_id, []).append((p.start, p.token_ids, p.doc_tokens))
    assert all(n == 2048 or n & (n - 1) == 0 for n in sequences.values())
    for i, text in enumerate(texts):
        ids = np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        got = b"".join(part for _, part, _ in sorted(whole[i]))
        assert got == (ids * 2 if i == 3 else ids)
        assert {n for *_, n in whole[i]} == {len(ids) // 4}
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0
