"""BPE against the tokenizers library, and the look ahead against full merging."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logweave.llm import bpe

VOCABULARY = bpe.read_vocabulary()
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
MACHINE = bpe.transducer(VOCABULARY)
PARTS = st.sampled_from([" ", "  ", "\n", "\t", "'s", "'ll", "the", "é", "漢字", "👩‍👧", "1", "!!", "\u3000", "<|endoftext|>", "<|end", "word"])


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(PARTS, st.text(max_size=4)), max_size=20).map("".join))
def test_same_tokens_and_text_as_the_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    got = MACHINE.encode_all([text])[0]
    assert np.frombuffer(got, "<u4").tolist() == ids
    assert bpe.decode(got, MACHINE.bytes_of) == LIBRARY.decode(ids, skip_special_tokens=False) == text


def test_every_character_is_split_as_the_library_does():
    text = "".join(f":{chr(i)}:" for i in range(0, 0x110000, 7) if not 0xD800 <= i < 0xE000)
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(MACHINE.encode_all([text])[0], "<u4").tolist() == ids


@settings(deadline=None, max_examples=100)
@given(st.lists(st.tuples(st.sampled_from(["a", "ab", "the", "tion", "-", "=-", "er"]), st.integers(1, 300)), min_size=1, max_size=6))
def test_windows_of_a_long_run_give_the_same_tokens(parts):
    data = "".join(p * n for p, n in parts).encode()
    assert list(MACHINE.stream(data)) == MACHINE._merge_run(MACHINE.single[np.frombuffer(data, np.uint8)].tolist())


@settings(deadline=None, max_examples=200)
@given(st.data())
def test_tokens_before_the_look_ahead_are_final(data):
    """For random merge lists over two letters, whatever follows a text never
    changes tokens that end further from its end than the computed bound."""
    tokens, merges = ["a", "b"], []
    for _ in range(data.draw(st.integers(1, 12))):
        pair = data.draw(st.sampled_from(tokens)), data.draw(st.sampled_from(tokens))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    ids = {t: i for i, t in enumerate(tokens)}
    bound = bpe.sufficient_lookahead([(ids[a], ids[b], ids[a + b]) for a, b in merges], list(map(len, tokens)))

    def encode(text):
        symbols = list(text)
        for a, b in merges:
            i, out = 0, []
            while i < len(symbols):
                if symbols[i : i + 2] == [a, b]:
                    out.append(a + b)
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        ends = np.cumsum([len(s) for s in symbols]).tolist()
        return ends

    text, more = data.draw(st.text("ab", min_size=1, max_size=40)), data.draw(st.text("ab", max_size=10))
    stable = len(text) - bound
    assert [e for e in encode(text) if e <= stable] == [e for e in encode(text + more) if e <= stable]


def test_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (3, "a b " * 5000, 0)], "doc_id long, text string, token_ids int")
    rows = bpe.encode_documents(docs, VOCABULARY).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == [(1, ""), (2, ""), (2, ""), (3, "a b " * 5000)]
    assert bpe.encode_documents(docs.limit(0), VOCABULARY).count() == 0
