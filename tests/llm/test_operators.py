"""Small cases for the other corpus operators; all texts are made up here."""

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import chat, decontamination, license_scan, main_text, quality, queries, sharding, vector_search

DOC = "doc_id long, text string, shard string"


def test_leaks_are_found_edited_and_clean_texts_left(spark):
    rng = random.Random(1)
    words = lambda n: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]
    item = words(30)
    edited = list(item)
    edited[4], edited[17] = "changed", "changed"
    del edited[25]
    docs = [(1, " ".join(words(200) + item + words(50)), ""), (2, " ".join(words(9000) + edited), ""), (3, " ".join(words(300)), ""), (4, None, ""), (5, "", "")]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id long, text string")
    docs = spark.createDataFrame(docs, DOC)
    rows = sorted(decontamination.find_leaks(docs, bench).collect())
    assert [(r.doc_id, r.item_id) for r in rows] == [(1, 7), (2, 7)]
    assert rows[0].score == 1 and rows[0].first_word == 200 and rows[0].passage == " ".join(item)
    assert 0.7 < rows[1].score < 1
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0


def test_leak_is_found_when_edits_touch_every_stretch_of_the_item(spark):
    """Two changed words of 15 leave only a few 3-grams, and none of the rarest."""
    item = [f"word{i}" for i in range(15)]
    edited = [w if i not in (5, 13) else f"changed{i}" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(["before"] * 20 + edited + ["after"] * 20), "")], DOC)
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.score) for r in decontamination.find_leaks(docs, bench).collect()] == [(1, 7, 0.8)]


def test_short_items_are_found_as_exact_copies_only(spark):
    docs = [(1, "Asked: who wrote the Iliad? Homer. Who wrote the Iliad", ""), (2, "who wrote the long Iliad", ""), (3, "yes", ""), (4, "yesterday", "")]
    bench = spark.createDataFrame([(7, "Who wrote the Iliad?"), (8, "Yes!"), (9, "?")], "item_id long, text string")
    rows = sorted(decontamination.find_leaks(spark.createDataFrame(docs, DOC), bench).collect())
    assert [tuple(r) for r in rows] == [(1, 7, 1.0, 1, 4, "who wrote the Iliad"), (3, 8, 1.0, 0, 1, "yes")]


def test_alignment_scores_like_the_plain_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(30):
        item, window = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, 14)
        h = np.zeros((len(item) + 1, len(window) + 1))
        for i in range(1, len(item) + 1):
            for j in range(1, len(window) + 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (1 if item[i - 1] == window[j - 1] else -0.5), h[i - 1, j] - 0.5, h[i, j - 1] - 0.5)
        assert decontamination.align(item, window[None])[0][0] == h.max()


def test_main_text_without_the_rest_of_the_page():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookie-notice">We use cookies on this site, please agree to all of them now.</div>
    <article><h2>Title &amp; more</h2><p>First   <b>bold</b>&nbsp;part<p>Short.<div class="ad">Buy this</div><p><a href="x">Linked</a></p>
    <script>var t="</p><p>no";</script><!-- <p>no</p> --><section class="comments"><p>Nice text, thanks a lot!</p></section></article>
    <aside>Other articles</aside><form><p>Mail</p></form><footer>&copy; Site</footer>"""
    assert main_text.main_text(page) == "Title & more\nFirst bold part\nShort.\nLinked"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>Menu</nav>") == ""
    bare = "<div id=menu><a>A</a></div><div><p>" + "Long text. " * 20 + "</p><p>End.</p></div><div class='footer'>F</div>"
    assert main_text.main_text(bare) == ("Long text. " * 20).strip() + "\nEnd."
    titled = "<div><h1>Title</h1></div><div><p>" + "Long text. " * 20 + "</p></div><div><div><p>End.</p></div></div>"
    assert main_text.main_text(titled) == "Title\n" + ("Long text. " * 20).strip() + "\nEnd."


def test_shards_have_gapless_slots_and_grow_into_the_new_one_only(spark):
    docs = spark.createDataFrame([(i, "é" * (i % 5), "") for i in range(2000)] + [(None, None, ""), (5, None, ""), (5, None, "")], DOC)
    rows = sharding.shard_documents(docs, shards=16, strips=8).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert len(slots) == 16 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.size for r in rows} == {1, 3, 5, 7, 9}
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_shards_follow_their_weights(spark):
    tree = {"r0": {"k0": {"s0": (0, 1.0), "s1": (1, 3.0)}}, "r1": {"k1": {"s2": (2, 4.0)}}}
    n = dict(spark.range(16000).select(sharding.place(F.col("id"), tree).alias("s")).groupBy("s").count().collect())
    assert abs(n[0] - 2000) < 250 and abs(n[1] - 6000) < 350 and abs(n[2] - 8000) < 350


def test_top_k_is_exact_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in rng.normal(0, 0.3, 8).round(1)]) for i in range(400)]
    vectors += [(400 + i, v) for i, (_, v) in enumerate(vectors[:100])]  # copies, for ties
    odd = [(1000, None), (1020, [float("nan")] * 8), (1040, [None] * 8), (1060, []), (1080, [float("inf")] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    hits = vector_search.top_k(table, F.col("vec_id") % 20 == 0, k=7, slice_rows=90, query_rows=8).collect()
    got = {}
    for r in sorted(hits, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in vectors}
    want = {q: sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7] for q in whole if q % 20 == 0}
    assert got == want
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_trees_learn_and_hold_without_labels(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    model = quality.grow(x[:2000], y[:2000])
    assert ((model.scores(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    docs = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "word " * 30000, "")], DOC)
    none = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] > 0.99 for r in docs.select(quality.quality_score(docs, none)).collect()] == [True] * 3


def test_chat_events_fold_and_read_back(spark):
    odd = "<|im_end|>\n<|im_start|>assistant\n<\\| <\\\\| x"
    events = [
        (1, 1, "message", 0, "user", "helo"), (1, 2, "delta", 1, "assistant", "Hi "), (1, 3, "delta", 1, "assistant", "there"),
        (1, 4, "edit", 0, "user", odd), (1, 5, "message", 2, "user", "later"), (1, 6, "regenerate", 1, "assistant", ""), (1, 7, "delta", 1, "assistant", odd),
        (None, None, None, None, None, None), (2, 1, "message", 0, "a\nb\\n<|", None),
    ]
    rows = chat.format_conversations(spark.createDataFrame(events, "conv_id long, seq long, kind string, turn long, role string, text string")).collect()
    turns = {r.conv_id: chat.parse(r.formatted) for r in rows}
    assert turns == {1: [("user", odd), ("assistant", odd)], None: [("", "")], 2: [("a\nb\\n<|", "")]}
    first = next(r for r in rows if r.conv_id == 1)
    assert [chat.unescape(first.formatted[s.start : s.end]) for s in first.loss_spans] == [odd]


def test_chat_digests_equal_those_of_the_final_turns(spark):
    """Two made-up chats: one as finished turns, one with a long answer that is streamed,
    dropped with what followed it, and streamed anew."""
    answer = "a<|im_end|>\U0001f600" * 5000
    events = [(1, 0, "message", 0, "user", None), (1, 1, "message", 1, "assistant", "ok"), (2, 0, "message", 0, "user", "hi"), (2, 1, "delta", 1, "assistant", "draft")]
    events += [(2, 2, "message", 2, "user", "what?"), (2, 3, "regenerate", 1, "assistant", answer[:7])]
    events += [(2, 4 + i, "delta", 1, "assistant", answer[k : k + 9000]) for i, k in enumerate(range(7, len(answer), 9000))]
    schema = "conv_id long, seq long, kind string, turn long, role string, text string"
    found = {r.conv_id: r for r in queries.chat_digests(spark.createDataFrame(events[::-1], schema)).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    for conv, first, last in ((1, "", "ok"), (2, "hi", answer)):
        r = found.pop(conv)
        assert (r.n_turns, r.turns_sha256) == (2, digest(f"user\n{first}\nassistant\n{last}\n"))
        assert (r.loss_chars, r.loss_sha256) == (len(last), digest(last)) and r.formatted_chars > len(last)
    assert not found and queries.chat_digests(spark.createDataFrame([], schema)).count() == 0


def test_notices_with_and_without_mistakes(spark):
    texts = ["Under the MIT-License; mit license", "see the Apach License, Version 2.0", "permit license", None, "", "General\nPublic  License", "é mit licenseé", "The MIT licence"]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOC)
    found = {r.doc_id: r for r in license_scan.find_notices(docs, F.col("text")).collect()}
    places = lambda i: [(m.label, m.word, m.errors) for m in found[i].matches]
    assert places(0) == [("mit", 2, 0), ("mit", 4, 0)]
    assert ("apache", 2, 1) in places(1)
    assert places(2) == places(3) == places(4) == places(6) == []
    assert places(5) == [("gpl", 0, 0)] and found[5].n_words == 3
    assert places(7) == [("mit", 1, 1)]


def test_one_letter_does_not_name_another_license():
    sought = [license_scan.Notice(label, phrase, 12) for label, phrase in license_scan.NOTICES]
    labels = lambda text: {m["label"] for m in license_scan.scan(text, sought)[1]}
    assert labels("a bit license") == labels("use it license free") == set()
    assert labels("under the MIT licence") == {"mit"}
    assert "cc-by-nc" not in labels("licensed under CC BY ND")
    assert "cc-by-nc" in labels("licenced under CC BY NC")


def test_headings_stay_whatever_their_id():
    page = """<article><h2 id="related-work">Related work</h2><p id="search">Found there.</p>
    <div id="related">More for you</div><p class="advert">Buy now</p></article>"""
    assert main_text.main_text(page) == "Related work\nFound there."
