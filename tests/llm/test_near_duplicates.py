"""Near duplicates against all pairs. The texts are invented by the tests."""

import random

from logweave.llm.near_duplicates import band_plan, marked, near_duplicates

SCHEMA = "doc_id long, text string, class_id string"


def grams(text):
    words = (text or "").lower().split()
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else {()}


def brute_classes(texts):
    head = {i: i for i in texts}
    sets = {i: grams(t) for i, t in texts.items()}

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                head[y] = x
    return {i: top(i) for i in texts}


def brute_counts(texts):
    """How many texts with other words each text is similar to."""
    words = {i: tuple((t or "").lower().split()) for i, t in texts.items()}
    sets = {w: grams(" ".join(w)) for w in words.values()}
    alike = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    return {i: sum(alike(sets[w], other) for v, other in sets.items() if v != w) for i, w in words.items()}


def check_links(rows, texts):
    """The links are similar pairs, as similar as they say, and connect whole classes. None
    is missing from their number."""
    assert {r.doc_id: r.n_links for r in rows} == brute_counts(texts)
    head = {r.text_id: r.text_id for r in rows}

    def top(i):
        while head[i] != i:
            i = head[i]
        return i

    for r in rows:
        for link in r.links:
            one, other = grams(texts[r.doc_id]), grams(texts[link.text_id])
            assert link.similarity == len(one & other) / len(one | other) >= 0.8
            x, y = sorted((top(r.doc_id), top(link.text_id)))
            head[y] = x
    assert {r.doc_id: top(r.text_id) for r in rows} == {r.doc_id: r.class_id for r in rows}


def test_same_classes_as_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = {0: None, 1: "", 2: "one two", 3: "One  two", 4: "one two three"}
    for group in range(12):
        base = [word() for _ in range(rng.randint(60, 150))]
        for copy in range(rng.choice([1, 2, 15])):  # a chain of edits, so that some copies only link through others
            if copy:
                base = list(base)
                base[rng.randrange(len(base))] = word()
            texts[len(texts)] = " ".join(base)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA)
    rows = near_duplicates(docs, recall=0.9999).collect()
    assert {r.doc_id: r.class_id for r in rows} == brute_classes(texts)
    check_links(rows, texts)


def test_links_of_a_large_class(spark):
    """Many near copies of one text; not all pairs are similar."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(100)]
    texts = {}
    for copy in range(300):
        edited = list(base)
        for at in rng.sample(range(100), copy % 4):
            edited[at] = word()
        texts[copy] = " ".join(edited)
    docs = spark.createDataFrame([(i, t, "") for i, t in texts.items()], SCHEMA)
    rows = near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in rows} == brute_classes(texts)
    check_links(rows, texts)


def test_copies_edited_to_around_the_threshold(spark):
    """Many copies of one text, from hardly edited to hardly alike, share buckets; some
    ids occur twice, also with another text."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    base = [word() for _ in range(120)]
    texts = {}
    for copy in range(60):
        edited = list(base)
        for at in rng.sample(range(120), copy % 12):
            edited[at] = word()
        texts[copy] = " ".join(edited)
    rows = [(i, t, "") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[:5], SCHEMA)
    found = near_duplicates(docs, recall=0.9999).collect()
    assert len(found) == 65
    assert {r.doc_id: r.class_id for r in found} == brute_classes(texts)
    mixed = spark.createDataFrame(rows + [(59, texts[3], "")], SCHEMA)
    assert near_duplicates(mixed).count() == 61


def test_nulls_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", ""), (1, "a b c d e f", ""), (None, "a b c d e f", "")], SCHEMA)
    assert [(r.doc_id, r.class_id) for r in near_duplicates(docs).collect()] == [(1, 1), (1, 1)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_band_plan_reaches_its_recall():
    bands, rows = band_plan(0.8, 0.999, 160)
    assert bands * rows <= 160 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_marked_rows_hold_all_ids_and_few_others(spark):
    docs = spark.range(-5000, 45000).selectExpr("id AS doc_id", "'x' AS text")
    wanted = {r.id for r in spark.range(-5000, 45000, 37).collect()}
    found = [r.doc_id for r in marked(docs, "doc_id", spark.range(-5000, 45000, 37)).collect()]
    assert wanted <= set(found) and len(found) == len(set(found)) < len(wanted) + 50
    assert marked(docs, "doc_id", spark.range(0)).count() == 0
