"""The pipeline's stages on a small corpus that the test makes up."""

import random

import corpus_pipeline
from logweave.llm import bpe


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(8)
    text = lambda n=80: " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."
    item = text(25)
    docs = [(i, text()) for i in range(200)] + [(200 + i, "JUNK!! " * 60) for i in range(60)]
    docs += [(300, docs[3][1]), (301, docs[4][1] + " more"), (302, f"{text(40)} {item} {text(40)}")]
    folder = str(tmp_path)
    rows = [(i, t, "en", "src", len(t)) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in out} == set(range(200))
    assert all(r.intact and r.n_tokens > 0 for r in out)


def test_encoder_gets_small_batches(spark, monkeypatch, tmp_path):
    def sizes(docs, vocabulary):
        count = lambda batches: (b.select(["doc_id"]).append_column("token_ids", b["token_ids"]).append_column("intact", b["intact"]) for b in batches if b.nbytes < 2 * corpus_pipeline.BATCH_BYTES)
        rows = docs.selectExpr("doc_id", "binary(text) AS token_ids", "true AS intact")
        return rows.mapInArrow(count, "doc_id long, token_ids binary, intact boolean")

    monkeypatch.setattr(bpe, "encode_documents", sizes)
    docs = spark.range(0, 4000, 1, 1).selectExpr("id AS doc_id", "repeat('x', 2000) AS text")
    assert corpus_pipeline.encode_texts(spark, docs, str(tmp_path)).count() == 4000
