"""Tokenizer, campus graph, keyed store and department rules on small inputs."""

import pytest
from pyspark.sql import functions as F

from logweave.operators import departments, graph, keyed, text
from logweave.sources.tables import STORE_SCHEMA


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb\t", ["a\tb\t"]),
        ("x\r", ["x\r"]),
        ("Tavo, tavo x", ["Tavo,", "tavo x"]),
    ],
)
def test_tokens(spark, line, tokens):
    df = spark.createDataFrame([(1, line)], "line_id long, line string")
    got = [(r.pos, r.token) for r in text.tokenize(df).orderBy("pos").collect()]
    assert got == list(enumerate(tokens, start=1))


def _campus(spark):
    # Subjects, teachers and students made up for the test, plus a repeated id,
    # an edge to a missing vertex and a parallel edge.
    nodes = [(1, "English"), (2, "Math"), (3, "Science"), (4, "T4"), (5, "T5"), (6, "T6")] + [
        (i, f"S{i}") for i in range(7, 13)
    ] + [(5, "A5"), (13, "MATH"), (14, "math ")]
    links = [(4, 1, "teaches"), (5, 2, "teaches"), (6, 3, "teaches"), (7, 3, "Enrolled"), (8, 3, "Enrolled"),
             (9, 2, "Enrolled"), (10, 2, "Enrolled"), (11, 1, "Enrolled"), (12, 1, "Enrolled"),
             (9, 2, "Enrolled"), (12, 99, "enrolled"), (7, 13, "enrolled"), (8, 14, "enrolled")]
    n = spark.createDataFrame(nodes, "node_id long, attr string")
    e = spark.createDataFrame(links, "src long, dst long, label string")
    return graph.build_vertices(n, e), e, n


def test_small_graph(spark):
    v, e, n = _campus(spark)
    assert graph.graph_counts(v, e).first().asDict() == {"n_vertices": 15, "n_edges": 13}
    names = {r.id: r.attr for r in v.collect()}
    assert names[5] == "A5" and names[99] is None
    assert [r.id for r in graph.missing_endpoints(n, e).collect()] == [99]
    t = graph.triplets(v, e)
    assert t.count() == 13 and t.where(F.col("dst") == 99).first().dst_attr is None
    math = sorted((r.src, r.dst) for r in graph.in_neighbors(v, e, "math").collect())
    assert math == [(5, 2), (7, 13), (9, 2), (9, 2), (10, 2)]
    first, second = graph.split_by_label(e)
    assert graph.union_all(first, second).count() == 13
    subj = {r.subject_id: (r.subject, r.n_students, r.n_teachers) for r in graph.subject_enrollment_counts(v, e).collect()}
    assert subj[2] == ("Math", 2, 1) and subj[1] == ("English", 2, 1) and subj[99] == (None, 1, 0)


def _store(spark, rows):
    cols = keyed.STORE_COLUMNS
    full = [dict(zip(cols, (r + (None,) * len(cols))[: len(cols)])) for r in rows]
    schema = ", ".join(f"{c} {STORE_SCHEMA[c].dataType.simpleString()}" for c in cols)
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in full], schema)


def test_store_resolution_and_latest(spark):
    base = 1_700_000_000_000_000
    rows = [
        # ip, date, record_id, write_time_us, client, user, method
        ("a", "d1", 1, base, "-", "-", "GET"),
        ("a", "d1", 2, base + 5, "-", "-", "POST"),  # replaces the GET
        ("b", "d1", 3, base + 10, "-", "-", "GET"),
        ("b", "d1", 3, base + 10, "-", "-", "GET"),  # replayed copy
        ("c", "d1", 4, base + 200, "-", "-", "GET"),  # b, c and d share a millisecond
        ("d", "d0", 5, base + 300, "-", "-", "GET"),
        ("f", "d1", 7, base + 5_000, "-", "-", "GET"),
        ("e", "d1", 6, base + 999_000, "-", "-", "MGET"),
    ]
    current = keyed.resolve(_store(spark, rows))
    assert current.count() == 6
    assert sorted(r.ip for r in keyed.current_gets(current).collect()) == ["b", "c", "d", "f"]
    latest = [(r.rank, r.ip) for r in keyed.latest_requests(current).collect()]
    assert latest == [(1, "f"), (2, "b"), (3, "c"), (4, "d")]
    assert [r.ip for r in keyed.latest_requests(current, 2).collect()] == ["f", "b"]


def test_store_folders_replay_and_compaction(spark, tmp_path):
    root = str(tmp_path / "store")
    base = 1_700_000_000_000_000
    keyed.seed_store(_store(spark, [("a", "d1", 1, base, "-", "-", "GET")]), root)
    batch = _store(spark, [("a", "d1", 2, base + 1, "-", "-", "POST"), ("b", "d1", 3, base + 2, "-", "-", "GET")])
    keyed.write_batch(batch, 0, root)
    keyed.write_batch(batch, 0, root)  # a retried batch replaces itself
    before = sorted(tuple(r) for r in keyed.read_store(spark, root).collect())
    compacted = sorted(tuple(r) for r in keyed.compact_store(spark, root).collect())
    after = sorted(tuple(r) for r in keyed.read_store(spark, root).collect())
    assert before == compacted == after and len(after) == 2
    keyed.write_batch(_store(spark, [("b", "d1", 4, base + 3, "-", "-", "PUT")]), 1, root)
    assert {r.ip: r.method for r in keyed.read_store(spark, root).collect()} == {"a": "POST", "b": "PUT"}


def test_department_rows(spark):
    # JSON documents made up for the test.
    docs = [
        (1, '[{"Name":"a","No_Of_Emp":12.0,"No_Of_Supervisors":"3"}, 5, {"Name":7,"No_Of_Emp":12.5}]'),
        (2, '{"No_Of_Emp":1e3, "Name":" x ", "Extra": {"k": 1}}'),
        (3, "[]"),
        (4, None),
        (5, '{"Name": "cut'),
        (6, '[\n {"Name": "DEPT_OPS", "No_Of_Emp": null}\n]'),
    ]
    df = spark.createDataFrame(docs, "doc_id long, body string")
    rows = sorted(tuple(r) for r in departments.department_rows(df).collect())
    assert rows == [(1, 0, "a", 12, None), (1, 2, None, None, None), (2, 0, " x ", 1000, None), (6, 0, "DEPT_OPS", None, None)]
    assert departments.malformed_documents(df).first().n_malformed == 1
    types = {r.field: r.type for r in departments.json_schema_report(df).collect()}
    assert types == {"Name": "string", "No_Of_Emp": "double", "No_Of_Supervisors": "string", "Extra": "struct<k:bigint>"}


def test_repeated_members_and_long_numbers(spark):
    """The documents are made up for the test."""
    docs = [
        (1, '{"Name":"A","No_Of_Emp":1,"Name":"B"}'),
        (2, '{"n": 12345678901234567890, "s": "x: 12345678901234567890", "f": 12345678901234567890.5}'),
        (3, '{"n": -7, "m": 12.0, "o": {"a: INT": 1, "b, c": "d"}}'),
        (4, '{"Name": "cut'),
    ]
    df = spark.createDataFrame(docs, "doc_id long, body string")
    assert [(r.doc_id, r.Name, r.No_Of_Emp) for r in departments.department_rows(df).where("Name IS NOT NULL").collect()] == [(1, "B", 1)]
    assert departments.malformed_documents(df).first()["n_malformed"] == 1
    types = {r.field: r.type for r in departments.json_schema_report(df).collect()}
    assert types == {
        "Name": "string", "No_Of_Emp": "bigint", "n": "bigint", "s": "string", "f": "double", "m": "double",
        "o": "struct<`a: INT`:bigint,`b, c`:string>",
    }


def test_keywords_set_files_apart(spark):
    """Three made-up files; one has no words and still counts as a file."""
    lines = [("a", "the cat the cat  dog"), ("a", "the"), ("b", "the dog"), ("b", "Cat"), ("c", "")]
    found = text.keywords(spark.createDataFrame(lines, "file_name string, line string"), k=2).orderBy("file_name", "rank").collect()
    assert [(r.file_name, r.rank, r.word, r.n, r.n_files, r.score) for r in found] == [
        ("a", 1, "cat", 2, 1, 2.197225), ("a", 2, "the", 3, 2, 1.216395), ("b", 1, "Cat", 1, 1, 1.098612), ("b", 2, "dog", 1, 2, 0.405465)
    ]
    assert text.keywords(spark.createDataFrame(lines[:2], "file_name string, line string")).count() == 0
