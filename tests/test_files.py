"""Text and JSON file folders, including files read in many splits."""

from logweave.operators import departments


def test_text_after_a_json_value_is_malformed(spark):
    # Documents made up for the test; only the first and the last are valid.
    bodies = ['{"Name":"a"}', '{"Name":"a"} trailing', '{"Name":"a"}{"Name":"b"}', '{"Name":"a"},{"Name":"b"}', ' [{"Name":"c"}] \n']
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    assert sorted((r.doc_id, r.Name) for r in departments.department_rows(docs).collect()) == [(0, "a"), (4, "c")]
    assert departments.malformed_documents(docs).first()["n_malformed"] == 3
