"""Columns that are named like those an operator adds for itself come back as they were."""

from ledgerlens.llm import near_duplicates, passages


def test_input_columns_keep_their_values(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text + " first", "a", "b", "c"), (2, text + " second", "d", "e", "f"), (3, "alone", None, "h", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _ROW string, _spans string")
    once = near_duplicates.drop_near_duplicates(docs)
    assert once.columns == docs.columns and {tuple(r) for r in once.collect()} == {rows[0], rows[2]}
    cut = passages.cut_repeats(docs)
    assert cut.columns == docs.columns
    # One of the two alike has no words of its own left and goes.
    kept = {(r.doc_id, *r[2:]) for r in cut.collect()}
    assert len(kept) == 2 and kept < {(r[0], *r[2:]) for r in rows}
