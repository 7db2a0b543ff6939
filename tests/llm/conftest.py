import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls, an empty text, a repeated row, ties and a long text."""
    long = " ".join(f"w{k}" for k in range(400))
    near = long.replace("w7 ", "x7 ")
    rows = [(1, long, "en", "a"), (2, near, "en", "b"), (3, None, None, None), (4, "", "en", "a"), (5, " \n\t", "de", "b"),
            (6, "one two", "en", "a"), (7, "one two", "en", "b"), (7, "one two", "en", "b"), (None, long, "en", "a"),
            (8, " ".join(f"z{k}" for k in range(60)) + " " + " ".join(f"w{k}" for k in range(100, 160)), "en", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
