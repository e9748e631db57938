import pytest

# Made-up texts: copies in other case, ties, nulls, empty ones and one without words.
TEXTS = [
    (5, "The quick brown fox\njumps over the lazy dog tonight\nand rests"),
    (2, "THE QUICK brown fox\njumps over the lazy dog tonight\nand rests"),
    (9, "Another text\n  Jumps over the lazy dog tonight \nends here"),
    (1, None), (7, ""), (3, " \t\n"), (4, "école ÉCOLE 123"), (8, "École ÉCOLE 123"), (6, "x" * 5000), (None, "no id"),
]


@pytest.fixture(scope="session")
def texts(spark):
    """Small documents with columns named like the operators' results and helper columns."""
    rows = [(i, t, "old", 0, "b") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept string, row_key int, __bits string").repartition(3)


@pytest.fixture(scope="session")
def nothing(texts):
    return texts.limit(0)
