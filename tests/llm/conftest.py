import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, with columns whose names operators use too."""

    def build(rows):
        full = [(i, t, None if i is None else "en", None if i in (None, 3) else f"s{i % 3}", None if t is None else len(t), "x", 1, 2) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS + ", fingerprint string, taken int, repeats int")

    return build


@pytest.fixture
def words():
    """Texts of made-up words that never repeat: ``words(n, start)``."""
    return lambda n, start=0: " ".join(f"w{start + i}x" for i in range(n))
