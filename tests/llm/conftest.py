import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: null, empty, blank, very short, repeated and very long texts, and null columns."""
    long_text = " ".join(f"word{i % 997} of line{i % 89}" for i in range(9_000))
    texts = [None, "", " \n\t ", "One", "one two", "the same text in two rows", "the same text in two rows",
             "x" * 50_000, long_text, "漢字 かな 😀 é b\n\n\nend ", "<|endoftext|> a  b <|endoftext|>"]
    return [(i, t, None if i % 3 else "en", None if i % 2 else "web", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
