import pytest

# Texts made up for these tests: nothing, white space only, ties, repeats, other scripts, one long word.
ODD_TEXTS = [None, "", " \t\n ", "one", "one", "one two three four", "Zażółć gęślą jaźń 漢字 かな 🙂 é", "x" * 5000, "a b " * 3000, "\n\n\n", "<|endoftext|> end"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with columns whose names the operators use inside."""

    def make(texts, source=None):
        rows = [(i, t, "en", (source or (lambda i: f"s{i % 3}"))(i), 7, "kept", [1]) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words int, row string, matches array<int>").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
