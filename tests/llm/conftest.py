import pytest

# Made-up rows with what stored text may hold: nulls, empty and blank texts, copies, ties,
# repeated rows, signs of several planes, and one long text.
ODD_TEXTS = [
    None, "", "   \n", "One two three four five.", "ONE two three four five.", "one two", "x",
    "İx ǅ ß 𝒳𝒳 日本語 a\x00b", "word " * 30_000, "Tab\tand\x0bline\x0cbreaks\r\nhere", "One two three four five.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts in a table whose further columns have names that operators might use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "s", i, "b", "d", 1, 2, 3, True) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], (None, "no id", "en", "s", 0, "b", "d", 1, 2, 3, True)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, body string, digest string, "
              "n long, keep_id long, row long, good boolean")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
