import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, salt int, n int"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text[, source]) rows.

    Its extra columns have names that the operators use inside, which must not matter.
    """
    def build(rows):
        return spark.createDataFrame(
            [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, "x", 1, 2) for r in rows], SCHEMA)

    return build


# Texts made up for the tests: null, empty, white space only, no letters, other scripts, a lone
# combining mark, very long, and one very long word.
ODD_TEXTS = [None, "", " \t\n ", "12 34 !?", "漢字 仮名", "́ é ÉCOLE", "word " * 30_000, "x" * 50_000]


@pytest.fixture
def odd_rows():
    return [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(100, "repeated row"), (100, "repeated row"), (None, "no id"), (None, None)]
