import pytest
from pyspark.sql import Row

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty and blank ones, odd white space, few words, repeats, non-ASCII letters, a long one."""
    base = "the quick brown fox jumps over the lazy dog while seven wizards box quietly near the old stone bridge"
    return [
        None, "", "   \n\t", "one", "Two Words", "a\x0bb\x0cc\rd e", base, base, base.upper() + " Today",
        f"{base} again", "Ünïcode ÄÖ words ß and more words here", "x" * 5000, " ".join(f"w{i % 977}" for i in range(90_000)),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with null and repeated sources, and one row twice."""
    rows = [Row(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[6:7], DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


def clashing(docs):
    """``docs`` with extra columns, named like some that the operators make on the way."""
    names = ["row", "slot", "size", "position", "taken_id", "group", "document", "fingerprint", "found", "f", "score"]
    return docs.selectExpr("*", *(f"doc_id AS `{n}`" for n in names))
