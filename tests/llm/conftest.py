import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, n long, id string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up rows: copies, near copies, shared passages, a long text, and missing or empty values."""
    rng = random.Random(5)
    base = [words(rng, 120) for _ in range(12)]
    passage = words(rng, 90)
    texts = [*base, base[0], base[1] + " extra", base[2].replace("a", "b", 1), f"{base[3]}\n{passage}\n{base[4]}",
             f"é{passage}ü {base[5]}", "", "", None, " \t\n", "ab " * 700, "x" * 3000, words(rng, 4000), "Ein Wort"]
    return [*enumerate(texts), (None, base[6]), (None, "only here"), (3, base[3]), (30, "same id"), (30, "other text")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The rows with extra columns whose names could clash with working columns."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "r", 7, "x") for i, t in odd_texts], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
