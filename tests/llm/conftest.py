"""Small documents built for the tests: invented words, copies, odd rows and columns whose names clash."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, ids string, epoch string"


def invented_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    parts = [f"w{rng.randrange(vocabulary)}x" for _ in range(words)]
    return " ".join(w.title() if i % 9 == 0 else w for i, w in enumerate(parts)).replace(" W1", "\nW1")


@pytest.fixture(scope="session")
def texts() -> dict:
    rng = random.Random(5)
    found = {i: invented_text(rng, rng.randrange(20, 120)) for i in range(1, 40)}
    found |= {40: found[3], 41: found[3].upper(), 42: found[4] + " extra", 43: None, 44: "", 45: " \t\n ", 46: "one", 47: "Two words",
              48: "É é A a", 49: "日本語 のテスト 🎉", 50: invented_text(rng, 30_000), 51: "a\x1cb\x85c\xa0d  e\r\n\r\nf", 52: "x" * 50_000}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"site{i % 4}", 0, "?", "?", "?") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
