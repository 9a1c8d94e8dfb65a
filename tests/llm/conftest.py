import random

import pytest

SCHEMA = "doc_id long, text string, lang string, kept string, first long, size int"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)

    def words(n):
        return [rng.choice("abcdefghij") + str(rng.randrange(60)) for _ in range(n)]

    passage, long = words(70), words(300)
    found = [" ".join(words(rng.randrange(1, 120))) for _ in range(25)]
    found += [" ".join(words(20) + passage + words(20)) for _ in range(5)]
    found += [" ".join(long)] * 3
    for i in (5, 40, 150):
        near = list(long)
        near[i] = "other"
        found.append(" ".join(near))
    repeated = "\n".join(["the same line of nine words comes here again"] * 4)
    odd = [None, "", " \t\n ", "é", repeated, "x" * 5000, "a  b\n\nc 　 d. E's, <|x|> ", "1 2 3 4"]
    return found + odd


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "k", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and repeated ids."""
    rows = [(None, "some words of a text", None, None, None, None)] * 2
    rows += [(7, "one text", "en", None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)
