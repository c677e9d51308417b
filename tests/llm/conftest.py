import random

import pytest

SCHEMA = "doc_id long, text string, source string, kept string, ids string"


@pytest.fixture(scope="session")
def made_rows():
    """Made-up texts: copies, near copies, shared passages, empty, null and very long ones."""
    pick = random.Random(3)
    vocabulary = ["".join(pick.choices("abcdeé'#", k=pick.randint(1, 6))) for _ in range(300)]
    passage = " ".join(pick.choices(vocabulary, k=60))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "x " * 3000)]
    for i in range(6, 60):
        text = " ".join(pick.choices(vocabulary, k=pick.randint(1, 150)))
        rows.append((i, text + ("\n" + passage if i % 5 == 0 else "")))
    for i in range(60, 100):
        text = rows[6 + i % 12][1].split(" ")
        for _ in range(i % 4):
            text[pick.randrange(len(text))] = "new"
        rows.append((i, ("  " if i % 3 else " ").join(text)))
    return rows


@pytest.fixture(scope="session")
def made_docs(spark, made_rows):
    """The texts with a source and columns whose names operators use themselves."""
    rows = [(i, text, None if i % 7 == 0 else f"host{i % 3}", "k", "i") for i, text in made_rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
