import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for these tests: prose with copies and near copies, nulls in
    every column, empty and long texts, repeated rows, and columns whose names
    the operators use themselves."""
    draw = random.Random(7)
    words = ["the", "Lamp", "river,", "stone", "don't", "Über", "été", "12", "run.", "blue", "of", "İ", "\U0001F600"]
    shared = ["This line stands in very many of the documents.", "  THIS LINE stands in very many of the documents.\t",
              "Another long line that only a handful of documents share."]
    rows = []
    for i in range(120):
        lines = [" ".join(draw.choice(words) for _ in range(draw.randint(0, 30))) for _ in range(draw.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(draw.randint(0, len(lines)), shared[draw.randint(0, 1)])
        if i % 17 == 0:
            lines += [shared[2]] * 2
        rows.append([i, "\n".join(lines), draw.choice(["en", "fr", None]), f"s{i % 4}", 5])
    rows += [[200 + i, rows[i][1], None, None, None] for i in range(10)]                       # exact copies
    long = " ".join(draw.choice(words) for _ in range(6000))
    rows += [[300 + i, long + f" ending{i}", "en", "s1", 1] for i in range(12)]                # near copies
    rows += [[400, None, "en", "s1", 0], [401, "", "en", "s1", 0], [402, " \n\t\n", "en", None, 0],
             [403, "x" * 30_000, "en", "s1", 0], [404, "one", "en", "s1", 0], [404, "one", "en", "s1", 0],
             [None, "a row without an id", "en", "s1", 0], [405, "a<|endoftext|>b ~ \x1c \xa0ć\r\n", "en", "s2", 1]]
    names = ["key", "n", "shard", "start", "ids", "n_tokens", "dropped", "node", "fingerprint", "lane", "slot", "kept"]
    frame = spark.createDataFrame([tuple(r) for r in rows], SCHEMA).repartition(5)
    return frame.selectExpr("*", *[f"'extra' {name}" for name in names])


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
