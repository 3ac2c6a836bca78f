"""Small document tables that the tests build, odd rows included."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size long, part int"


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Invented text in which a few words are frequent."""
    names = ["".join(random.Random(i).choices("abcdefghiklmnoprstu", k=2 + len(str(i)))) for i in range(vocabulary)]
    draw = random.Random(seed)
    return " ".join(names[int(draw.random() ** 4 * vocabulary)] for _ in range(words))


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\n", "one", "a b c", "é́ 漢字　x\x1cy\x85z", "<|endoftext|> it's", "x" * 5000,
            "tail  \n", " lead", "A  B\tC", prose(1, 30_000)]


@pytest.fixture(scope="session")
def documents(spark):
    """Odd and ordinary texts, repeated rows and ids, null ids and sources, and columns with names used inside."""
    texts = odd_texts() + [prose(s, 20 + 13 * s) for s in range(2, 60)]
    rows = [(i, t, ["en", "de", None][i % 3], [None, "web", "books", "Ärzte", "web"][i % 5], 1, "k", 5, 1)
            for i, t in enumerate(texts)]
    rows += [rows[20], rows[20], (21, "other text", "en", "web", 1, "k", 5, 1), (None, "no id", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
