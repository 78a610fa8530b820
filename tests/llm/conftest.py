import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sample_texts(count=150, seed=1):
    """Texts made up for the tests, with copies, near copies and odd cases."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeoéß") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    texts = [None, "", " ", "\n\n", "one", "a b c d", "ß é 漢字 😀", "x " * 5000, "no-space" * 900, "\x1c\x85 odd spaces\x00", "a\tb", "a b", " a  b "]
    while len(texts) < count:
        if rng.random() < 0.2:
            texts.append(rng.choice(texts))
        elif rng.random() < 0.2 and texts[-1]:
            changed = texts[-1].split(" ")
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
        else:
            texts.append("".join(rng.choice(words) + rng.choice(["", "", ".", ",\n"]) + " " for _ in range(rng.randint(3, 300))))
    return texts


def rows_of(texts):
    return [(k, t, "en", [None, "a", "b", "é", "c"][k % 5], None if t is None else len(t)) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def texts():
    return sample_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """All texts, in several partitions; ``doc_id`` is the place in ``texts``."""
    return spark.createDataFrame(rows_of(texts), DOCS).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def odd_docs(spark, docs):
    """Null identifiers, repeated rows, and columns named like the operators' own."""
    rows = [(None, "lost words of a text", "x"), (None, "lost words of a text", "x"), (7, "same row twice", "x"), (7, "same row twice", "x"), (8, None, None)]
    clashing = "doc_id long, text string, source string, row string, kept int, copies int, k1 int, row_key int, size int, verdict int, score int"
    return spark.createDataFrame([(*r, "r", 1, 2, 3, 4, 5, 6, 7) for r in rows], clashing)


@pytest.fixture(scope="session")
def few_labels(spark):
    return spark.createDataFrame([(k, None if k % 11 == 0 else int(k % 7 > 0), 0) for k in range(150)] + [(None, 1, 0), (3, 1, 0)], "doc_id long, quality long, toxic long")
