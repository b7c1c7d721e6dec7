"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long, hashes string, n_words string"


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [rng.choice(words) for _ in range(n)]

    texts: list[str | None] = [" ".join(prose(rng.randint(1, 200))) for _ in range(30)]
    base, passage = prose(120), " ".join(prose(60))
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(1, 5)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [f"{' '.join(prose(5))} {passage}\n{' '.join(prose(4))}" for _ in range(5)]
    lines = [" ".join(prose(6)) for _ in range(9)]
    texts += ["\n".join(lines), "\n".join(["New start.", *lines[2:7], "New end."]), "\n".join(lines[:2])]
    texts += [texts[0], texts[0].upper(), texts[3], None, "", " \n\t ", "one", "one", "ONE two", "a\x0bb\x1cc d", " ".join(prose(9000)), "x" * 30_000]
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Documents with further columns whose names clash with the operators' own."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "h", "n") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
