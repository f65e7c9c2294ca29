"""Rows for the corpus operators: the sample tables, and odd rows made up for the tests."""

from __future__ import annotations

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

#: Column names that operators might use inside, beside the documents' own.
CLASHES = {"row": "string", "key": "long", "text_hash": "long", "fp": "long", "copies": "int", "spans": "string", "word": "string", "kept": "boolean", "host": "string"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` {t}" for c, t in CLASHES.items())


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts, all made up: nulls, blanks, repeats, shared passages and a very long text."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Äpfel", "étude", " ", "Σας", "日本語", "🙂", "<|endoftext|>"]
    prose = lambda n: " ".join(chance.choice(words) for _ in range(n))
    shared, menu = prose(160), "Home | About | Contact"
    texts = [(None, None), (None, "no id"), (1, None), (2, ""), (3, " \t\n\r\n "), (4, "\n\n"), (5, "one"), (6, "a" * 3000), (6, "a" * 3000), (6, "b" * 3000), (-7, "ab" * 900)]
    for i in range(30):
        texts.append((100 + i, f"{prose(80)}\n  {menu.upper() if i % 2 else menu}\t\n{prose(30)}"))
    texts += [(200 + i, f"{prose(5 * i)} {shared} {prose(90)}") for i in range(6)]
    texts += [(300 + i, f"{shared} {shared}") for i in range(12)]
    texts += [(399, f"{prose(90)} {'x' * 700} {prose(9)} {'x' * 450}"), (400, prose(60_000)), (401, "same words " * 200), (401, "same words " * 200)]
    return texts


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, "en", "a.example" if (i or 0) % 3 else None, None, *[None] * len(CLASHES)) for i, t in odd_texts()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(params=["odd_rows", "sf0.001", "odd"])
def folder(request, spark, data_root, odd_documents, tmp_path_factory):
    """A folder with ``documents.parquet``: the odd rows above, and two sample tables."""
    if request.param != "odd_rows":
        return str(data_root / request.param)
    path = tmp_path_factory.getbasetemp() / "odd_rows"
    if not path.exists():
        odd_documents.write.parquet(f"file://{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="session")
def empty_folder(no_documents, spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    no_documents.write.parquet(f"file://{path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"file://{path}/embeddings.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"file://{path}/pages.parquet")
    return str(path)
