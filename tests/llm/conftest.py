from __future__ import annotations

import random

import pytest

WORDS = "the on parcel river stone light of a to green morning letter window north quiet harbour seven lamps and".split()


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose, exact and near copies, shared passages, empty, NULL, odd white space and signs."""
    rng = random.Random(7)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(5, 120))) for _ in range(40)]
    near = [p.replace(" river ", " brook ", 1) for p in prose[:15]] + [p + " end" for p in prose[5:20]]
    passage = "This made-up notice stands in many texts and is well over one hundred bytes long, so that it counts as repeated."
    shared = [f"{a} {passage} {b}" for a, b in zip(prose[20:30], prose[30:40])]
    odd = [None, "", " ", "\n\t", "a", "one two", "Größe ΣΑΣ 'S it's x\x1cy", "x<|endoftext|>y", "aaaa " * 60, "word " * 3000]
    return prose + near + shared + prose[:10] + odd


@pytest.fixture(scope="session")
def docs(spark, texts, tmp_path_factory):
    """The texts as a stored table with an extra column whose name the operators use themselves."""
    rows = [(n, t, ["a", "b", None][n % 3], n) for n, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("run") / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, source string, row_no long").repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def nothing(docs, spark):
    return spark.createDataFrame([], docs.schema)
