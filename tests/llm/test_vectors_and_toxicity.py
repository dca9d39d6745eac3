from __future__ import annotations

import random

import numpy as np

from cargolake.llm.nearest_vectors import nearest_neighbours
from cargolake.llm.toxicity import Reader, character_model, drop_toxic, restore, toxicity_score


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(5)
    vectors = {n: v.tolist() for n, v in enumerate(rng.normal(size=(300, 8)))}
    vectors.update({300: vectors[3], 301: vectors[3]})
    odd = [(302, None), (303, [0.0] * 8), (304, [1.0, None] * 4), (305, [float("nan")] * 8), (None, vectors[4])]
    table = spark.createDataFrame([*vectors.items(), *odd], "id long, vector array<double>")
    found = nearest_neighbours(table.where("id % 50 = 3 or id > 300"), table, 5).collect()
    distance = lambda a, b: float(np.sqrt(((np.array(vectors[a]) - np.array(vectors[b])) ** 2).sum()))
    expected = {
        (q, k + 1): near[1]
        for q in vectors if q % 50 == 3 or q > 300
        for k, near in enumerate(sorted((distance(q, v), v) for v in vectors if v != q)[:5])}
    assert {(r.query_id, r.rank): r.vec_id for r in found} == expected
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_toxic_documents_are_found_in_disguise(spark):
    """All texts are made up for the test; "grumblepot" and "fiddlewit" stand for insults."""
    rng = random.Random(3)
    words = "morning river letter window stone harbour garden people little answer".split()
    rows = []
    for n in range(400):
        text = rng.choices(words, k=20)
        if n % 4 == 0:
            text.insert(rng.randint(0, 20), rng.choice(["grumblepot", "fiddlewit"]))
        rows.append((n, " ".join(text), int(n % 4 == 0)))
    hidden = ["you f1ddlew1t", "f i d d l e w i t", "grrrumblepot", "ggrumblepot", "grummblepott", "f!ddlewit!", "gr" + "u" * 90 + "mblepot"]
    hidden += [" ".join("morninglittlegardenandagrumblepotpeople"), " ".join("harbourpeoplemorningfiddlewitwindow")]
    tests = [(1000 + n, f"river stone {t} letter", 1) for n, t in enumerate(hidden)] + [(2000, "river stone", 0), (2001, "", 0), (2002, None, 0)]
    docs = spark.createDataFrame(rows + tests, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 1000").select("doc_id", "toxic")
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(docs, labels).alias("score")).collect()}
    assert all((scores[n] >= 0.7) == bool(toxic) for n, _, toxic in rows + tests)
    assert restore("w1nd0w", character_model(docs)) == "window"
    assert drop_toxic(docs.limit(0), labels.limit(0)).count() == 0


def test_signs_at_the_edge_of_a_word_are_read_as_letters(spark):
    """The words are made up for the test."""
    docs = spark.createDataFrame([("inkwell island lantern illness little",) for _ in range(50)], "text string")
    read = Reader(character_model(docs))
    assert "inkwell" in read("!nkwell") and "island" in read("(!sland!)") and "lantern" in read("**lantern!**")
    assert "inkwell" in read(" ".join("inkwell" * 400))


def test_letters_of_any_alphabet_count_as_themselves(spark):
    """The texts are made up for the test."""
    docs = spark.createDataFrame([("élève été forêt дорога молоко",)] * 60 + [("\0",), ("",), (None,), ("é",)], "text string")
    costs = character_model(docs)
    assert costs("élèv") < costs("élév") and costs("локо") < costs("лоро")
    assert restore("é l è v e", costs) == "élève" and restore("f0rêt", costs) == "forêt"
    assert costs.counts["ève "] == 60
    every = "".join(map(chr, range(0x4E00, 0x9FFF))) + "".join(map(chr, range(0x20000, 0x2A000)))
    assert character_model(spark.createDataFrame([(every,)], "text string")).counts[every[30000:30004]] == 1
