"""Language labels on held-out and code-switched texts made up of invented words."""

import itertools
import random

import numpy as np
import pytest

from medintake.llm import language_id, spans

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["schl", "ung", "ber", "öt"], "xc": ["ción", "el", "os", "añ"]}


def made_words(language, count, pick):
    return ["".join(pick.choices(SYLLABLES[language], k=pick.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(made_words(lang, 60, pick)), lang) for i, lang in enumerate(sorted(SYLLABLES) * 60)]
    rows += [(1000, None, "xa"), (1001, "ka to", None), (1002, "12 - 7", "xz"), (1003, "", "xz")]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3))


def test_switches_of_language_are_found(spark, model):
    pick = random.Random(6)
    order = ["xa", "xb", "xa", "xc"]
    pieces = [made_words(lang, size, pick) for lang, size in zip(order, (40, 12, 15, 60), strict=True)]
    text = " ".join(itertools.chain(*pieces))
    docs = spark.createDataFrame([(1, text, "x"), (1, "ka", "x")], "doc_id long, text string, score string")
    rows = language_id.label(docs, model).collect()
    assert [r.lang_pred for r in rows] == ["xc", "xa"] and all(0 < r.score <= 1 for r in rows)
    runs = rows[0].runs
    assert [r.lang for r in runs] == order
    assert all(abs(r.words - len(p)) <= 1 for r, p in zip(runs, pieces, strict=True))
    assert sum(r.words for r in runs) == 127 and runs[0].start == 0


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [None, "", " \n", "12 + 30 = 42", "— … ‰", "7 ka"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_id.label(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 5 + ["xa"]
    assert [r.score for r in rows[:5]] == [0.0] * 5


def test_nothing_to_learn_from(spark, no_docs):
    docs = no_docs.selectExpr("doc_id", "text", "source AS lang")
    assert language_id.train(docs) is None
    assert language_id.label(docs, None).count() == 0
    one = spark.createDataFrame([(1, "ka to")], "doc_id long, text string")
    assert language_id.label(one, None).first()[:3] == (1, "und", 0.0)


def test_long_texts_are_labelled_in_parts(spark, model, monkeypatch):
    pick = random.Random(7)
    text = " ".join(made_words("xb", 3000, pick) + made_words("xc", 1000, pick))
    monkeypatch.setattr(language_id, "PART_BYTES", 500)
    batch = spark.createDataFrame([(4, "ka", True), (5, text, True), (6, None, False)], "doc_id long, text string, has_letter boolean")
    (found,) = language_id._label(iter(batch.toArrow().combine_chunks().to_batches()), model)
    first, second, third = found.to_pylist()
    assert (first["lang_pred"], second["lang_pred"], third["lang_pred"]) == ("xa", "xb", "und")
    assert sum(r["words"] for r in second["runs"]) == 4000
    starts = [r["start"] for r in second["runs"]]
    assert starts == sorted(starts) and all(s == 0 or text.encode()[s - 1] == 32 for s in starts)


def test_messages_are_those_of_all_paths(model):
    """Probabilities of short sequences against sums over every labelling."""
    pick = np.random.default_rng(8)
    kinds, sizes = len(model.languages), [1, 4, 3]
    scores = pick.normal(size=(sum(sizes), kinds))
    first = np.zeros(len(scores), dtype=bool)
    first[[0, 1, 5]] = True
    found = language_id.messages(scores, first, model).probabilities()
    at = 0
    for size in sizes:
        total = np.zeros((size, kinds))
        for path in itertools.product(range(kinds), repeat=size):
            weight = model.starts[path[0]] + sum(scores[at + i, k] for i, k in enumerate(path))
            weight += sum(model.moves[a, b] for a, b in itertools.pairwise(path))
            total[np.arange(size), path] += np.exp(weight)
        assert np.allclose(found[at : at + size], total / total.sum(axis=1, keepdims=True))
        at += size


def test_parts_hold_the_whole_text():
    import pyarrow as pa

    texts = pa.array(["one two  three", None, "", "x" * 40 + " y", "four"]).slice(0)
    parts, owner = spans.parts(texts, 4)
    joined = ["".join(p for p, o in zip(parts.to_pylist(), owner, strict=True) if o == i) for i in range(5)]
    assert joined == ["one two  three", "", "", "x" * 40 + " y", "four"] and len(parts) > 5
