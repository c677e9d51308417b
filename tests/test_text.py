"""Text jobs against plain loops over whole documents."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from medintake.operators import text as ops
from medintake.plans import text as plans
from tests.compare import spark_rows


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def brute(docs):
    out = {k: [] for k in ["dedupe_sentences", "distinct_words", "palindrome_tokens", "title_case_and_acronym", "character_counts", "character_profile"]}
    for d, t in docs:
        out["dedupe_sentences"].append((d, None if t is None else ". ".join(dict.fromkeys(t.split(". ")))))
        if t is None:
            continue
        words = t.split()
        for w in dict.fromkeys(words):
            out["distinct_words"].append((d, w))
            if w == w[::-1]:
                out["palindrome_tokens"].append((d, w))
        ups = [w[0].upper() for w in words]
        out["title_case_and_acronym"].append((d, " ".join(u + w[1:] for u, w in zip(ups, words)), "".join(ups)))
        counts, first = {}, {}
        for i, c in enumerate(t):
            counts[c] = counts.get(c, 0) + 1
            first.setdefault(c, i)
        for c in counts:
            out["character_counts"].append((d, c, counts[c], first[c]))
        vowels = sum(1 for c in t if c in "aeiou")
        unique = next((c for c in t if counts[c] == 1), None)
        out["character_profile"].append((d, vowels, len(t) - vowels, len(set(t) & set("aeiou")), unique))
    return {k: sorted(v, key=_key) for k, v in out.items()}


@pytest.fixture(scope="module")
def expected(small_dir, odd_dir):
    res = {}
    for d in (small_dir, odd_dir):
        rows = pq.read_table(f"{d}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
        res[d] = brute([(r["doc_id"], r["text"]) for r in rows])
    return res


NAMES = ["dedupe_sentences", "distinct_words", "palindrome_tokens", "title_case_and_acronym", "character_counts", "character_profile"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_loops(spark, request, expected, name, which):
    d = request.getfixturevalue(which)
    assert spark_rows(getattr(plans, name)(spark, d)) == expected[d][name]


def test_example_texts(spark):
    texts = [
        (1, "this is login. i am from chennai. this is login. this is not login"),
        (2, "spark is a great language spark spark language"),
        (3, "daskldljcccccc"),
        (4, "aaaaa"),
        (5, "spark adbda jijbjij viviviv"),
        (6, "adk flkj ioejr aldfkj"),
        (7, "ola  bem\ttudo ßim"),
        (8, ""),
        (9, None),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    dedupe = {r.doc_id: r.text_out for r in ops.dedupe_sentences(docs).collect()}
    assert dedupe[1] == "this is login. i am from chennai. this is not login"
    assert dedupe[8] == "" and dedupe[9] is None
    words = ops.distinct_words(docs).where("doc_id = 2").count()
    assert words == 5
    prof = {r.doc_id: r for r in ops.character_profile(docs).collect()}
    assert (prof[3].vowels, prof[3].others, prof[3].first_unique) == (1, 13, "a")
    assert prof[4].first_unique is None and prof[8].vowels == 0 and 9 not in prof
    pal = sorted(r.word for r in ops.palindrome_tokens(docs).where("doc_id = 5").collect())
    assert pal == ["adbda", "jijbjij", "viviviv"]
    title = {r.doc_id: (r.title, r.acronym) for r in ops.title_case_and_acronym(docs).collect()}
    assert title[6] == ("Adk Flkj Ioejr Aldfkj", "AFIA")
    assert title[7] == ("Ola Bem Tudo SSim", "OBTSS")
    assert title[8] == ("", "")


def test_characters_of_long_texts(monkeypatch):
    text = "".join(chr(ord("a") + k * k % 97 + (k % 5) * 4000) for k in range(5000)) + "é😀"
    for size in (7, 1 << 20):
        monkeypatch.setattr(ops, "SLICE_CHARACTERS", size)
        codes, counts, firsts = ops.character_use(text)
        assert {chr(c): (n, f) for c, n, f in zip(codes.tolist(), counts.tolist(), firsts.tolist(), strict=True)} == {
            c: (text.count(c), text.index(c)) for c in set(text)
        }
    assert [len(column) for column in ops.character_use("")] == [0, 0, 0]
