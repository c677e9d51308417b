"""Operators over document tables against plain restatements, on rows made for the test."""

import os
import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from medintake.llm import (
    byte_bpe,
    exact_dedup,
    language_model,
    license_scan,
    mixing,
    ngram_join,
    quality_rules,
    queries,
    token_counts,
)
from tests.compare import assert_same
from tests.llm import brute

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates_match_their_statement(spark, odd_dir):
    assert_same(queries.exact_duplicates(spark, odd_dir), queries.EXACT_DUPLICATES_SQL, odd_dir)


def test_one_row_of_each_text_stays(made_docs, made_rows):
    kept = exact_dedup.drop_duplicates(made_docs.union(made_docs))
    texts = {}
    for i, text in made_rows:
        texts.setdefault(" ".join(brute.re.split(r"[\x20\x09-\x0D]+", text or "")), i)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(texts.values())
    assert kept.columns == made_docs.columns


def test_rule_counts(made_docs, made_rows):
    got = quality_rules.judge(made_docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    texts = {i: text for i, text in made_rows if i != 5}
    assert {r.doc_id: tuple(r[n] for n in names) for r in got if r.doc_id != 5} == {
        i: brute.rule_counts(text) for i, text in texts.items()
    }
    assert all(r.base_failed for r in got if r.doc_id in (0, 1, 2, 5))


def test_bad_hosts_cost_only_documents_that_break_the_rule(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    marked = clean + " #" * 10
    rows = [(i, marked if i % 2 else clean, "bad") for i in range(40)]
    rows += [(100 + i, marked if i == 0 else clean, "good") for i in range(40)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {i for i in range(0, 40, 2)} | {100 + i for i in range(40)}


@pytest.mark.parametrize("common", [50, 10_000])
def test_token_counts_are_those_of_the_library(made_docs, made_rows, common):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    got = token_counts.count_tokens(made_docs, tokenizer("piece_bpe_32k.model"), common).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == [
        (i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in made_rows
    ]


@pytest.mark.parametrize("common", [50, 10_000])
def test_encoding_is_that_of_the_library_and_decodes_back(made_docs, made_rows, common):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(made_docs, path, common), path).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode_ordinary(t or "") for i, t in made_rows}
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {i: t or "" for i, t in made_rows}


def test_texts_are_encoded_where_they_are(made_docs):
    """Only distinct words are shuffled, before the texts are read again."""
    encoded = byte_bpe.encode(made_docs.coalesce(2), tokenizer("byte_bpe_50k.tiktoken"), 50)
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Join" not in plan and "Aggregate" not in plan


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 67), (1, 60), (1, 50)])
def test_near_duplicates_are_those_of_all_pairs(made_docs, made_rows, width, percent):
    got = ngram_join.near_duplicates(made_docs, width, percent).collect()
    assert sorted(map(tuple, got)) == brute.components(made_rows, width, percent)


def test_sets_of_very_different_sizes_are_linked(spark):
    """A set inside one 1.6 times its size, for sizes on both sides of each band's edge."""
    rows = []
    for i, size in enumerate(range(20, 60, 3)):
        names = [f"w{i}x{k}" for k in range(round(size * 1.6))]
        rows += [(2 * i, " ".join(names)), (2 * i + 1, " ".join(names[:size]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.near_duplicates(docs, 1, 61).collect()
    assert sorted(map(tuple, got)) == brute.components(rows, 1, 61)
    assert any(r.doc_id != r.component_id for r in got)


def test_one_row_of_each_near_copy_stays(spark):
    words = [f"w{k}" for k in range(40)]
    copy, near, lone = " ".join(words), " ".join([*words[:-1], "x"]), "nothing else reads like this text here"
    rows = [(5, copy, "a"), (5, copy, "a"), (7, near, "b"), (7, lone, "c"), (8, near, "d"), (None, near, "e"), (9, None, "f"), (9, "", "g")]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert sorted(r.name for r in kept) == ["a", "c", "e", "f", "g"]


@pytest.mark.parametrize("marks", [1, 1 << 17])
def test_copies_are_dropped_with_any_number_of_marks(made_docs, made_rows, monkeypatch, marks):
    """With few marks, texts that do not repeat are compared as well."""
    monkeypatch.setattr(exact_dedup, "MARKS", marks)
    extra = made_docs.selectExpr("CAST(NULL AS long) AS doc_id", "text", "source", "'no id' AS kept", "ids").union(made_docs)
    kept = exact_dedup.drop_duplicates(extra).collect()
    texts = {}
    for i, text in made_rows:
        texts.setdefault(" ".join(brute.re.split(r"[\x20\x09-\x0D]+", text or "")), i)
    assert sorted(r.doc_id for r in kept) == sorted(texts.values())
    assert all(r.kept == "k" for r in kept)


def test_large_groups_are_compared_slice_by_slice(made_docs, made_rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "SETS_AT_ONCE", 3)
    got = ngram_join.near_duplicates(made_docs, 3, 70).collect()
    assert sorted(map(tuple, got)) == brute.components(made_rows, 3, 70)


def test_mix_gives_each_source_its_target(made_docs, made_rows):
    rows = mixing.mix(made_docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(brute.words(t)) for i, t in made_rows}
    taken, sizes = defaultdict(int), defaultdict(int)
    for r in rows:
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        assert 0 <= r.taken <= 2 * r["size"]
    assert all(abs(taken[r.source] - r.target) <= 1 and r.source_size == sizes[r.source] for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * sum(sizes.values())) < 1e-6


def test_training_order_repeats_documents_in_each_pass(made_docs):
    mixed = {r.doc_id: r for r in mixing.mix(made_docs).collect()}
    rows = mixing.training_order(made_docs).collect()
    got, words = defaultdict(list), defaultdict(int)
    for r in rows:
        got[r.doc_id].append(r.position)
        words[r.source] += mixed[r.doc_id]["size"]
    assert max(map(len, got.values())) == 2
    for i, r in mixed.items():
        assert len(r.positions) == -(-r.taken // max(1, r["size"]))
        assert got[i] == (r.positions if r["size"] else [None])
        assert words[r.source] >= int(r.target)
    placed = [r.position for r in rows if r.position is not None]
    assert placed == sorted(placed) and 0 <= placed[0] and placed[-1] <= 1
    assert all(r.position is None for r in rows[len(placed) :])


def test_reworded_notices_are_found(spark):
    notice = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and its documentation files"
    rows = [(1, "a b c " + notice), (2, "CC-BY and cc by"), (3, "permission to copy"), (4, None)]
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mit", "cc-by", "", ""]
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].n_words) == (2, 0, 3, 5)
    assert 0.8 <= got[0].score < 1 and got[3].score == 0


def test_source_mix_is_ordered_and_has_all_positions(spark, mid_dir):
    rows = queries.source_mix(spark, mid_dir).collect()
    assert len(rows) == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    assert all(len(r.positions) == -(-r.taken // max(1, r["size"])) for r in rows)
    placed = [r.position for r in rows if r.position is not None]
    assert placed == sorted(placed) and all(r.position is None for r in rows[len(placed) :])


def test_notices_need_the_name_of_their_license(spark):
    filler = " word" * 30
    expected = {
        "Licensed under the Mozilla Public License, version 2.0": "",
        "Licensed under the Apache License, version 1.0": "",
        "released under the GNU General Public License": "gpl",
        "studied at MIT" + filler + " under the license": "",
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "This code is released under the MIT license." + filler: "mit-short",
    }
    rows = list(enumerate(expected))
    got = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(expected.values())


def test_notices_are_found_wherever_they_stand(spark, made_rows):
    """Every template reworded and moved along a text, against a search of all stretches."""
    pick = random.Random(9)
    texts = [text for _, text in made_rows[:40]]
    for notice in license_scan.TEMPLATES.values():
        for lead in range(0, 100, 9):
            words = [w for w in notice.split() if pick.random() < 0.95]
            words = [x for w in words for x in ([w, "odd"] if pick.random() < 0.3 else [w])]
            texts.append("lead " * lead + " ".join(words).capitalize() + " tail" * pick.randint(0, 60))
    texts.append("The Apache Software License, Version 1.1\n\nCopyright (c) 2000 by its authors.\n\n" + license_scan.TEMPLATES["bsd"])
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.scan(table).orderBy("doc_id").collect()
    settings = (license_scan.TEMPLATES, license_scan.PHRASES, license_scan.NAMES, 0.8)
    expected = [brute.licenses(text, *settings) for text in texts]
    assert [(r.base_labels, r.labels, round(r.score, 9)) for r in rows] == [(b, x, round(s, 9)) for b, x, s in expected]
    assert rows[-1].labels == "apache-1.1"


def test_language_model_beats_word_counts_on_new_texts(spark, mid_dir):
    got = queries.language_model_scores(spark, mid_dir).filter("held_out")
    base, score = got.agg(F.sum("base_score"), F.sum("score")).first()
    assert score > 0.95 * base  # log probabilities are negative


def test_language_model_looks_at_more_than_one_word_before(spark, tmp_path):
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(["a x b", "c x d"] * 5)], "doc_id long, text string")
    model = language_model.train(docs, str(tmp_path))
    asked = spark.createDataFrame([(1, "a x b"), (2, "a x d")], docs.schema)
    seen, mixed = (r.score for r in language_model.score(asked, str(tmp_path), model).orderBy("doc_id").collect())
    assert seen > mixed + 0.3  # after "x" alone, both words are equally likely


def shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in blocks.localDirsString() for f in Path(folder).rglob("shuffle_*.data")}


def test_language_model_leaves_no_shuffle_files(spark, made_docs, tmp_path):
    made_docs.groupBy("source").count().collect()
    before = shuffle_files(spark)
    assert before
    language_model.train(made_docs, str(tmp_path))
    until = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.1)  # Spark deletes them in the background
    assert not left


def test_language_model_is_the_same_however_many_jobs_count_it(spark, made_docs, tmp_path):
    scores = []
    for parts, jobs in ((8, 1), (8, 3), (1, 2)):
        folder = str(tmp_path / f"{parts}-{jobs}")
        model = language_model.train(made_docs, folder, parts=parts, jobs=jobs)
        rows = language_model.score(made_docs, folder, model).orderBy("doc_id").collect()
        scores.append([(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows])
    assert scores[0] == scores[1] == scores[2]


def test_language_model_tables_return_what_was_stored(tmp_path):
    pick = np.random.default_rng(5)
    for columns in (1, 2, 4):
        keys = np.unique(pick.integers(0, 1 << 64, 5000, dtype=np.uint64))
        values = np.floor(pick.pareto(0.5, (len(keys), columns)) + 1).clip(max=1e12).astype(np.int64)  # some are very large
        table = language_model._Table(fs.LocalFileSystem(), language_model._store(str(tmp_path), keys, values))
        assert (table.get(keys) == values).all()
        assert (table.values() == values).all()
        assert not table.get(keys + np.uint64(1 << 40)).any()


def test_sample_keeps_clean_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = queries.importance_sample(spark, mid_dir).join(labels, "doc_id").collect()
    kept = Counter((r.quality, r.kept) for r in rows)
    assert kept[1, True] > 0.8 * (kept[1, True] + kept[1, False])
    assert kept[0, False] > 0.8 * (kept[0, True] + kept[0, False])
