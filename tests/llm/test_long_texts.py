"""Texts longer than the blocks that tasks look at, and columns named like the operators' own."""

import random

import numpy as np
import pyarrow as pa
import pytest

from medintake.llm import (
    byte_bpe,
    spans,
    token_counts,
)
from tests.llm import brute
from tests.llm.test_operators import PATTERN, tokenizer

EXTRA = ["words", "lines", "digest", "parts", "gaps", "rare", "common", "windows", "ordered", "repeated", "part", "first", "last", "host"]


@pytest.fixture(scope="module")
def long_rows():
    """Made-up texts, two of them beyond a block and nearly equal."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeéЖ語'#1▁", k=pick.randint(1, 9))) for _ in range(5000)]
    text = "".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "  ", "\n", "　", "  ", "'s "]) for _ in range(140_000))
    assert len(text.encode()) > 1.2 * spans.BLOCK_BYTES
    return [(1, text[:500]), (2, text), (3, "short"), (4, text[:-900] + " other end"), (5, None)]


@pytest.fixture(scope="module")
def long_docs(spark, long_rows):
    return spark.createDataFrame(long_rows, "doc_id long, text string").coalesce(1)


@pytest.mark.parametrize("size", [1, 7, 60, 1 << 20])
def test_word_hashes_do_not_depend_on_blocks(made_rows, size):
    texts = pa.array([text for _, text in made_rows])
    got = [[] for _ in made_rows]
    for found in spans.hashed_words(texts, size=size):
        for row, key in zip(found.row.tolist(), found.key.tolist(), strict=True):
            got[found.first + row].append(key)
    names = {}
    for (_, text), keys in zip(made_rows, got, strict=True):
        assert [names.setdefault(word, key) for word, key in zip(brute.words(brute.lower(text)), keys, strict=True)] == keys
    assert len(set(names.values())) == len(names)


@pytest.mark.parametrize("cut", [byte_bpe.split_words, token_counts.space_groups])
def test_pieces_do_not_depend_on_blocks(long_rows, cut):
    texts = pa.array([text if text is None else text[:20_000] for _, text in long_rows])

    def pieces(size):
        found = [[] for _ in long_rows]
        for block in spans.resumable_blocks(texts, size):
            words = cut(block)
            for row, piece in zip(words.row, spans.pieces(block.data, words.start, words.end), strict=True):
                found[block.first + row].append(piece)
        return found

    assert pieces(1) == pieces(100) == pieces(1 << 30)


def test_token_counts_of_long_texts(long_docs, long_rows):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(long_docs.union(long_docs), path, 100).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == sorted(2 * [(i, len(model.encode(t or ""))) for i, t in long_rows])


def test_encoding_of_long_texts(long_docs, long_rows):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    got = byte_bpe.decode(byte_bpe.encode(long_docs, path, 100), path).collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode_ordinary(t or "") for i, t in long_rows}
    assert {r.doc_id: bytes(r.decoded).decode() for r in got} == {i: t or "" for i, t in long_rows}
