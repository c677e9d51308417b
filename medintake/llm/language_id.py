"""Languages of texts, word by word, with a linear-chain conditional random field.

Each word has a score for each language from its first and last bytes, its
three-byte runs and a lexicon that counts how often the training texts of each
language use the word.  Learned scores for neighbouring words join them, so a
short insertion in another language is found while a single odd word is not.
Forward and backward messages give the probability of each language at each
word; a text has the language with the largest share of its words.

The lexicon counts all training texts.  The weights are fitted on a bounded
sample of them: runs of words from texts of different languages, strung
together, so that the places where languages change are known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medintake.llm import spans

#: Hashed places for word features and for words of the lexicon.
FEATURES = 1 << 17
LEXICON = 1 << 16

#: Words at which messages are worked out side by side.
STRIDE = 128

#: Words after which messages are scaled back to a sum of 1.
RESCALE = 8

#: Longer texts are cut at white space, and languages are told apart within each part.
PART_BYTES = 1 << 20

#: Letters A to Z and every character beyond ASCII make up words.
WORD_BYTES = spans.byte_set(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))

UNKNOWN = "und"
RESULT = "doc_id long, lang_pred string, score double, runs array<struct<lang: string, start: long, words: long>>"


class Model(NamedTuple):
    """``weights`` by feature, ``lexicon`` by word, ``moves`` by previous language and language."""

    languages: list[str]
    lexicon: np.ndarray
    lexicon_weight: float
    weights: np.ndarray
    starts: np.ndarray
    moves: np.ndarray


class Vocabulary(NamedTuple):
    """Distinct words: which one each word is, the features of all, whose they are, and lexicon places."""

    word: np.ndarray
    features: np.ndarray
    owner: np.ndarray
    place: np.ndarray


def _lexicon_place(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> np.uint64(40)).astype(np.int64) % LEXICON


def vocabulary(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Vocabulary:
    """The distinct words among byte ranges of ``data``, in lower case as far as A to Z go."""
    found, first, word = np.unique(spans.hashes(data, start, end), return_index=True, return_inverse=True)
    start, end = start[first], end[first]
    size = end - start
    codes, owners = [], []

    def add(kind: int, code: np.ndarray, owner: np.ndarray) -> None:
        codes.append(code * np.uint64(16) + np.uint64(kind))
        owners.append(owner)

    everyone = np.arange(len(start))
    head = tail = np.zeros(len(start), dtype=np.uint64)
    for n in range(1, 5):
        long_enough = size >= n
        head = head * np.uint64(256) + np.where(long_enough, data[np.minimum(start + n - 1, end - 1)], 0)
        tail = tail * np.uint64(256) + np.where(long_enough, data[np.maximum(end - n, start)], 0)
        add(n, head[long_enough], everyone[long_enough])
        add(n + 4, tail[long_enough], everyone[long_enough])
    runs = np.maximum(size - 2, 0)
    owner = np.repeat(everyone, runs)
    at = np.repeat(start - np.cumsum(runs) + runs, runs) + np.arange(len(owner))
    run = data[at].astype(np.uint64) << np.uint64(16) | data[at + 1].astype(np.uint64) << np.uint64(8) | data[at + 2]
    add(9, run, owner)
    features = (spans.mix(np.concatenate(codes)) % np.uint64(FEATURES)).astype(np.int64)
    return Vocabulary(word, features, np.concatenate(owners), _lexicon_place(found))


def word_scores(words: Vocabulary, model: Model) -> np.ndarray:
    """Score of each distinct word for each language."""
    scores = model.lexicon_weight * model.lexicon[words.place]
    for k in range(len(model.languages)):
        scores[:, k] += np.bincount(words.owner, model.weights[words.features, k], minlength=len(words.place))
    return scores


class Messages(NamedTuple):
    """For each word: the forward and backward message, and the factor of its own score."""

    forward: np.ndarray
    backward: np.ndarray
    own: np.ndarray

    def probabilities(self) -> np.ndarray:
        both = self.forward * self.backward
        return both / both.sum(axis=1, keepdims=True)


def messages(scores: np.ndarray, first: np.ndarray, model: Model) -> Messages:
    """Pass messages along all sequences at once; ``first`` marks the first word of each.

    The words are cut into stretches of ``STRIDE``.  The product of a stretch's
    factors tells how any message leaves it, so the stretches are joined by
    their products, and all stretches are then filled in side by side.
    """
    count, kinds = scores.shape
    stretches = -(-count // STRIDE)
    own = np.ones((stretches * STRIDE, kinds))
    own[:count] = np.exp(scores - scores.max(axis=1, keepdims=True))
    own = np.ascontiguousarray(own.reshape(stretches, STRIDE, kinds).transpose(1, 2, 0))
    begins = np.ones(stretches * STRIDE, dtype=bool)
    begins[:count] = first
    begins = [np.flatnonzero(b) for b in begins.reshape(stretches, STRIDE).T]
    moves, starts = np.exp(model.moves), np.exp(model.starts)

    def pass_on(message: np.ndarray, k: int) -> np.ndarray:
        """Messages by language and stretch, from the word before the ``k``-th to that word."""
        onward = (moves.T @ message.reshape(kinds, -1)).reshape(message.shape)
        onward[..., begins[k]] = np.multiply.outer(starts, message[..., begins[k]].sum(axis=0))
        return onward

    through = np.repeat(np.eye(kinds)[:, :, None], stretches, axis=2)  # leaving, entering, stretch
    for k in range(STRIDE):
        through = pass_on(through, k) * own[k][:, None]
        if k % RESCALE == RESCALE - 1:
            through /= through.sum(axis=(0, 1))
    through = np.ascontiguousarray(through.transpose(2, 0, 1))
    enter, leave = np.ones((stretches, kinds)), np.ones((stretches, kinds))
    for k in range(1, stretches):
        message = through[k - 1] @ enter[k - 1]
        enter[k] = message / message.sum()
    for k in range(stretches - 1, 0, -1):
        message = leave[k] @ through[k]
        leave[k - 1] = message / message.sum()

    forward, backward = np.empty_like(own), np.empty_like(own)
    message = enter.T
    for k in range(STRIDE):
        message = np.multiply(pass_on(message, k), own[k], out=forward[k])
        if k % RESCALE == RESCALE - 1:
            message /= message.sum(axis=0)
    message = leave.T
    for k in range(STRIDE - 1, -1, -1):
        backward[k] = message
        onward = own[k] * message
        message = moves @ onward
        message[:, begins[k]] = starts @ onward[:, begins[k]]
        if k % RESCALE == 0:
            message = message / message.sum(axis=0)
    flat = lambda values: values.transpose(2, 0, 1).reshape(-1, kinds)[:count]
    return Messages(flat(forward), flat(backward), flat(own))


def fit(
    data: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    first: np.ndarray,
    language: np.ndarray,
    model: Model,
    passes: int = 8,
    batches: int = 8,
    step: float = 0.5,
) -> Model:
    """Learn the weights of ``model`` from words with known languages, by steps scaled to past gradients."""
    kinds = len(model.languages)
    sequence = np.cumsum(first) - 1
    parts = [sequence % batches == k for k in range(batches)]
    parts = [(vocabulary(data, start[p], end[p]), first[p], np.eye(kinds)[language[p]]) for p in parts if p.any()]
    past = [np.full(np.shape(v), 1e-8) for v in model[2:]]
    for words, begins, truth in parts * passes:
        word, count = words.word, len(words.place)
        passed = messages(word_scores(words, model)[word], begins, model)
        missing = truth - passed.probabilities()
        by_word = np.stack([np.bincount(word, missing[:, k], minlength=count) for k in range(kinds)], axis=1)
        by_feature = [np.bincount(words.features, by_word[words.owner, k], minlength=FEATURES) for k in range(kinds)]
        inner = np.flatnonzero(~begins)
        pairs = passed.forward[inner - 1][:, :, None] * np.exp(model.moves) * (passed.own * passed.backward)[inner][:, None]
        pairs = pairs / pairs.sum(axis=(1, 2), keepdims=True)
        gradient = (
            np.sum(by_word * model.lexicon[words.place]),
            np.stack(by_feature, axis=1),
            missing[begins].sum(axis=0),
            truth[inner - 1].T @ truth[inner] - pairs.sum(axis=0),
        )
        changed = []
        for k, slope in enumerate(gradient):
            slope = slope / len(word)
            past[k] = past[k] + slope**2
            changed.append(model[2 + k] + step * slope / np.sqrt(past[k]))
        model = Model(model.languages, model.lexicon, *changed)
    return model


def _lower_words(texts: pa.Array) -> Iterator[tuple[spans.Block, np.ndarray, spans.Words]]:
    for block in spans.blocks(texts):
        yield block, spans.LOWER[block.data], spans.words(block, WORD_BYTES)


def _use_of_words(batches: Iterator[pa.RecordBatch], languages: list[str]) -> Iterator[pa.RecordBatch]:
    """How often the texts of one partition use the words of each lexicon place, by language."""
    used = np.zeros(len(languages) * LEXICON, dtype=np.int64)
    for batch in batches:
        known = pa.compute.index_in(batch.column("lang"), pa.array(languages)).to_numpy(zero_copy_only=False)
        texts, owner = spans.parts(batch.column("text"), PART_BYTES)
        for block, data, words in _lower_words(texts):
            place = _lexicon_place(spans.hashes(data, words.start, words.end))
            used += np.bincount(known[owner[block.first + words.row]] * LEXICON + place, minlength=len(used))
    found = np.flatnonzero(used)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(used[found])], names=["place", "used"])


def _lexicon(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Log of how much more each language uses the words of a place than all languages do on average."""
    counts = docs.select("text", "lang").mapInArrow(partial(_use_of_words, languages=languages), "place long, used long")
    table = counts.groupBy("place").agg(F.sum("used").alias("used")).toArrow()  # at most a row for each place and language
    used = np.zeros(len(languages) * LEXICON)
    used[table["place"].to_numpy()] = table["used"].to_numpy()
    used = used.reshape(len(languages), LEXICON).T
    share = (used + 0.5) / (used.sum(axis=0) + 0.5 * LEXICON)
    return np.log(share / share.mean(axis=1, keepdims=True))


def _mixed_sequences(samples: pa.Table, languages: list[str], seed: int = 1) -> tuple[np.ndarray, ...]:
    """Words of the samples in short runs, eight runs of any languages to a sequence.

    Returns the bytes, the range of each word, which words begin a sequence,
    and the number of each word's language.
    """
    pick = np.random.default_rng(seed)
    known = pa.compute.index_in(samples["lang"], pa.array(languages)).to_numpy()
    whole = next(spans.blocks(samples["text"], 1 << 62))
    words = spans.words(whole, WORD_BYTES)
    ends = np.flatnonzero(np.diff(words.row, append=-1)) + 1
    cuts = np.unique(np.concatenate([ends, np.cumsum(pick.integers(4, 24, len(words.row)))]))
    cuts = cuts[cuts <= len(words.row)]
    begin, size = np.concatenate([[0], cuts[:-1]]), np.diff(cuts, prepend=0)
    order = pick.permutation(len(cuts))
    begin, size = begin[order], size[order]
    word = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    first = np.zeros(len(word), dtype=bool)
    first[(np.cumsum(size) - size)[::8]] = True
    return spans.LOWER[whole.data], words.start[word], words.end[word], first, known[words.row[word]]


def train(docs: DataFrame, samples: int = 600, characters: int = 400) -> Model | None:
    """Learn from ``docs (doc_id, text, lang)``; rows without text or language count for nothing.

    The lexicon counts every text.  The weights are fitted on about ``samples``
    runs of ``characters`` characters for each language, one from each of the
    texts that a hash of their ids picks.  Returns None if nothing is left to
    learn from.
    """
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    chance = F.create_map(*[F.lit(v) for name in languages for v in (name, min(1.0, samples / sizes[name]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    begin = F.pmod(F.xxhash64("doc_id", "lang"), F.greatest(F.lit(1), F.length("text") - characters)) + 1
    run = F.substring(F.col("text"), begin.cast("int"), F.lit(characters))
    picked = docs.filter(draw < chance[F.col("lang")]).select("lang", run.alias("text"))
    picked = picked.limit(2 * samples * len(languages)).toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    lexicon, kinds = _lexicon(docs, languages), len(languages)
    blank = Model(languages, lexicon, 1.0, np.zeros((FEATURES, kinds)), np.zeros(kinds), np.zeros((kinds, kinds)))
    return fit(*_mixed_sequences(picked, languages), blank)


def _label(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    kinds = len(model.languages)
    names = pa.array([*model.languages, UNKNOWN])
    for batch in batches:
        texts, owner = spans.parts(batch.column("text"), PART_BYTES)
        size = pa.compute.binary_length(texts).to_numpy()
        begins = np.cumsum(size) - size
        begins = begins - begins[np.searchsorted(owner, owner)]  # byte of the whole text at which each part begins
        shares = np.zeros((batch.num_rows, kinds))
        runs = []
        for block, data, words in _lower_words(texts):
            if not len(words.row):
                continue
            found = vocabulary(data, words.start, words.end)
            first = np.diff(words.row, prepend=-1) > 0
            likely = messages(word_scores(found, model)[found.word], first, model).probabilities()
            text = owner[block.first + words.row]
            for k in range(kinds):
                shares[:, k] += np.bincount(text, likely[:, k], minlength=batch.num_rows)
            best = likely.argmax(axis=1)
            change = np.flatnonzero(first | (np.diff(best, prepend=-1) != 0))
            place = words.start[change] - block.offsets[words.row[change]] + begins[block.first + words.row[change]]
            runs.append((text[change], best[change], place, np.diff(change, append=len(best))))
        columns = [np.concatenate(c) for c in zip(*runs, strict=True)] if runs else [np.zeros(0, dtype=np.int64)] * 4
        lists = np.searchsorted(columns[0], np.arange(batch.num_rows + 1)).astype(np.int32)
        fields = [names.take(pa.array(columns[1])), pa.array(columns[2]), pa.array(columns[3])]
        pieces = pa.StructArray.from_arrays(fields, names=["lang", "start", "words"])
        known = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & (shares.sum(axis=1) > 0)
        total = np.where(known, shares.sum(axis=1), 1.0)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                names.take(pa.array(np.where(known, shares.argmax(axis=1), kinds))),
                pa.array(np.where(known, shares.max(axis=1) / total, 0.0)),
                pa.ListArray.from_arrays(pa.array(lists), pieces),
            ],
            names=["doc_id", "lang_pred", "score", "runs"],
        )


def label(docs: DataFrame, model: Model | None) -> DataFrame:
    """The language of each row of ``docs (doc_id, text)``; other columns are ignored.

    ``lang_pred`` is the language with the largest share of the words and
    ``score`` that share; they are ``und`` and 0 where the text is null or has
    no letter, or where there is no model.  ``runs`` holds the stretches of
    words in one language: ``lang``, ``start`` (byte in the text) and
    ``words``.  Rows that repeat an id are labelled one by one.
    """
    if model is None:
        unknown = F.expr("array()").cast("array<struct<lang: string, start: long, words: long>>")
        return docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.lit(UNKNOWN).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            unknown.alias("runs"),
        )
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter)
    return rows.mapInArrow(partial(_label, model=model), RESULT)
