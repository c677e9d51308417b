"""License notices in whole texts, by word sets and by fixed phrases.

A notice is found where a block of text holds enough of a template's distinct
words, so it may be reworded, wrapped or split by other words.  Searching
every block for every template is avoided as in exact set-similarity joins:
the words of all templates are ordered by how rare they are in the whole
collection; a block that holds a share ``threshold`` of a template must hold
one of its rarest words (prefix), enough words at all (length), and enough
words from the first common one on (position).  Only the remaining pairs are
counted out, in stretches that suit the template's length, so scattered words
make no short notice.  Words that tell a license from others of like wording
must be among those found.  Blocks overlap by half, and half a block holds the
longest stretch, so it does not matter where in a text a notice stands.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medintake.llm import pretokens, spans

#: Phrases whose consecutive words prove a label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Sentences that license notices use, by label.  One that holds all words of another stands in its place.
TEMPLATES = {
    "apache-1.1": "the apache software license version 1 1 redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc": "this work is licensed under a creative commons attribution 4 0 international license",
    "gfdl": "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-short": "released under the mit license",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Words of a template without which a notice is another license's, by label.
NAMES = {
    "apache-1.1": "apache 1",
    "apache-2.0": "apache 2",
    "bsd": "redistribution binary",
    "cc": "creative commons",
    "gfdl": "documentation",
    "gpl": "general public",
    "mit": "files",
    "mit-short": "mit",
    "mpl-2.0": "mozilla 2",
    "unlicense": "unencumbered",
}

#: Digits, lower-case letters and all bytes of characters beyond ASCII.
WORD_BYTES = spans.byte_set(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))


def _hashes(text: str) -> np.ndarray:
    (found,) = spans.hashed_words(pa.array([text]), WORD_BYTES)
    return found.key


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (sorted hashes) occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for found in spans.hashed_words(batch.column(0), WORD_BYTES):
                at = pretokens.look_up(vocabulary, found.key)
                total += np.bincount(at[at >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    total = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counts.collect():  # a row for each word of the templates
        total[row["word"]] = row["n"]
    return total


def scan(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    names: Mapping[str, str] = NAMES,
) -> DataFrame:
    """Every row of ``docs`` with the licenses found in its ``text``, which is left out.

    Adds ``n_words``; ``n_base``, ``first_word``, ``last_word`` (places of the
    phrases, as word numbers from 0); ``base_labels`` (from phrases) and
    ``labels`` (from phrases and templates), sorted and joined by commas; and
    ``score``, the largest share of a template found in one stretch, 1 where a
    phrase stands.  A template counts only with its words in ``names``.  Columns
    of ``docs`` under these names are replaced.  A null or empty text has no
    words, no labels and score 0.
    """
    words_of = {label: np.unique(_hashes(text)) for label, text in templates.items()}
    vocabulary = np.unique(np.concatenate([*words_of.values(), np.zeros(0, dtype=np.uint64)]))
    rank = np.argsort(np.argsort(word_frequencies(docs, vocabulary), kind="stable"))  # 0: the rarest word
    labels = list(words_of)
    sets = [np.sort(rank[np.searchsorted(vocabulary, words_of[label])]) for label in labels]
    named = [np.intersect1d(words_of[label], _hashes(names.get(label, ""))) for label in labels]
    named = [set(rank[np.searchsorted(vocabulary, words)].tolist()) for words in named]
    needed = [math.ceil(threshold * len(s) - 1e-9) for s in sets]
    prefixes: dict[int, list[tuple[int, int]]] = {}
    for t, (ranks, least) in enumerate(zip(sets, needed, strict=True)):
        for position, word in enumerate(ranks[: len(ranks) - least + 1].tolist()):
            prefixes.setdefault(word, []).append((t, position))
    rare = np.isin(np.arange(len(vocabulary)), list(prefixes))
    lengths = [len(templates[label].split()) + 8 for label in labels]
    half = 2 * max(lengths, default=9)
    within = {k: {labels[t] for t, other in enumerate(sets) if set(own) < set(other)} for k, own in zip(labels, sets, strict=True)}
    phrase_words = [(_hashes(phrase), label) for phrase, label in phrases.items()]

    def candidates(ranks: np.ndarray) -> Iterator[int]:
        """Templates of which a block with these sorted distinct words holds enough."""
        tried = set()
        for at, word in enumerate(ranks.tolist()):
            for t, position in prefixes.get(word, ()):
                if t in tried or len(ranks) < needed[t]:
                    continue
                tried.add(t)  # this is the first word that both have
                if min(len(sets[t]) - position, len(ranks) - at) >= needed[t]:
                    if len(np.intersect1d(sets[t], ranks, assume_unique=True)) >= needed[t]:
                        yield t

    def share(t: int, place: np.ndarray, ranks: np.ndarray) -> float:
        """The largest share of a template in one stretch of twice its length, 0 if that is too little."""
        own = np.isin(ranks, sets[t])
        place, ranks = place[own], ranks[own]
        ends = np.searchsorted(place, place + 2 * lengths[t])
        found = [set(ranks[i:end].tolist()) for i, end in enumerate(ends.tolist())]
        most = max((len(words) for words in found if named[t] <= words), default=0)
        return most / len(sets[t]) if most >= needed[t] else 0.0

    def find(found: spans.Hashed) -> Iterator[tuple]:
        key, texts = found.key, found.last - found.first
        row_start = np.searchsorted(found.row, np.arange(texts + 1))
        places: list[list[int]] = [[] for _ in range(texts)]
        base: list[set[str]] = [set() for _ in range(texts)]
        scores = np.zeros(texts)
        for phrase, label in phrase_words:
            last = len(key) - len(phrase) + 1
            if last <= 0:
                continue
            hit = found.row[:last] == found.row[len(phrase) - 1 :]
            for k, word in enumerate(phrase):
                hit &= key[k : last + k] == word
            for i in np.flatnonzero(hit).tolist():
                row = found.row[i]
                places[row].append(i - int(row_start[row]))
                base[row].add(label)
                scores[row] = 1.0
        more = [set(x) for x in base]
        at = pretokens.look_up(vocabulary, key)
        known = np.flatnonzero(at >= 0)
        part = (known - row_start[found.row[known]]) // half
        # Block b of a text holds the parts b and b + 1, so a word in part p belongs to blocks p - 1 and p.
        entry = np.concatenate([np.stack([found.row[known], part - k, rank[at[known]]], axis=1) for k in (0, 1)])
        entry = np.unique(entry, axis=0)
        cuts = np.flatnonzero(np.any(entry[1:, :2] != entry[:-1, :2], axis=1)) + 1 if len(entry) else []
        for group in np.split(entry, cuts) if len(entry) else []:
            if rare[group[:, 2]].any():
                row, part = group[0, :2].tolist()
                first = row_start[row] + part * half
                ends = np.clip([first, first + 2 * half], row_start[row], row_start[row + 1])
                own = slice(*np.searchsorted(known, ends))
                for t in candidates(group[:, 2]):
                    if held := share(t, known[own], rank[at[known[own]]]):
                        more[row].add(labels[t])
                        scores[row] = max(scores[row], held)
        for i in range(texts):
            first, last = (min(places[i]), max(places[i])) if places[i] else (None, None)
            more[i] = {name for name in more[i] if name in base[i] or not within.get(name, set()) & more[i]}
            n_words = int(row_start[i + 1] - row_start[i])
            yield n_words, len(places[i]), first, last, ",".join(sorted(base[i])), ",".join(sorted(more[i])), scores[i]

    added = {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
    }
    rest = [c for c in docs.columns if c.lower() not in {"text", *added}]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for found in spans.hashed_words(batch.column(0), WORD_BYTES) for row in find(found)]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*rest, *added])

    schema = docs.select(*rest).schema
    for name, kind in zip(added, ["long"] * 4 + ["string"] * 2 + ["double"], strict=True):
        schema = schema.add(name, kind)
    return docs.select("text", *rest).mapInArrow(label, schema)
