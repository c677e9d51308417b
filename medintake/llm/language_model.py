"""Interpolated modified Kneser-Ney model, counted in Spark and memory-mapped by its users.

Tasks count runs of ``order`` words in their texts and send them, packed, to
the part of the model that owns the words before the last one.  Each part
stores its runs and sends them on without their first word, so the next
shorter runs are counted by the different words before them, down to single
words.  Runs of each length are counted in several jobs, each for some of the
parts, so only the runs of one job lie in shuffle files at a time.  The tables
lie in a shared folder.  Scoring tasks map them, so however large the model is,
a task only loads the pages that it looks at.

A text is its words and one end token; begin marks stand before the first word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medintake.llm import spans
from medintake.llm.packing import pack, unpack
from medintake.sources.tables import materialize, short_lived_shuffles

BEGIN, END = np.uint64(1), np.uint64(2)

#: Longest run of words that is counted.
ORDER = 3

#: Runs that a task gathers before it sorts and sends them.
RUNS_AT_ONCE = 1 << 21

#: Tokens whose runs are made at once.
TOKENS_AT_ONCE = 1 << 19

#: A word is known by this many bits of its hash.
WORD_BITS = 48

#: Jobs that count the runs of one length; each of them reads all texts or all runs sent on.
JOBS = 2

#: Rows of values that a stored table names by one byte; the byte after them marks all others.
COMMON = 255

#: What tasks send: packed runs for a part, or the stored tables of a part with their totals.
SENT = pa.schema(
    {
        "part": pa.int64(),
        "length": pa.int64(),
        "files": pa.list_(pa.string()),
        "totals": pa.list_(pa.int64()),
        "runs": pa.list_(pa.binary()),
    }
)


class Model(NamedTuple):
    """Where the tables lie, and the totals that smoothing needs."""

    files: tuple[tuple[tuple[str, ...], ...], ...]  # by length of the runs, then by part: runs, words before the last
    discounts: tuple[tuple[float, ...], ...]  # by length of the runs
    tokens: int
    vocabulary: int
    word_total: int  # sum of the counts of single words


def _name_common(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The commonest rows of small numbers, filled up to ``COMMON`` rows, and for each row its place there or ``COMMON``."""
    bits = 20 // values.shape[1]
    code = np.zeros(len(values), dtype=np.int64)
    for column in values.T:
        code = code << bits | np.minimum(column, (1 << bits) - 1)
    large = values.max(axis=1) >= 1 << bits
    times = np.bincount(code[~large], minlength=1)
    found = np.flatnonzero(times)
    found = found[np.argsort(-times[found], kind="stable")][:COMMON]
    name = np.full(1 << 20, COMMON, dtype=np.uint8)
    name[found] = np.arange(len(found))
    common = np.zeros((COMMON, values.shape[1]), dtype=np.uint64)
    for k in range(values.shape[1]):
        common[: len(found), -1 - k] = found >> k * bits & (1 << bits) - 1
    return common, np.where(large, np.uint8(COMMON), name[code])


def _store(folder: str, keys: np.ndarray, values: np.ndarray) -> str:
    """Write a table of evenly spread keys to a file of its own; a repeated task writes another file.

    The first bits of a key choose a bucket of few keys, and the next 32 tell
    them apart.  ``values`` has a row for each key.  A row that is among the
    commonest takes one byte; the others stand apart.
    """
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    bits = max(1, len(keys).bit_length() - 3)
    starts = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    common, names = _name_common(values)
    large = np.flatnonzero(names == COMMON)
    arrays = [
        common.ravel(),
        values[large].astype(np.uint64).ravel(),
        large.astype(np.uint32),
        starts.astype(np.uint32),
        (keys >> np.uint64(32 - bits)).astype(np.uint32),
        names,
    ]
    system, base = fs.FileSystem.from_uri(folder)
    path = f"{base}/{uuid.uuid4().hex}" + "".join(f".{x.dtype.name}-{len(x)}" for x in arrays)
    with system.open_output_stream(path) as out:
        out.write(b"".join(x.tobytes() for x in arrays))
    return path


class _Table:
    """A stored table: mapped from a mounted folder, read from any other store."""

    def __init__(self, system: fs.FileSystem, path: str):
        if isinstance(system, fs.LocalFileSystem):
            data = np.memmap(path, dtype=np.uint8, mode="r").view(np.ndarray)
        else:
            with system.open_input_file(path) as file:
                data = np.frombuffer(file.read(), dtype=np.uint8)
        arrays, at = [], 0
        for kind, _, length in (x.partition("-") for x in path.rpartition("/")[2].split(".")[1:]):
            end = at + int(length) * np.dtype(kind).itemsize
            arrays.append(data[at:end].view(kind))
            at = end
        common, large, self.large_at, self.starts, self.tails, self.names = arrays
        columns = len(common) // COMMON
        self.common = np.append(common, np.zeros(columns, dtype=np.uint64)).reshape(-1, columns).astype(np.int64)
        self.large = large.reshape(-1, columns)
        self.bits = (len(self.starts) - 1).bit_length() - 1

    def values(self) -> np.ndarray:
        """The values of all keys."""
        out = self.common[self.names]
        out[self.large_at] = self.large
        return out

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values of each key, 0 for keys that the table lacks."""
        bucket = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        tail = (keys >> np.uint64(32 - self.bits)).astype(np.uint32)
        low, end = self.starts[bucket].astype(np.int64), self.starts[bucket + 1].astype(np.int64)
        high, last = end, len(self.tails) - 1
        while (low < high).any():
            middle = (low + high) // 2
            below = (low < high) & (self.tails[np.minimum(middle, last)] < tail)
            low, high = np.where(below, middle + 1, low), np.where(below, high, np.minimum(middle, high))
        hit = np.flatnonzero((low < end) & (self.tails[np.minimum(low, last)] == tail))
        out = np.zeros((len(keys), self.common.shape[1]), dtype=np.int64)
        names = self.names[low[hit]]
        out[hit] = self.common[names]
        large = hit[names == COMMON]
        out[large] = self.large[np.searchsorted(self.large_at, low[large])]
        return out


def _tokens(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text index of each token, and the runs of ``order`` words that end there, a row for each place in the run.

    Tokens come in reading order, a bounded number at a time.
    """
    for found in spans.hashed_words(texts):
        every = np.arange(found.last - found.first)
        ends = np.searchsorted(found.row, every, side="right")
        row = np.insert(found.row, ends, every)
        token = np.insert(found.key >> np.uint64(64 - WORD_BITS), ends, END)
        start = np.searchsorted(row, every)
        token = np.append(np.full(order - 1, BEGIN), token)  # so that every token has others before it
        for a in range(0, len(row), TOKENS_AT_ONCE):
            own = row[a : a + TOKENS_AT_ONCE]
            place = np.arange(a, a + len(own)) - start[own]
            words = [token[a + k : a + k + len(own)] for k in range(order)]
            before = [np.where(place < order - 1 - k, BEGIN, words[k]) for k in range(order - 1)]
            yield own + found.first, np.stack([*before, words[-1]])


def _keys(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words before the last one, by which parts own runs, and of whole runs."""
    if len(runs) == 1:
        return spans.mix(runs[0]), spans.mix(runs[0])
    before = np.zeros(runs.shape[1], dtype=np.uint64)
    for word in runs[-2::-1]:
        before = spans.mix(before + word)
    return before, spans.mix(before + runs[-1])


def _combine(runs: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct runs with the sums of their counts."""
    key = _keys(runs)[1]
    order = np.argsort(key)
    key = key[order]
    at = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return runs[:, order[at]], *(np.add.reduceat(n[order], at) for n in counts)


def _send(runs: np.ndarray, *counts: np.ndarray, parts: int) -> Iterator[dict]:
    """Runs and counts packed for each part that owns some.

    A word that stands often is named by a small number.  Words that stand
    about equally often ascend, and so do the first words of the runs, so that
    their steps take little room.
    """
    owner = _keys(runs)[0]
    order = np.argsort(owner)
    cuts = np.searchsorted(spans.part_of(owner[order], parts), np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[part] : cuts[part + 1]]
        words, at, times = np.unique(runs[:, own], return_inverse=True, return_counts=True)
        often = np.lexsort((words, -np.frexp(times)[1]))
        rank = np.empty(len(often), dtype=np.uint64)
        rank[often] = np.arange(len(often), dtype=np.uint64)
        ranks = rank[at.reshape(len(runs), -1)]
        by_first = np.argsort(ranks[0])
        ranks, own = ranks[:, by_first], own[by_first]
        ranks[0] = np.diff(ranks[0], prepend=np.uint64(0))
        columns = [pack(ranks.ravel()), *(pack(n[own].astype(np.uint64)) for n in counts)]
        yield {"part": part, "runs": [pack(words[often], sort=True), *columns]}


def _receive(sent: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Runs and counts of all packed rows."""
    runs, counts = [], []
    for words, ranks, *packed in sent:
        counts.append([unpack(n).astype(np.int64) for n in packed])
        ranks = unpack(ranks).reshape(-1, len(counts[-1][0])).astype(np.int64)
        ranks[0] = np.cumsum(ranks[0])
        runs.append(unpack(words, sort=True)[ranks])
    return np.concatenate(runs, axis=1), *(np.concatenate(n) for n in zip(*counts, strict=True))


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


def _discounts(n: list[int]) -> tuple[float, ...]:
    """Discounts for counts of 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not all(n):
        return 0.5, 0.75, 0.9
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(k, max(0.0, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))


def train(docs: DataFrame, folder: str, order: int = ORDER, parts: int | None = None, jobs: int = JOBS) -> Model:
    """Count runs of up to ``order`` words of ``docs.text``; store the model below ``folder``, which all tasks must reach.

    A null text is an empty one: its only token is the end.  Without any rows
    the model knows no words.  More ``jobs`` for each length need less disk
    for shuffles and read the texts more often.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    system, base = fs.FileSystem.from_uri(folder)
    system.create_dir(base, recursive=True)

    def count(batches: Iterator[pa.RecordBatch], first: int, last: int) -> Iterator[pa.RecordBatch]:
        """Send the runs that the parts from ``first`` to ``last`` (exclusive) own."""

        def send() -> pa.RecordBatch:
            runs = np.concatenate(held, axis=1)
            runs, n = _combine(runs, np.ones(runs.shape[1], dtype=np.int64))
            return pa.RecordBatch.from_pylist(list(_send(runs, n, n, parts=parts)), SENT)

        held, size = [], 0
        for batch in batches:
            for _, runs in _tokens(batch.column(0), order):
                owner = spans.part_of(_keys(runs)[0], parts)
                held.append(runs[:, (owner >= first) & (owner < last)])
                size += held[-1].shape[1]
                if size >= RUNS_AT_ONCE:
                    yield send()
                    held, size = [], 0
        if size:
            yield send()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        """Store the runs of one part and send them on without their first word."""
        # n smooths: all occurrences of the longest runs, different words before shorter ones.
        runs, n, times = _combine(*_receive(table["runs"].to_pylist()))
        before, whole = _keys(runs)
        totals = [*_count_of_counts(n), int(n.sum()), len(n), int(times.sum())]
        rows = [{"part": key[0].as_py(), "length": len(runs), "totals": totals}]
        if len(runs) == 1:
            rows[0]["files"] = [_store(folder, spans.mix(whole), np.stack([times, n], axis=1))]
        else:
            by_before = np.argsort(before)
            before, sizes = before[by_before], n[by_before]
            start = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
            classes = (sizes, *((sizes == 1) * 1, (sizes == 2) * 1, (sizes > 2) * 1))
            sums = np.stack([np.add.reduceat(x, start) for x in classes], axis=1)
            rows[0]["files"] = [_store(folder, whole, n[:, None]), _store(folder, spans.mix(before[start]), sums)]
            rows += _send(*_combine(runs[1:], np.ones_like(n), times), parts=parts)
        return pa.Table.from_pylist(rows, SENT)

    kind = "part long, length long, files array<string>, totals array<long>, runs array<binary>"
    files = [[()] * parts for _ in range(order)]
    totals = np.zeros((order, 7), dtype=np.int64)
    cuts = [parts * k // jobs for k in range(jobs + 1)]
    sent = None
    for _ in range(order):
        merged = []
        for first, last in pairwise(cuts):
            if sent is None:
                own = docs.select("text").mapInArrow(partial(count, first=first, last=last), kind)
            else:
                own = sent.filter((F.col("part") >= first) & (F.col("part") < last))
            with short_lived_shuffles(spark):
                merged.append(materialize(own.groupBy("part").applyInArrow(merge, kind), "word-runs"))
        rows = reduce(DataFrame.unionAll, merged)
        for row in rows.filter("runs IS NULL").drop("runs").collect():  # a row for each part
            files[row["length"] - 1][row["part"]] = tuple(row["files"])
            totals[row["length"] - 1] += row["totals"]
        sent = rows.filter("runs IS NOT NULL")
    word_total, vocabulary, tokens = totals[0, 4:].tolist()
    discounts = tuple(_discounts(x[:4]) for x in totals.tolist())
    return Model(tuple(map(tuple, files)), discounts, tokens, vocabulary, word_total)


class _Reader:
    """The tables of a model, opened once in each worker."""

    def __init__(self, folder: str, model: Model):
        system, _ = fs.FileSystem.from_uri(folder)
        self.model = model
        self.tables = [[[_Table(system, f) for f in files] for files in parts] for parts in model.files]
        self.cuts = [np.append(0.0, x) for x in model.discounts]
        # Discounting takes this from all words; it is shared by the known words and one more.
        taken = sum(float(self.cuts[0][k] * n) for k, n in enumerate(self._word_classes()))
        self.left = (taken / model.word_total if model.word_total else 1.0) / (model.vocabulary + 1)

    def _word_classes(self) -> np.ndarray:
        """How many words have a count of 0, 1, 2, and 3 or more."""
        counts = np.zeros(4, dtype=np.int64)
        for (table,) in filter(None, self.tables[0]):
            counts += np.bincount(np.minimum(table.values()[:, 1], 3), minlength=4)
        return counts

    def _by_part(self, owner: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, list[_Table]]]:
        tables = self.tables[length - 1]
        part = spans.part_of(owner, len(tables))
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(len(tables) + 1))
        for p, own in enumerate(tables):
            if own and cuts[p + 1] > cuts[p]:
                yield order[cuts[p] : cuts[p + 1]], own

    def chances(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the last word of each run, how often it stands in the training texts, and its probability."""
        words, inverse = np.unique(runs[-1], return_inverse=True)
        owner, whole = _keys(words[None])
        found = np.zeros((len(words), 2), dtype=np.int64)
        for at, (table,) in self._by_part(owner, 1):
            found[at] = table.get(spans.mix(whole[at]))
        times, n = found.T
        chance = ((n - self.cuts[0][np.minimum(n, 3)]) / max(1, self.model.word_total) + self.left)[inverse]
        for length in range(2, len(runs) + 1):
            before, whole = _keys(runs[-length:])
            n = np.zeros(len(before), dtype=np.int64)
            sums = np.zeros((len(before), 4), dtype=np.int64)
            for at, (counts, contexts) in self._by_part(before, length):
                n[at] = counts.get(whole[at])[:, 0]
                sums[at] = contexts.get(spans.mix(before[at]))
            cut, total = self.cuts[length - 1], np.maximum(sums[:, 0], 1)
            back = np.where(sums[:, 0] > 0, sums[:, 1:] @ cut[1:] / total, 1.0)
            chance = (n - cut[np.minimum(n, 3)]) / total + back * chance
        return times[inverse], chance


@lru_cache(maxsize=1)
def _reader(folder: str, model: Model) -> _Reader:
    return _Reader(folder, model)


def score(docs: DataFrame, folder: str, model: Model) -> DataFrame:
    """Every row of ``docs`` with the model's view of its ``text``, which is left out.

    Adds ``n_tokens``; ``n_known`` (tokens of the training texts);
    ``base_score`` (log10 probability by word counts plus one); ``score``
    (log10 probability under the model); and ``perplexity``.  Columns of
    ``docs`` under these names are replaced.
    """
    added = ["n_tokens", "n_known", "base_score", "score", "perplexity"]
    rest = [c for c in docs.columns if c.lower() not in {"text", *added}]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        reader = _reader(folder, model)
        for batch in batches:
            out = np.zeros((4, batch.num_rows))
            for row, runs in _tokens(batch.column(0), len(model.files)):
                times, chance = reader.chances(runs)
                base = (times + 1) / (model.tokens + model.vocabulary + 1)
                texts = slice(row[0], row[-1] + 1)
                for k, x in enumerate((np.ones(len(row)), times > 0, np.log10(base), np.log10(chance))):
                    out[k, texts] += np.bincount(row - row[0], weights=x)
            columns = [pa.array(x.astype(np.int64)) for x in out[:2]] + [pa.array(x) for x in out[2:]]
            perplexity = pa.array(10 ** np.minimum(300, -out[3] / np.maximum(1, out[0])))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns, perplexity], [*rest, *added])

    schema = docs.select(*rest).schema
    for name, kind in zip(added, ("long", "long", "double", "double", "double"), strict=True):
        schema = schema.add(name, kind)
    return docs.select("text", *rest).mapInArrow(rate, schema)


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a document is kept from training: one fold of ``folds`` by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
