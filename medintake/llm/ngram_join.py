"""Texts that share nearly all of their word n-grams, found exactly.

A text is the set of its n-grams ("shingles", as 64-bit hashes).  Two sets of
limited size that are similar enough differ in few shingles, at most ``d``.
Cut the universe of shingles into ``d + 1`` segments, and at least one segment
holds the same shingles of both.  A segment that may differ by one shingle
uses up two differences, so half as many, larger segments do; both sets then
agree on the whole segment or on it with one shingle deleted.

For each band of set sizes the mixture of the two kinds is chosen that costs
least: deletions make many more keys, small segments agree by chance or hold
nothing but a passage that many texts share.  With ``spare`` more segments
than needed, similar sets agree on more than ``spare`` of them.  Each set may
then leave out as many of its keys, and leaves out the most common: the rarest
key that two similar sets share is never among them.

Sets that share a key are only candidates.  They are grouped by chains of
shared keys, and inside these groups all sets are compared exactly.  Copies
of one set count as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medintake.llm import spans
from medintake.llm.components import connected_components
from medintake.llm.packing import pack, unpack
from medintake.sources.tables import materialize

#: Growth of set sizes from one band to the next.
BAND = 1.5

#: More than the bands that one set can have keys for.
BANDS = 64

#: Sets compared in one task; larger groups are compared slice by slice.
SETS_AT_ONCE = 2048

#: Cost of a chance candidate, in keys.
CANDIDATE_COST = 2.0

#: How fast the chance that two unrelated texts agree on a segment falls with its expected size.
AGREEMENT = 1.5

#: Keys that a task gathers before it sends them.
KEYS_AT_ONCE = 1 << 19

#: Candidate lists up to this number of rows are sent to every task.
BROADCAST_ROWS = 1_000_000


class Band(NamedTuple):
    """How sets are cut: first hash of each segment, how many must agree whole, and keys that may be left out."""

    starts: np.ndarray
    exact: int
    salt: np.ndarray
    spare: int


def bounds(size: int) -> tuple[int, int]:
    """First size of the band that holds ``size``, and of the next band."""
    low = 1
    while (high := max(low + 1, math.ceil(low * BAND))) <= size:
        low = high
    return low, high


@lru_cache(maxsize=None)
def band(low: int, percent: int, texts: int) -> Band:
    """The cheapest segments for the band that begins at ``low``, among ``texts`` texts."""
    high = bounds(low)[1]
    differences = 2 * (high - 1) * (100 - percent) // (100 + percent)
    options = [(0, spare) for spare in {0, 2, 2 + differences // 4}] if differences else [(0, 0)]
    options += [(deletions, 0) for deletions in range(1, (differences + 1) // 2 + 1)]

    def cost(option: tuple[int, int]) -> float:
        deletions, spare = option
        exact = differences + 1 - 2 * deletions + spare
        size = low / (exact + 2 * deletions)
        unit = AGREEMENT * size
        agree = exact * math.exp(-unit) + deletions * (1 + 2 * unit) * math.exp(-2 * unit)
        term = few = math.exp(-agree)  # chance of at most ``spare`` agreements
        for k in range(1, spare + 1):
            term *= agree / k
            few += term
        return exact + deletions * (1 + 2 * size) + CANDIDATE_COST * texts * max(0.0, 1 - few) * (differences > 0)

    deletions, spare = min(sorted(options), key=cost)
    exact = differences + 1 - 2 * deletions + spare
    widths = [1] * exact + [2] * deletions
    total = exact + 2 * deletions
    edges = [before * (1 << 64) // total for before in accumulate(widths[:-1], initial=0)]
    salt = spans.mix(np.arange(len(widths), dtype=np.uint64) + np.uint64(low << 32))
    return Band(np.array(edges, dtype=np.uint64), exact, salt, spare)


def keys_of(shingles: np.ndarray, percent: int, texts: int) -> list[tuple[np.ndarray, int]]:
    """Keys of one set (sorted distinct hashes) for each band it belongs to, and how many of them may be left out.

    Empty segments count as the most common keys and are left out here.
    """
    low, high = bounds(len(shingles))
    lows = [low]
    while 100 * len(shingles) >= percent * high:  # a similar set can be as large as this band
        lows.append(high)
        high = bounds(high)[1]
    mixed = spans.mix(shingles)
    total = np.append(np.uint64(0), np.cumsum(mixed, dtype=np.uint64))
    keys = []
    for low in lows:
        cut = band(low, percent, texts)
        ends = np.append(np.searchsorted(shingles, cut.starts), len(shingles))
        sums = total[ends[1:]] - total[ends[:-1]] + cut.salt
        filled = ends[1:] > ends[:-1]
        empty = np.flatnonzero(~filled)[: cut.spare]
        parts = [np.delete(sums, empty)]
        if cut.exact < len(sums):
            inside = slice(ends[cut.exact], len(shingles))
            parts.append(np.repeat(sums[cut.exact :], np.diff(ends[cut.exact :])) - mixed[inside])
        keys.append((spans.mix(np.concatenate(parts)), cut.spare - len(empty)))
    return keys


def shingle_sets(found: spans.Hashed, width: int) -> Iterator[np.ndarray]:
    """The set of each text: word n-grams, all words together if there are fewer than ``width``."""
    word, whole = found.key, spans.chained(found.key, width)
    row_start = np.searchsorted(found.row, np.arange(found.last - found.first + 1)).tolist()
    for first, last in zip(row_start[:-1], row_start[1:], strict=True):
        if last - first >= width:
            yield np.unique(whole[first : last - width + 1])
        elif last > first:
            yield spans.chained(word[first:last], last - first)
        else:
            yield word[:0]


def set_name(shingles: np.ndarray) -> int:
    """A number for the whole set."""
    return int(spans.mix(np.array([spans.mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all similar sets; a set is compared with those of similar size not yet connected to it."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    size = np.array([len(sets[i]) for i in order])
    values, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    start = np.append(0, np.cumsum(size))
    root = np.arange(len(order))
    found, mark = [], np.zeros(len(values), dtype=bool)
    for i in range(len(order) - 1):
        last = int(np.searchsorted(percent * size, 100 * size[i], side="right"))
        if last <= i + 1 or (root[i + 1 : last] == root[i]).all():
            continue
        own = ids[start[i] : start[i + 1]]
        mark[own] = True
        common = np.add.reduceat(mark[ids[start[i + 1] : start[last]]], start[i + 1 : last] - start[i + 1], dtype=np.int64)
        mark[own] = False
        similar = 100 * common >= percent * (size[i] + size[i + 1 : last] - common)
        for j in np.flatnonzero(similar & (root[i + 1 : last] != root[i])).tolist():
            if root[i + 1 + j] != root[i]:
                found.append((order[i], order[i + 1 + j]))
                root[root == root[i + 1 + j]] = root[i]
    return found


def _candidates(docs: DataFrame, width: int, percent: int, texts: int) -> DataFrame:
    """Pairs of set names that connect all sets with a common key: ``a, b``."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            key = np.concatenate([k for k, _, _ in held])
            length = [len(k) for k, _, _ in held]
            order = np.argsort(key)
            key = key[order]
            name = np.repeat(np.array([n for _, n, _ in held], dtype=np.int64).view(np.uint64), length)[order]
            leave = np.repeat(np.array([x for _, _, x in held], dtype=np.uint64), length)[order]
            part = ((key >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            cuts = np.searchsorted(part, np.arange(parts + 1)).tolist()
            used = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            columns = [
                pa.array([p for p, _, _ in used], pa.int64()),
                pa.array([pack(key[a:b], sort=True) for _, a, b in used], pa.binary()),
                pa.array([pack(name[a:b]) for _, a, b in used], pa.binary()),
                pa.array([pack(leave[a:b]) for _, a, b in used], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "keys", "names", "leaves"])

        held, size, sent = [], 0, set()
        for batch in batches:
            for found in spans.hashed_words(batch.column(0)):
                for shingles in shingle_sets(found, width):
                    if len(shingles) and (name := set_name(shingles)) not in sent:
                        sent.add(name)
                        for band_number, (keys, leave) in enumerate(keys_of(shingles, percent, texts)):
                            held.append((keys, name, BANDS * leave + band_number))
                            size += len(keys)
                if size >= KEYS_AT_ONCE:
                    yield flush()
                    held, size, sent = [], 0, set()
        if held:
            yield flush()

    def meet(table: pa.Table) -> pa.Table:
        key = np.concatenate([unpack(x, sort=True) for x in table["keys"].to_pylist()])
        name = np.concatenate([unpack(x) for x in table["names"].to_pylist()])
        leave = np.concatenate([unpack(x) for x in table["leaves"].to_pylist()])
        order = np.lexsort((name, key))
        key, name, leave = key[order], name[order], leave[order]
        new = np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1]))
        key, name, leave = key[new], name[new], leave[new]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sets = np.repeat(length := np.diff(np.append(start, len(key))), length)
        shared = sets > 1
        columns = [key[shared].view(np.int64), name[shared].view(np.int64), leave[shared].view(np.int64), sets[shared]]
        return pa.table(dict(zip(("key", "name", "leave", "sets"), columns, strict=True)))

    keyed = docs.select("text").mapInArrow(send, "part long, keys binary, names binary, leaves binary")
    met = keyed.groupBy("part").applyInArrow(meet, "key long, name long, leave long, sets long")
    common_first = Window.partitionBy("name", "leave").orderBy(F.desc("sets"), "key")
    kept = met.withColumn("place", F.row_number().over(common_first)).filter(F.col("place") > F.floor(F.col("leave") / BANDS))
    kept = materialize(kept.select("key", "name"), "set-keys")
    first = kept.groupBy("key").agg(F.min("name").alias("a"))
    return kept.join(first, "key").filter("a <> name").select("a", F.col("name").alias("b")).distinct()


def _blocks(groups: DataFrame, total: int) -> DataFrame:
    """Deal ``groups (node, root)`` into ``block``s of bounded size; any two sets of a group meet in one."""
    bins = max(1, total // SETS_AT_ONCE)
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / SETS_AT_ONCE).alias("slices"))
    own = F.pmod("node", "slices")
    other = F.explode(F.when(F.col("slices") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    dealt = groups.join(sizes, "root").select("node", "root", "slices", own.alias("own"), other.alias("other"))
    together = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))
    block = F.when(F.col("slices") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(together)
    return dealt.filter("slices = 1 OR own <> other").select("node", "root", block.alias("block"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each row of ``docs (doc_id, text)``: ``doc_id, n_shingles, component_id``.

    Texts are linked when their sets have at least ``percent`` hundredths of
    their union in common; ``component_id`` is the smallest ``doc_id`` that
    links lead to.  Null and empty texts have no shingles and no links.
    Repeated rows are linked like any copies; other columns are ignored.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` with ``text_hash`` and the ``root`` that all rows of a group share."""
    docs = docs.select("doc_id", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_name(s)) for w in spans.hashed_words(batch.column(1)) for s in shingle_sets(w, width)]
            columns = [pa.array([s[k] for s in sets], pa.int64()) for k in (0, 1)]
            names = ["doc_id", "text_hash", "n_shingles", "node"]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names)

    id_type = docs.schema["doc_id"].dataType
    schema = docs.select("doc_id").schema.add("text_hash", "long").add("n_shingles", "long").add("node", "long")
    sets = materialize(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(measure, schema), "shingle-sets")
    groups = materialize(connected_components(_candidates(docs, width, percent, sets.count())), "candidate-groups")
    total = groups.count()
    names = sets.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("_id"))
    wanted = _blocks(groups, total).join(names, "node")
    if total <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    def compare(table: pa.Table) -> pa.Table:
        by_root: dict[int, dict[int, np.ndarray]] = {}
        expected = list(zip(table["root"].to_pylist(), table["node"].to_pylist(), strict=True))
        for found in spans.hashed_words(table["text"]):
            for at, shingles in enumerate(shingle_sets(found, width), found.first):
                root, node = expected[at]
                if set_name(shingles) == node:  # ids may repeat with other texts
                    by_root.setdefault(root, {})[node] = shingles
        pairs = []
        for found in by_root.values():
            nodes = list(found)
            pairs += [(nodes[i], nodes[j]) for i, j in links(list(found.values()), percent)]
        return pa.table({k: pa.array([p[i] for p in pairs], pa.int64()) for i, k in enumerate("ab")})

    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id"))).select("block", "root", "node", "text")
    similar = connected_components(texts.groupBy("block").applyInArrow(compare, "a long, b long"))
    joined = sets.join(similar, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = joined.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(smallest, "root", "left").select(
        "root",
        "text_hash",
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).cast(id_type).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows are known by their id and text, so a text stays though its id also
    stands on a copy.  Rows without an id and texts without words stay.
    """
    rows = _grouped(docs, width, percent).filter("n_shingles > 0 AND doc_id IS NOT NULL")
    rows = materialize(rows.select("root", F.struct("doc_id", "text_hash").alias("name")), "grouped-texts")
    groups = rows.groupBy("root").agg(F.count("*").alias("rows"), F.min("name").alias("first")).filter("rows > 1")
    members = rows.join(groups, "root").select("name", (F.col("name") == F.col("first")).alias("_stays")).distinct()
    members = materialize(members, "near-copies")
    if members.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    named = docs.select(F.struct(*docs.columns).alias("_row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("_name"))
    known = named.join(members, F.col("_name") == F.col("name"), "left")
    alone = known.filter(F.col("_stays").isNull()).select("_row.*")
    return alone.union(known.filter("_stays").dropDuplicates(["_name"]).select("_row.*"))
