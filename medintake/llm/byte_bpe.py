"""Byte-level BPE encoding that encodes each distinct word once, and decoding.

Texts are cut by the tokenizer's split pattern.  Distinct words are shuffled
together, encoded, and stored by hash in a shared folder.  Texts stay where
they are: their tasks take the ids of common words from memory, and those of
all others from the stored files, which they map.  Decoding looks ids up in
the table of token bytes.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from medintake.llm import pretokens, spans
from medintake.sources.tables import materialize, session_folder

LETTER, NUMBER, OTHER, SPACE = range(4)

#: Words whose ids every task and the driver hold.
COMMON_WORDS = 200_000

#: Words that a task gathers before it sends them, and that are encoded at once.
WORDS_AT_ONCE = 1 << 19
ENCODED_AT_ONCE = 1 << 15

#: Texts that are decoded at once.
ROWS_AT_ONCE = 256

#: Tokens whose bytes are put behind each other at once.
IDS_AT_ONCE = 1 << 20

#: First and last code points with the Unicode property White_Space.
WHITE_SPACE = [
    (0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for each code point."""
    import regex

    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for match in regex.finditer(pattern, every):
            kinds[match.start() : match.end()] = kind
    for first, last in WHITE_SPACE:
        kinds[first : last + 1] = SPACE
    return kinds


def split_words(block: spans.Block) -> spans.Words:
    """Matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

    They are found from runs of one kind of character.  The last space before
    a run belongs to it.  An apostrophe that stands alone between runs takes
    the letters of a contraction.
    """
    data = block.data
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    begin = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    size = len(code)
    breaks = np.zeros(size + 1, dtype=bool)
    breaks[np.searchsorted(begin, block.offsets)] = True
    breaks[size] = True

    kind = _kinds()[code]
    changes = breaks[:size].copy()
    changes[1:] |= kind[1:] != kind[:-1]
    run = np.flatnonzero(changes)
    run_end = np.append(run[1:], size)
    space = kind[run] == SPACE
    start = np.zeros(size + 1, dtype=bool)
    start[run] = True
    before = run_end[space & ~breaks[run_end]]  # first characters after white space
    start[before - 1] = True
    start[before[code[before - 1] == 0x20]] = False

    follow = np.append(code, [0, 0])
    lone = np.flatnonzero((code[run] == ord("'")) & (run_end - run == 1) & start[run] & ~breaks[run_end])
    lone = lone[kind[run_end[lone]] == LETTER]
    letters, letters_end = run_end[lone], run_end[lone + 1]
    one, two = follow[letters], np.where(letters + 1 < letters_end, follow[letters + 1], 0)
    taken = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for pair in ("re", "ve", "ll"):
        taken[(one == ord(pair[0])) & (two == ord(pair[1]))] = 2
    letters, letters_end, taken = letters[taken > 0], letters_end[taken > 0], taken[taken > 0]
    start[letters] = False
    start[(letters + taken)[letters + taken < letters_end]] = True

    first = np.flatnonzero(start[:size])
    first_byte = begin[first]
    return spans.Words(spans.rows_of(block, first_byte), first_byte, np.append(first_byte[1:], len(data))[: len(first)])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, space, id on each line)."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _distinct(key: np.ndarray, pieces: pa.Array, times: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Each word once, in the order of the hashes, with the sum of its counts."""
    key, first, word = np.unique(key, return_index=True, return_inverse=True)
    return key, pieces.take(pa.array(first)), np.bincount(word, weights=times, minlength=len(key)).astype(np.int64)


def word_ids(docs: DataFrame, ranks: dict[bytes, int], folder: str, parts: int) -> DataFrame:
    """Encode each distinct word once and store its ids below ``folder``, in a file for each of ``parts`` ranges of hashes.

    Returns ``part, file`` for each file, and ``piece, n, ids`` for each word
    that occurs more than once.
    """
    kind = pa.list_(pa.from_numpy_dtype(np.min_scalar_type(max(ranks.values(), default=0))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> pa.RecordBatch:
            keys, pieces, times = zip(*held, strict=True)
            key, piece, n = _distinct(np.concatenate(keys), pa.concat_arrays(pieces), np.concatenate(times))
            cuts = pa.array(np.searchsorted(spans.part_of(key, parts), np.arange(parts + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, x) for x in (piece, pa.array(n))]
            sent = pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), *lists], ["part", "pieces", "times"])
            return sent.filter(pa.array(np.diff(cuts.to_numpy()) > 0))

        held, size = [], 0
        for batch in batches:
            for block in spans.resumable_blocks(batch.column(0)):
                found = split_words(block)
                key, first, times = np.unique(
                    spans.hashes(block.data, found.start, found.end), return_index=True, return_counts=True
                )
                held.append((key, pa.array(spans.pieces(block.data, found.start[first], found.end[first]), pa.binary()), times))
                size += len(key)
                if size >= WORDS_AT_ONCE:
                    yield send()
                    held, size = [], 0
        if size:
            yield send()

    def store(part: tuple, table: pa.Table) -> pa.Table:
        import tiktoken

        whole = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        pieces, times = (table[c].combine_chunks().flatten() for c in ("pieces", "times"))
        key, pieces, n = _distinct(pretokens.piece_hashes(pieces), pieces, times.to_numpy())
        words = pieces.cast(pa.string())
        slices = (words.slice(k, ENCODED_AT_ONCE).to_pylist() for k in range(0, len(words), ENCODED_AT_ONCE))
        ids = pa.concat_arrays([pa.array([whole.encode_ordinary(word) for word in some], kind) for some in slices])
        system, base = fs.FileSystem.from_uri(folder)
        file = f"{base}/{uuid.uuid4().hex}.arrow"  # a repeated task writes another file
        stored = pa.RecordBatch.from_arrays([pa.array(key), ids], ["key", "ids"])
        with system.open_output_stream(file) as out, pa.ipc.new_file(out, stored.schema) as writer:
            writer.write_batch(stored)
        often = pa.array(np.flatnonzero(n > 1))
        schema = pa.schema({"part": pa.int64(), "file": pa.string(), "piece": pa.binary(), "n": pa.int64(), "ids": pa.list_(pa.int32())})
        named = pa.Table.from_pylist([{"part": part[0].as_py(), "file": file}], schema)
        nulls = [pa.nulls(len(often), schema.field(c).type) for c in ("part", "file")]
        columns = [*nulls, pieces.take(often), pa.array(n).take(often), ids.take(often).cast(schema.field("ids").type)]
        return pa.concat_tables([named, pa.Table.from_arrays(columns, schema=schema)])

    sent = docs.select("text").mapInArrow(count, "part long, pieces array<binary>, times array<long>")
    return sent.groupBy("part").applyInArrow(store, "part long, file string, piece binary, n long, ids array<int>")


@lru_cache(maxsize=1)
def _stored(folder: str, files: tuple[str | None, ...]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray] | None]:
    """Hashes, offsets and ids of each file: mapped from a mounted folder, read from any other store."""
    system, _ = fs.FileSystem.from_uri(folder)
    found = []
    for file in files:
        if file is None:
            found.append(None)
            continue
        source = pa.memory_map(file) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(file)
        words = pa.ipc.open_file(source).get_batch(0)
        found.append((words["key"].to_numpy(), words["ids"].offsets.to_numpy(), words["ids"].values.to_numpy()))
    return found


def _read_ids(stored: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and values of the ids of ``wanted``, ascending hashes of words."""
    cuts = np.searchsorted(spans.part_of(wanted, len(stored)), np.arange(len(stored) + 1))
    lengths, values = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint8)]
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        keys, offsets, ids = stored[part] or (wanted[:0], None, None)
        at = pretokens.look_up(keys, wanted[cuts[part] : cuts[part + 1]])
        if (at < 0).any():
            raise ValueError("a text has words that it lacked when the words were encoded; its source must not change")
        end, found = _gather(offsets, ids, at)
        lengths.append(np.diff(end, prepend=0))
        values.append(found)
    return np.concatenate(lengths), np.concatenate(values)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and values of a list array."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], lists.flatten().to_numpy(zero_copy_only=False)


def _gather(offsets: np.ndarray, values: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists at ``pick`` behind each other, with the end of each."""
    length = offsets[pick + 1] - offsets[pick]
    end = np.cumsum(length)
    total = int(end[-1]) if len(end) else 0
    return end, values[np.repeat(offsets[pick] - end + length, length) + np.arange(total)]


def encode(docs: DataFrame, ranks_path: str, common_pieces: int = COMMON_WORDS) -> DataFrame:
    """Every row of ``docs`` with its token ids, ``ids array<int>``, in place of its ``text``.

    No special tokens are made, also not where their strings stand in a text.
    A null text counts as empty and has no ids.  Repeated rows are encoded
    alike; a column of ``docs`` named ``ids`` is replaced.
    """
    ranks = read_ranks(ranks_path)
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c.lower() not in ("text", "ids")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = session_folder(spark, "word-files")
    words = materialize(word_ids(docs, ranks, folder, parts), "word-ids")
    files = {row["part"]: row["file"] for row in words.filter("file IS NOT NULL").select("part", "file").collect()}
    keys, lists = pretokens.common(words.filter("file IS NULL"), "ids", common_pieces)
    offsets, values = _flat(lists)
    packed = np.min_scalar_type(max(ranks.values(), default=0))
    named = tuple(files.get(part) for part in range(parts))
    known = spark.sparkContext.broadcast((keys, offsets.astype(np.int32), values.astype(packed), named))

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            ids = pa.array(np.concatenate(held).astype(np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), ids)
            columns = [c.slice(first, last - first) for c in batch.columns[1:]]
            return pa.RecordBatch.from_arrays([*columns, lists], [*rest, "ids"])

        keys, offsets, values, named = known.value
        stored = _stored(folder, named)
        for batch in batches:
            held, sizes = [], 0
            for block in spans.resumable_blocks(batch.column(0)):
                if held and not block.resumed:
                    yield finished()
                    held, sizes = [], 0
                first, last = block.first, block.last
                found = split_words(block)
                key = spans.hashes(block.data, found.start, found.end)
                at = pretokens.look_up(keys, key)
                rare, word = np.unique(key[at < 0], return_inverse=True)
                at[at < 0] = len(keys) + word
                lengths, ids = _read_ids(stored, rare)
                every = np.append(offsets, len(values) + np.cumsum(lengths))
                end, ids = _gather(every, np.append(values, ids), at)
                row_start = np.searchsorted(found.row, np.arange(last - first + 1))
                held.append(ids)
                sizes = sizes + np.diff(np.append(0, end)[row_start])
            if held:
                yield finished()

    return docs.select("text", *rest).mapInArrow(
        encode_texts, docs.select(*rest).schema.add("ids", T.ArrayType(T.IntegerType()))
    )


def decode(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids``; null ids give empty bytes, unknown ids an error."""
    ranks = read_ranks(ranks_path)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    tokens = rows.sparkSession.sparkContext.broadcast(table)
    rest = [c for c in rows.columns if c.lower() != "decoded"]

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(x) for x in tokens.value], dtype=np.int64)
        starts = np.append(0, np.cumsum(lengths))
        data = np.frombuffer(b"".join(tokens.value), dtype=np.uint8)
        for batch in (b.slice(k, ROWS_AT_ONCE) for b in batches for k in range(0, len(b), ROWS_AT_ONCE)):
            offsets, values = _flat(batch.column("ids").fill_null([]))
            slices = (values[k : k + IDS_AT_ONCE] for k in range(0, len(values), IDS_AT_ONCE))
            decoded = b"".join(_gather(starts, data, x)[1].tobytes() for x in slices)
            ends = np.append(0, np.cumsum(lengths[values]))[offsets].tolist()
            out = pa.array([decoded[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), out], [*rest, "decoded"])

    return rows.select(*rest).mapInArrow(join_bytes, rows.select(*rest).schema.add("decoded", "binary"))
