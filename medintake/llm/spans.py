"""Words of many texts at once, as byte ranges with 64-bit hashes.

Tasks that look at every word of a large collection would spend most of
their time creating one string object per word.  These helpers work on the
UTF-8 buffer of an Arrow text column instead: a word is a pair of byte
offsets, and its hash comes from differences of one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; the arrays built for a block take about fifty times as much memory.
BLOCK_BYTES = 1 << 20

#: White space that separates words: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Block(NamedTuple):
    """Consecutive texts: rows ``first`` to ``last`` (exclusive), their bytes, and where each begins.

    A ``resumed`` block goes on with the text that the block before it ends in.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    resumed: bool = False


class Words(NamedTuple):
    """Words in reading order: index of the text within its block, and byte range."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Hashed(NamedTuple):
    """Words of consecutive whole texts, rows ``first`` to ``last`` (exclusive): text index from 0, and hash."""

    first: int
    last: int
    row: np.ndarray
    key: np.ndarray


def byte_set(members: bytes, inverted: bool = False) -> np.ndarray:
    """Membership table over the 256 byte values."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return ~table if inverted else table


#: Bytes of words that are separated by white space only.
NON_SPACE = byte_set(WHITE_SPACE, inverted=True)

#: Each byte with the letters A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``size`` bytes; a longer text is a block of its own.

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def parts(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[pa.Array, np.ndarray]:
    """Cut texts of more than ``size`` bytes after white space; returns all parts and the row that each comes from.

    A part is at least ``size`` bytes long, except the last of its text, and
    ends with the next white space after that.  The bytes are not copied.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return texts, np.zeros(0, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    cuts = []
    for row in np.flatnonzero(np.diff(offsets) > size):
        at = int(offsets[row]) + size
        while at < offsets[row + 1]:
            ahead = np.flatnonzero(~NON_SPACE[data[at : min(at + size, offsets[row + 1])]])
            if len(ahead):
                cuts.append(at + int(ahead[0]) + 1)
                at = cuts[-1]
            at += size
    # A cut at the very end of a text would add an empty part, and doubles nothing else.
    inner = np.setdiff1d(np.array(cuts, dtype=np.int64), offsets)
    bounds = np.insert(offsets, np.searchsorted(offsets, inner), inner)
    owner = np.repeat(np.arange(len(texts)), 1 + np.histogram(inner, offsets)[0] if len(inner) else 1)
    buffers = [None, pa.py_buffer(bounds.tobytes()), texts.buffers()[2]]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers), owner


def _lone_space(data: np.ndarray, at: int, reach: int) -> int:
    """The first space from ``at`` on that stands between two other visible characters, or the end."""
    while at < len(data):
        for space in (at + np.flatnonzero(data[at : at + reach] == 0x20)).tolist():
            before = data[max(0, space - 4) : space].tobytes().decode(errors="ignore")[-1:]
            after = data[space + 1 : space + 5].tobytes().decode(errors="ignore")[:1]
            if before.strip("\u2581") and after and not before.isspace() and not after.isspace():
                return space
        at += reach
    return len(data)


def resumable_blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Like :func:`blocks`, but longer texts go on in further blocks, each from a lone space.

    Tokenizers begin a new piece at such a space, so pieces stay whole.
    """
    for block in blocks(texts, size):
        begin = 0
        while begin + size < len(block.data):
            end = _lone_space(block.data, begin + size, size)
            edges = np.array([0, end - begin])
            yield Block(block.first, block.last, block.data[begin:end], edges, begin > 0)
            begin = end
        if not begin:
            yield block
        elif begin < len(block.data):
            edges = np.array([0, len(block.data) - begin])
            yield Block(block.first, block.last, block.data[begin:], edges, True)


def hashed_words(
    texts: pa.Array | pa.ChunkedArray, member: np.ndarray = NON_SPACE, size: int = BLOCK_BYTES
) -> Iterator[Hashed]:
    """Hashes of the lower-case words of a text column, for some whole texts at a time.

    However long a text is, its bytes are looked at in blocks of about
    ``size``; only the hashes of its words, eight bytes each, are held together.
    """
    cut, owner = parts(texts, size)
    held, first = [], 0
    for block in blocks(cut, size):
        data = LOWER[block.data]
        found = words(block._replace(data=data), member)
        held.append((owner[found.row + block.first] - first, hashes(data, found.start, found.end)))
        last = int(owner[block.last - 1]) + 1
        if block.last == len(owner) or owner[block.last] == last:
            yield Hashed(first, last, *(np.concatenate(x) for x in zip(*held, strict=True)))
            held, first = [], last


def words(block: Block, member: np.ndarray = NON_SPACE) -> Words:
    """Maximal runs of the bytes in ``member``; none crosses from one text into the next."""
    inside = member[block.data]
    breaks = block.offsets[:-1][np.diff(block.offsets) > 0]
    follows = np.zeros(len(inside) + 1, dtype=bool)
    follows[1:] = inside
    follows[breaks] = False
    start = np.flatnonzero(inside & ~follows[:-1])
    continues = np.zeros(len(inside) + 1, dtype=bool)
    continues[: len(inside)] = inside
    continues[breaks] = False
    end = np.flatnonzero(inside & ~continues[1:]) + 1
    return Words(rows_of(block, start), start, end)


def rows_of(block: Block, position: np.ndarray) -> np.ndarray:
    """The text that holds each byte position."""
    return np.searchsorted(block.offsets, position, side="right") - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part that owns each evenly spread hash; parts are consecutive ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _running_sum(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the first bytes of ``data``, and the factors that make them independent of place."""
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=total[1:])
    return total, inverse


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes in every block and task."""
    total, inverse = _running_sum(data)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` bytes, the same as :func:`hashes` gives."""
    total, inverse = _running_sum(data)
    return mix((total[width:] - total[:-width]) * inverse[: len(data) - width + 1] + np.uint64(width))


def chained(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; there are ``width - 1`` fewer runs than words."""
    count = max(0, len(word_hashes) - width + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(width):
        out = mix(out * np.uint64(_BASE) + word_hashes[k : k + count])
    return out


def pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    """The bytes of each range."""
    whole = data.tobytes()
    return [whole[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
