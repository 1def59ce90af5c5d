"""Texts as arrays of bytes: words and their hashes for whole Arrow batches at a time.

UTF-8 keeps ASCII separators apart from the bytes of other characters, so words can be
cut on the byte level. The kernels take a column's bytes and row offsets and touch each
byte a fixed number of times, without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled whole.
CHUNK_BYTES = 1 << 20

SPACES = b" \t\n\v\f\r"


def byte_class(members: bytes) -> np.ndarray:
    """A table of 256 booleans, true at ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Bytes of words that white space separates.
NOT_SPACE = ~byte_class(SPACES)
#: Bytes of lower-case words: digits, a-z and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``CHUNK_BYTES`` of text each."""
    if not len(batch):
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
    at = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(at, at[start] + CHUNK_BYTES, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of ``inside``, none of which crosses a row offset of ``at``."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = at[:-1][at[1:] > at[:-1]], at[1:][at[1:] > at[:-1]] - 1
    first[starts] = inside[starts]
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


@cache
def _random(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, n, np.uint64)


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[bool, np.ndarray] = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base or of its inverse, modulo 2**64."""
    if len(_powers.get(inverse, ())) <= n:
        table = np.full(max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2)), _INVERSE if inverse else _BASE, np.uint64)
        table[0] = 1
        _powers[inverse] = np.multiply.accumulate(table)
    return _powers[inverse][:n]


def forget_powers() -> None:
    """Drops the kept powers, which a long text may have made many."""
    _powers.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """64-bit hashes with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of ``symbols`` (uint64), from which ``span_hashes`` are taken."""
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols)), out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans of symbols; equal spans have equal hashes wherever they stand."""
    return mix((prefixes[ends] - prefixes[starts]) * powers(len(prefixes), True)[starts])


def byte_symbols(data: np.ndarray) -> np.ndarray:
    """A random 64-bit symbol for each byte."""
    return _random(1, 256)[data]


def words(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words whose bytes ``inside`` marks, and the word offset of each row."""
    starts, ends = runs(inside[data], at)
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(prefix_hashes(byte_symbols(data)), starts, ends)


def window_hashes(symbols: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows of ``n`` symbols that stay within a row of ``at``."""
    starts = np.arange(max(0, len(symbols) - n + 1))
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    starts = starts[at[row[: len(starts)] + 1] - starts >= n] if len(starts) else starts
    return starts, span_hashes(prefix_hashes(symbols), starts, starts + n)
