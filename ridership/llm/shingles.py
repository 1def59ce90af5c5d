"""Phrases of neighbouring words as text: the bytes of each, its words joined by single spaces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' bytes with one space after each, and where each word begins in them.

    The words ``i`` to ``j - 1`` joined by spaces are the bytes from ``begin[i]`` to
    ``begin[j] - 1``.
    """
    sizes = ends - starts + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    out = np.full(begin[-1], 32, np.uint8)
    letters = np.ones(begin[-1], bool)
    letters[begin[1:] - 1] = False
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    out[letters] = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    return out, begin


def phrases(joined: np.ndarray, begin: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """The texts of the phrases of ``size`` words from each word ``first`` on."""
    start = begin[first]
    length = begin[first + size] - 1 - start
    at = np.concatenate([[0], np.cumsum(length)])
    taken = joined[np.repeat(start - at[:-1], length) + np.arange(at[-1])]
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(taken)])
