"""Arrow and numpy helpers for whole-text statistics.

Every text operator works through a partition in *slices*: runs of rows whose
texts together hold about a megabyte, so that its tables fit the processor cache. Memory is then bounded by the slice or by
the longest single text, whatever the number of rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# For operators that treat each distinct word of a slice once: the share of these falls with its size.
WORD_SLICE_BYTES = 8 << 20


def filled(column: pa.Array) -> pa.Array:
    """The column as one array of texts, nulls as empty texts."""
    return pc.fill_null(column, "")


def byte_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges of about ``limit`` text bytes; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, stop
        start = stop


def text_udf(
    compute: Callable[[pa.Array], pa.Array], kind: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """A column function that applies ``compute`` to slices of the texts, nulls as empty texts.

    Only the text travels to Python; a document's other columns stay in the JVM.
    """

    def run(column: pa.Array) -> pa.Array:
        texts = filled(column)
        parts = [compute(texts.slice(start, stop - start)) for start, stop in byte_slices(texts, limit)]
        return pa.concat_arrays(parts or [compute(texts)])

    # Declared here: postponed annotations would hide the types from Spark.
    run.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, kind)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts in a row, and the n + 1 offsets of the texts in them."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[0] == at[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each of the ranges that ``offsets`` delimits; ranges may be empty."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def dense(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal codes as equal small numbers from 0, and how many there are."""
    encoded = pa.array(codes).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def split_values(lists: pa.ListArray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The row number of every list element, and the elements as dictionary codes."""
    offsets = lists.offsets.to_numpy()
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    return np.repeat(np.arange(len(lists)), np.diff(offsets)), values.dictionary_encode()


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: row of each word, its code, and the distinct words."""
    rows, encoded = split_values(pc.ascii_split_whitespace(texts))
    codes = encoded.indices.to_numpy().astype(np.int64)
    real = (pc.binary_length(encoded.dictionary).to_numpy(zero_copy_only=False) > 0)[codes]
    return rows[real], codes[real], encoded.dictionary


class Remembered:
    """A function of many short strings whose results a worker keeps for its next batches.

    At most ``limit`` results stay; then the memory starts anew. Strings over
    ``longest`` characters are computed each time.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 800_000, longest: int = 64):
        self.compute, self.limit, self.longest = compute, limit, longest
        self.known: dict[str, object] = {}

    def __call__(self, keys: list[str]) -> list:
        if len(self.known) > self.limit:
            self.known.clear()
        missing = [key for key in keys if key not in self.known]
        if missing:
            self.known.update(zip(missing, self.compute(missing), strict=True))
        found = list(map(self.known.__getitem__, keys))
        for key in missing:
            if len(key) > self.longest:
                self.known.pop(key, None)
        return found
