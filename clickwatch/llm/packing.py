"""Best-fit packing of tokenised documents into sequences of a fixed length.

Only the *lengths* decide a packing, and there are no more than ``CAPACITY``
different ones. So Spark counts the pieces of each length, ``plan_sequences``
plans with that bounded table, and Spark hands the places out to the pieces. The
plan starts from the longest length and looks for what fills its gap exactly: one
length, a pair, then a triple, taken as often as pieces of these lengths last.
Where nothing fits exactly, the longest length that fits goes in and the rest of
the gap is tried again.

Defined cases: a null or empty text is its end token alone; a text longer than a
sequence is cut, its last piece packed like any other; equal rows get places of
their own; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import os
import struct
import sys
import zlib
from collections import Counter
from functools import lru_cache
from pathlib import Path
from unicodedata import category, is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.llm.texts import WORD_SLICE_BYTES, Remembered, split_values, text_udf

CAPACITY = 4096
END_TOKEN = 1


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> Remembered:
    """Word -> its token ids as little-endian unsigned 32-bit numbers.

    Most words are lower-case letters alone. The tokenizer's rules for case, white space,
    punctuation and special tokens don't change these, so they are encoded without them.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    whole, rules = Tokenizer.from_file(path), json.loads(Path(path).read_text("utf-8"))
    letters = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "added_tokens": []}))
    letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(words: list[str]) -> list[bytes]:
        plain = [word.isalpha() and word.lower() == word and is_normalized("NFC", word) for word in words]
        found = {}
        for tokenizer, kind in ((letters, True), (whole, False)):
            part = [word for word, is_plain in zip(words, plain, strict=True) if is_plain == kind]
            encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
            found[kind] = iter([pack_ids(len(x), *x.ids) for x in encoded])
        return [next(found[is_plain]) for is_plain in plain]

    def pack_ids(n: int, *ids: int) -> bytes:
        return struct.pack(f"<{n}I", *ids)

    return Remembered(encode)


@lru_cache(maxsize=1)
def _before_mark() -> str:
    """A pattern for stops after letters that end with a mark once normalised: the two are then one token."""

    def is_word(char: str) -> bool:
        return category(char)[0] in "LN"

    odd = [c for c in map(chr, range(sys.maxunicode + 1)) if is_word(c) and not is_word(normalize("NFC", c).lower()[-1])]
    return f"[{''.join(odd)}][.,]+$"


def token_ids(texts: pa.Array, path: str) -> list[bytes]:
    """Each text's token ids as bytes, 4 a token.

    The tokenizer drops white space and case, and no token spans white space, so
    words are encoded once and joined. Full stops and commas after a letter or digit
    are tokens of their own, so words are encoded without those at their end. A few letters
    become a letter and a mark first; these keep what follows them.
    """
    lists = pc.ascii_split_whitespace(texts)
    _, encoded = split_values(lists)
    words = encoded.dictionary
    # Special tokens are found before the case is dropped, so these keep theirs.
    words = pc.if_else(pc.match_substring(words, "<|"), words, pc.ascii_lower(words))
    cores = pc.replace_substring_regex(words, r"([\p{L}\p{N}])[.,]+$", r"\1")
    cores = pc.if_else(pc.match_substring_regex(words, _before_mark()), words, cores)
    sizes = pc.subtract(pc.binary_length(words), pc.binary_length(cores)).to_numpy()
    ended = np.flatnonzero(sizes)
    tails = [word[-size:] for word, size in zip(words.take(ended).to_pylist(), sizes[ended].tolist(), strict=True)]
    distinct, remember = cores.dictionary_encode(), _token_bytes(path)
    known = remember(distinct.dictionary.to_pylist())
    ids = list(map(known.__getitem__, distinct.indices.to_numpy().tolist()))
    for at, tail in zip(ended.tolist(), remember(tails), strict=True):
        ids[at] += tail
    each = list(map(ids.__getitem__, encoded.indices.to_numpy().tolist()))
    offsets = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
    return [b"".join(each[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise the texts, end each with ``END_TOKEN`` and cut those over ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``, one row per piece.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end, step = np.array([END_TOKEN], "<u4").tobytes(), 4 * capacity

    def cut(texts: pa.Array) -> pa.Array:
        found = [ids + end for ids in token_ids(texts, path)]
        sums = [[zlib.crc32(memoryview(ids)[at : at + step]) for at in range(0, len(ids), step)] for ids in found]
        lengths = pa.array([len(ids) // 4 for ids in found], pa.int64())
        return pa.StructArray.from_arrays([lengths, pa.array(sums, pa.list_(pa.int64()))], ["n", "crcs"])

    pieces = text_udf(cut, "struct<n: long, crcs: array<long>>", WORD_SLICE_BYTES)
    cuts = docs.select("doc_id", pieces(F.col("text")).alias("t")).select(
        "doc_id", F.col("t.n").alias("n"), F.posexplode("t.crcs").alias("piece", "ids_crc32")
    )
    start = F.col("piece").cast("long") * capacity
    return cuts.select(
        "doc_id", "piece", start.alias("start"), F.least(F.lit(capacity), F.col("n") - start).alias("length"), "ids_crc32"
    )


def _exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``, the longest first; else none."""

    def pair(total: int, free: np.ndarray) -> tuple[int, ...]:
        low = np.arange(1, total // 2 + 1)
        fits = (free[low] > 0) & (free[total - low] > (low * 2 == total))
        return (total - int(low[fits.argmax()]), int(low[fits.argmax()])) if fits.any() else ()

    if left[gap] > 0:
        return (gap,)
    if gap > 1 and (found := pair(gap, left)):
        return found
    for first in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        if 3 * first < gap:
            break
        left[first] -= 1
        found = pair(gap - first, left)
        left[first] += 1
        if found:
            return (first, *found)
    return ()


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows of (length, first rank, first sequence, offset): the pieces of a length,
    ranked from 0, take from the row with the last first rank not above theirs the
    sequence ``first sequence + rank - first rank`` at that offset.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    ranks, sequence, rows = Counter(), 0, []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            before, content, gap = left.copy(), [longest], capacity - longest
            left[longest] -= 1
            while gap:
                found = _exact_fill(left, gap)
                if not found:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    found = (int(fitting[-1]),)
                for length in found:
                    left[length] -= 1
                content += found
                gap -= sum(found)
            used = Counter(content)
            times = min(int(before[length]) // n for length, n in used.items())
            left = before
            offset = 0
            for length in content:
                rows.append((length, ranks[length], sequence, offset))
                ranks[length] += times
                left[length] -= times
                offset += length
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    Pieces are ranked within (partition, length), and the partitions' totals give
    each its first rank, so a length that a third of all pieces share is still
    dealt with in parallel. The pieces are checkpointed first: plan and places then
    rest on the same rows, also after a lost executor.
    """
    pieces = pieces.withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = totals.groupBy("length").agg(F.sum("_n").alias("n")).collect()
    plan = plan_sequences({row["length"]: row["n"] for row in counts}, capacity)
    keys = (plan[:, 0] << 40) + plan[:, 1]
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    within = Window.partitionBy("_part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(firsts, ["_part", "length"])

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        row = np.searchsorted(keys, (lengths << 40) + ranks, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(plan[row, 2] + ranks - plan[row, 1]), pa.array(plan[row, 3])], ["sequence_id", "offset"]
        )

    place.__annotations__ = {"length": pa.Array, "rank": pa.Array, "return": pa.Array}
    placed = F.arrow_udf(place, "struct<sequence_id: long, offset: long>")
    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", placed("length", F.col("_first") + F.col("_rank")).alias("p")
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "p.*")
