"""Token counts of whole texts by a sentencepiece model, without keeping the tokens.

A token never spans a single space between two other characters, so a text is
split there and its pieces are encoded apart: a piece's leading space is the one
that the encoder puts in front of every text. Pieces repeat, as words do, so each
batch encodes only those that the worker has not met lately and keeps their
lengths. A text with other spaces (doubled, leading, trailing) keeps those inside
its pieces. However long a text is, only one piece of it is encoded at a time.

Defined cases: a null or empty text has 0 bytes and 0 tokens; repeated rows are
counted alike; special strings within a text are ordinary text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from clickwatch.llm.texts import WORD_SLICE_BYTES, Remembered, split_values, sums, text_udf

ODD_SPACES = "^ |  | $|\u2581"
SAFE_SPACE = re.compile("(?<=[^ \u2581]) (?=[^ \u2581])")
BATCH_BYTES = 1 << 18


@lru_cache(maxsize=2)
def _lengths(model_file: str) -> Remembered:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)

    def encode(pieces: list[str]) -> list[int]:
        found: list[int] = []
        start, size = 0, 0
        for stop, piece in enumerate(pieces, 1):
            size += len(piece)
            if size > BATCH_BYTES or stop == len(pieces):
                found += map(len, model.encode(pieces[start:stop], num_threads=1))
                start, size = stop, 0
        return found

    return Remembered(encode)


def token_counts(texts: pa.Array, model_file: str) -> np.ndarray:
    """Tokens of each text; the texts hold no nulls."""
    lengths = _lengths(model_file)
    odd = np.flatnonzero(pc.match_substring_regex(texts, ODD_SPACES).to_numpy(zero_copy_only=False))
    lists = pc.split_pattern(texts, " ")
    _, encoded = split_values(lists)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    each = np.array(lengths(encoded.dictionary.to_pylist()), np.int64)
    counts = sums(each[encoded.indices.to_numpy()], offsets - offsets[0])
    for row in odd:
        counts[row] = sum(lengths(SAFE_SPACE.split(texts[row].as_py())))
    return counts


def count_tokens(model_file: str | None = None, limit: int = 4096) -> Callable[[Column], Column]:
    """Column function: a text's ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(texts: pa.Array) -> pa.Array:
        tokens = token_counts(texts, path)
        sizes = pc.binary_length(texts).cast(pa.int64())
        return pa.StructArray.from_arrays(
            [sizes, pa.array(tokens), pa.array(tokens > limit)], ["n_bytes", "n_tokens", "over_limit"]
        )

    return text_udf(count, "struct<n_bytes: long, n_tokens: long, over_limit: boolean>", WORD_SLICE_BYTES)
