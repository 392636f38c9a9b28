"""Quality rules: fixed limits on document statistics, then boosted trees over them.

``count_texts`` measures every whole text in one pass. A document fails the
base rules if it has fewer than 50 words or mostly repeats itself. The others are
judged by gradient-boosted trees learnt from labelled documents. The trees may
only lower a score as noise grows (symbols, repeated lines, repeated phrases,
capitals, marks), so a cleaner text never scores worse than a dirtier one.

Defined cases: a null text counts as empty, an empty text has all counts 0 and
fails the base rules, repeated rows are judged alike, no labels or one label only
keep everything that passes the base rules.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.boosting import Trees, train
from clickwatch.llm.texts import dense, split_values, sums, text_bytes, text_udf, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_lines", "n_capitals", "n_digits", "n_marks")
# Direction in which the quality score may move as a feature grows; 0 leaves it free.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "marks_per_word": -1,
    "words_per_line": 0,
}
MIN_WORDS = 50
# Labelled documents used for training, and the share of good ones the cut-off may lose.
TRAINING_ROWS = 20_000
GOOD_LOSS = 0.002

# What each byte is: 1 white space, 2 symbol, 3 capital, 4 digit, 5 other mark, 0 anything else.
_KIND = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b" \t\n\v\f\r", b"#*$%&|<>", bytes(range(65, 91)), b"0123456789", b"!?;:_=~^@{}[]\\"), 1):
    _KIND[list(_bytes)] = _kind
# Odd factors for hashing a window's three words and its text.
_FACTORS = tuple(np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))


@dataclass
class QualityModel:
    """Trees over ``FEATURES`` and the lowest score that is kept."""

    trees: Trees
    cutoff: float


def count_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``COUNTS`` and ``MORE_COUNTS`` of each text; the texts hold no nulls."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    # Most bytes are plain letters, so only the others are looked at one by one.
    kinds = _KIND[data]
    places = np.flatnonzero(kinds)
    owners = np.searchsorted(offsets, places, side="right") - 1
    spaces, symbols, capitals, digits, marks = np.bincount(owners * 6 + kinds[places], minlength=6 * n).reshape(n, 6).T[1:]
    n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)

    rows, codes, _ = words_of(texts)
    lines, encoded = split_values(pc.split_pattern(texts, "\n"))
    line_codes = encoded.indices.to_numpy().astype(np.int64)
    worded = pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy(zero_copy_only=False) > 0
    lines, line_codes = lines[worded[line_codes]], line_codes[worded[line_codes]]
    distinct, n_distinct = dense(line_codes * n + lines)
    first = np.zeros(n_distinct, np.int64)
    first[distinct] = lines
    n_lines = np.bincount(lines, minlength=n)
    return {
        "n_words": np.bincount(rows, minlength=n),
        "word_chars": n_chars - spaces,
        "n_symbols": symbols,
        "n_dup_lines": n_lines - np.bincount(first, minlength=n),
        "n_repeat_words": np.bincount(rows[_in_repeated_windows(rows, codes)], minlength=n),
        "n_lines": n_lines,
        "n_capitals": capitals,
        "n_digits": digits,
        "n_marks": marks,
    }


def _in_repeated_windows(rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which words stand in a three-word window that their text has twice or more."""
    repeated = np.zeros(len(rows), bool)
    windows = np.flatnonzero(rows[:-2] == rows[2:])
    # Windows alone in their hash bucket can't repeat; the rest are compared exactly.
    parts = (codes[windows], codes[windows + 1], codes[windows + 2], rows[windows])
    mixed = sum(part.astype(np.uint64) * factor for part, factor in zip(parts, _FACTORS, strict=True))
    buckets = (mixed >> np.uint64(44)).astype(np.int64)
    shared = np.bincount(buckets, minlength=1)[buckets] > 1
    first, second, third, row = (part[shared] for part in parts)
    if len(row):
        pairs, n_pairs = dense(first * (codes.max() + 1) + second)
        triples, _ = dense(pairs * (codes.max() + 1) + third)
        found, n_found = dense(triples * (rows[-1] + 1) + row)
        again = windows[shared][np.bincount(found, minlength=n_found)[found] > 1]
        for step in range(3):
            repeated[again + step] = True
    return repeated


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The rows of ``FEATURES`` for the trees."""
    words = np.maximum(counts["n_words"], 1)
    lines = np.maximum(counts["n_lines"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    return np.stack(
        [
            np.log1p(counts["n_words"]),
            counts["word_chars"] / words,
            counts["n_symbols"] / words,
            counts["n_dup_lines"] / lines,
            counts["n_repeat_words"] / words,
            counts["n_capitals"] / chars,
            counts["n_digits"] / chars,
            counts["n_marks"] / words,
            counts["n_words"] / lines,
        ],
        axis=1,
    )


def base_failed(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too short, or more than half of the words stand in repeated three-word windows."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn the trees from at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The sample is the
    rows with the smallest hash of ``doc_id``, the same on every run; only its
    statistics, a few numbers per document, come to the driver.
    """
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    longs = ", ".join(f"{name}: long" for name in (*COUNTS, *MORE_COUNTS))
    measure = text_udf(lambda texts: _struct(count_texts(texts)), f"struct<{longs}>")
    # Ids and labels of a bounded sample: small enough for every executor, so no text is shuffled.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = labelled.select("_label", measure(F.col("text")).alias("c")).select("_label", "c.*")
    table = found.toPandas().sort_values([*COUNTS, *MORE_COUNTS, "_label"], ignore_index=True)
    counts = {name: table[name].to_numpy() for name in (*COUNTS, *MORE_COUNTS)}
    usable = ~base_failed(counts)
    x, y = features(counts)[usable], table["_label"].to_numpy()[usable]
    held = np.arange(len(y)) % 4 == 3
    trees = train(x[~held], y[~held], np.array(list(FEATURES.values())))
    good = trees.score(x[held & (y == 1)])
    return QualityModel(trees, min(0.5, float(np.quantile(good, GOOD_LOSS))) if len(good) and len(trees.roots) else 0.0)


def quality(model: QualityModel) -> Callable[[Column], Column]:
    """Column function: a text's ``COUNTS``, ``base_failed``, ``score`` (0 to 1) and ``kept``.

    One narrow pass over the documents; nothing is shuffled.
    """

    def judge(texts: pa.Array) -> pa.Array:
        counts = count_texts(texts)
        failed, score = base_failed(counts), model.trees.score(features(counts))
        verdict = {"base_failed": failed, "score": score, "kept": ~failed & (score >= model.cutoff)}
        return _struct({name: counts[name] for name in COUNTS} | verdict)

    longs = ", ".join(f"{name}: long" for name in COUNTS)
    return text_udf(judge, f"struct<{longs}, base_failed: boolean, score: double, kept: boolean>")


def _struct(columns: dict[str, np.ndarray]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(values) for values in columns.values()], list(columns))
