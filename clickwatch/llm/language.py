"""Language identification by averaged hashed subword embeddings.

A word is the mean of its subwords' embeddings (runs of 2 to 5 bytes, hashed to
``BUCKETS`` rows), a text the mean of its words, and a linear softmax turns that
into languages. Training is stochastic gradient descent in numpy over a bounded
sample of labelled documents. Because all of it is linear up to the softmax,
prediction needs only one number per subword and language, and each distinct word
of a batch is looked up once.

Scores are calibrated on a part of the sample that training doesn't see: one
temperature for the softmax, and the score from which predictions are trusted.

Defined cases: a null text, or one without a letter, is ``und`` with score 0, and
so is every text if nothing was learnt; repeated rows are predicted alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwatch.llm.texts import split_values, text_bytes, text_udf

UNKNOWN = "und"
BUCKETS, WIDTH, SIZES = 1 << 14, 16, (2, 3, 4, 5)
# Labelled documents that are learnt from, shared out evenly among the languages, but at least so many of each.
TRAINING_ROWS, LEAST_ROWS = 2_000, 50
# The model has a column of numbers for each language; labels beyond the most frequent ones aren't learnt.
MOST_LANGUAGES = 1_000
# Passes over them, and the accuracy that trusted predictions must reach.
EPOCHS, TRUSTED_ACCURACY = 8, 0.99
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha()) + "¡¿«»“”„‘’–—…"


@dataclass
class LanguageModel:
    """Score of each subword for each language, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    trusted: float = 0.0

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return _softmax((logits + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every subword of the words, each between two marks of its ends."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    data, offsets = text_bytes(marked)
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    numbers, buckets = [], []
    mixed = np.zeros(len(data), np.uint64)
    for size in range(1, max(SIZES) + 1):
        whole = len(data) - size + 1
        if whole <= 0:
            break
        mixed = (mixed[:whole] * np.uint64(0x100000001B3)) ^ (data[size - 1 :].astype(np.uint64) + np.uint64(size))
        if size in SIZES:
            inside = owner[:whole] == owner[size - 1 :]
            numbers.append(owner[:whole][inside])
            buckets.append((mixed[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 14)).astype(np.int64))
    return np.concatenate(numbers or [owner]), np.concatenate(buckets or [owner])


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and code of each word with a letter, and the distinct words in lower case without marks."""
    rows, encoded = split_values(pc.ascii_split_whitespace(texts))
    words = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _MARKS)
    lettered = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    real = lettered[codes]
    return rows[real], codes[real], words


def _bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's buckets and their weights, which sum to 1: at most ``BUCKETS`` numbers a text."""
    for text in texts:
        _, codes, words = _letters(pa.array([text.as_py()], pa.string()))
        owners, buckets = subwords(words)
        share = np.bincount(codes, minlength=len(words)) / max(1, len(codes))
        weights = np.bincount(buckets, (share / np.maximum(1, np.bincount(owners, minlength=len(words))))[owners], BUCKETS)
        used = np.flatnonzero(weights)
        yield used, weights[used]


def training_sample(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``lang, order, text``: of each language the distinct texts of smallest hash, evenly up to ``rows`` in all.

    A rare language gets its full share, at least ``LEAST_ROWS`` texts if it has them, and copies
    of a text count once. Hashes beyond a language's share are left out before anything is shuffled.
    """
    hashed = docs.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text", "lang").alias("order")
    )
    sizes = hashed.groupBy("lang").agg(F.approx_count_distinct("order").alias("n"))
    counts = dict(sizes.orderBy(F.desc("n"), "lang").limit(MOST_LANGUAGES).collect())
    if not counts:
        return hashed.limit(0)
    share = max(LEAST_ROWS, rows // len(counts))
    # Hashes are even over 64 bits. Twice the share leaves room for the sketch's error and for chance.
    reach = {lang: min(1.0, 2 * share / n) * 2.0**64 - 2.0**63 for lang, n in counts.items()}
    reaches = F.create_map(*(F.lit(value) for pair in reach.items() for value in pair))
    near = hashed.where(F.col("order") <= F.try_element_at(reaches, F.col("lang"))).dropDuplicates(["lang", "order"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    return near.withColumn("place", place).where(F.col("place") <= share).select("lang", "order", "text")


def fit_language(docs: DataFrame, rows: int = TRAINING_ROWS, seed: int = 1) -> LanguageModel:
    """Learn from the ``training_sample`` of documents with ``text`` and ``lang``.

    Their subword weights, packed as bytes, come to the driver, not their texts.
    """
    kind = pa.struct([("buckets", pa.binary()), ("weights", pa.binary())])
    weigh = text_udf(
        lambda texts: pa.array(
            [{"buckets": b.astype("<u2").tobytes(), "weights": w.astype("<f4").tobytes()} for b, w in _bags(texts)], kind
        ),
        "struct<buckets: binary, weights: binary>",
    )
    found = training_sample(docs, rows).select("lang", "order", weigh(F.col("text")).alias("b")).collect()
    found = sorted((row for row in found if row["b"]["buckets"]), key=lambda row: (row["order"], row["lang"]))
    languages = sorted({row["lang"] for row in found})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    bags = [(np.frombuffer(row["b"]["buckets"], "<u2"), np.frombuffer(row["b"]["weights"], "<f4")) for row in found]
    y = np.array([languages.index(row["lang"]) for row in found])
    held = np.arange(len(y)) % 5 == 4

    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, WIDTH))
    layer, bias = random.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    learnt = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for row in random.permutation(learnt):
            buckets, weights = bags[row]
            mean = weights @ table[buckets]
            error = _softmax(mean @ layer + bias)
            error[y[row]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # A row of the table moves by its share of the text; the factor makes up for how small shares are.
            table[buckets] -= rate * 20 * np.outer(weights, back)
    model = LanguageModel(languages, table @ layer, bias)
    if held.any():
        _calibrate(model, np.stack([w @ model.scores[b] for b, w in (bags[i] for i in np.flatnonzero(held))]), y[held])
    return model


def _calibrate(model: LanguageModel, logits: np.ndarray, y: np.ndarray) -> None:
    rows = np.arange(len(y))

    def loss(temperature: float) -> float:
        return -np.log(_softmax((logits + model.bias) / temperature)[rows, y] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.5, 20, 60), key=loss))
    p = model.probabilities(logits)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = np.cumsum((p.argmax(axis=1) == y)[order]) / (rows + 1)
    enough = np.flatnonzero(right >= TRUSTED_ACCURACY)
    model.trusted = float(p.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0


def identify(model: LanguageModel) -> Callable[[Column], Column]:
    """Column function: ``lang_pred``, its ``score`` (0 to 1) and whether it is ``trusted``."""
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(texts: pa.Array) -> pa.Array:
        rows, codes, words = _letters(texts)
        best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
        if model.languages and len(rows):
            owners, buckets = subwords(words)
            each = np.maximum(1, np.bincount(owners, minlength=len(words)))
            n = np.bincount(rows, minlength=len(texts))
            columns = [np.bincount(owners, column[buckets], len(words)) / each for column in model.scores.T]
            sums = np.stack([np.bincount(rows, column[codes], len(texts)) for column in columns], 1)
            p = model.probabilities(sums / np.maximum(1, n)[:, None])
            best, score = np.where(n > 0, p.argmax(axis=1), best), np.where(n > 0, p.max(axis=1), 0.0)
        trusted = (score >= model.trusted) & (best < len(model.languages))
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(score), pa.array(trusted)], ["lang_pred", "score", "trusted"]
        )

    return text_udf(predict, "struct<lang_pred: string, score: double, trusted: boolean>")
