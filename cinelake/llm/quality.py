"""A quality classifier over statistics of whole texts.

Random Fourier features make ridge regression on a document's statistics
behave like a Gaussian-kernel machine. Each task sums its part of the normal
equations, the driver solves them, and isotonic regression turns raw scores
into probabilities. Folds come from crc32(doc_id) mod 3: fold 1 is held out,
and folds 0 and 2 score each other to calibrate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.staging import if_small, staged
from cinelake.llm.words import shingle_hashes, text_slices, word_hashes

HELD_OUT = 1
#: Random features, kernel width in standard deviations, and ridge penalty for each training row.
FEATURES, WIDTH, RIDGE = 256, 3.0, 1e-4
#: Raw scores lie in this range, in which calibration counts them by equal bins.
RANGE, BINS = (-1.0, 2.0), 3000

#: Byte classes whose shares are statistics: capitals, small letters, digits, sentence marks, other signs, line feeds, other bytes.
CLASSES = [
    [range(65, 91)], [range(97, 123)], [range(48, 58)], [b".,;:?'"], [b"!\"#$%&()*+-/<=>@[\\]^_`{|}~"], [b"\n"], [range(128, 256)],
]


def fold(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3, F.lit(0)).cast("int")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, each computed over the whole text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    size = np.diff(offsets)
    kind = np.full(256, len(CLASSES), np.uint8)
    for k, members in enumerate(CLASSES):
        for m in members:
            kind[list(m)] = k
    kinds = kind[data]
    shares = [np.diff(np.concatenate([[0], np.cumsum(kinds == k)])[offsets]) / np.maximum(size, 1) for k in range(len(CLASSES))]

    words, counts = word_hashes(texts)
    runs, per = shingle_hashes(words, counts)
    word_ends, run_ends = np.cumsum(counts), np.cumsum(per)
    distinct = np.array([len(np.unique(words[e - n : e])) for n, e in zip(counts, word_ends)]) / np.maximum(counts, 1)
    fresh = np.array([len(np.unique(runs[e - n : e])) for n, e in zip(per, run_ends)]) / np.maximum(per, 1)
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[: len(words)])])
    repeats = (again[word_ends] - again[word_ends - counts]) / np.maximum(counts, 1)
    length = size / np.maximum(counts, 1)
    return np.column_stack([np.log1p(size), np.log1p(counts), np.minimum(length, 50), *shares, distinct, fresh, repeats])


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        x = text_statistics(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(list(x), pa.list_(pa.float64()))], names=["doc_id", "x"])


class Kernel:
    """Standardised statistics and their random cosine features."""

    def __init__(self, mean: np.ndarray, std: np.ndarray):
        draw = np.random.default_rng(7)
        self.mean, self.std = mean, np.where(std > 1e-9, std, 1.0)
        self.turn = draw.normal(size=(len(mean), FEATURES)) / WIDTH
        self.shift = draw.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.std, -5, 5)
        return np.column_stack([np.cos(z @ self.turn + self.shift) * np.sqrt(2 / FEATURES), np.ones(len(x))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _solve(gram: np.ndarray) -> np.ndarray:
    """Ridge weights from the summed products of (features, 1, label); the last diagonal cell but one counts rows."""
    a, b = gram[:-1, :-1], gram[:-1, -1]
    return np.linalg.solve(a + np.eye(len(a)) * (RIDGE * a[-1, -1] + 1e-9), b)


def isotonic_steps(weight: np.ndarray, total: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours that decrease: (position, level) of each pool of the non-decreasing fit."""
    pools: list[list[float]] = []
    for w, y, x in zip(weight, total, at):
        pools.append([w, y, w * x])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    w, y, x = np.array(pools).reshape(-1, 3).T
    return x / w, (y + 0.5) / (w + 1)  # half a label of either kind keeps levels off 0 and 1


class QualityModel:
    """Scores statistics from 0 to 1; higher means that label 1 is likelier."""

    def __init__(self, kernel: Kernel, weights: np.ndarray, steps: tuple[np.ndarray, np.ndarray]):
        self.kernel, self.weights = kernel, weights
        self.at = np.concatenate([[RANGE[0]], steps[0], [RANGE[1]]])
        self.level = np.concatenate([[0.0], np.maximum.accumulate(steps[1]), [1.0]])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(np.clip(self.kernel(x) @ self.weights, *RANGE), self.at, self.level)


def fit_quality(statistics: DataFrame, labels: DataFrame, max_labelled: int = 1_000_000) -> QualityModel | None:
    """Fit on the labelled rows outside the held-out fold; None if there are none.

    ``statistics`` has doc_id and x, ``labels`` doc_id and quality (0 or 1);
    labels that repeat an id are averaged. Beyond ``max_labelled`` rows a
    sample of about that many is used, chosen by a hash of the id.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.avg("quality").cast("double").alias("y"))
    known = known.where(fold(F.col("doc_id")) != HELD_OUT)
    share = max_labelled / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = staged(statistics.join(known, "doc_id").select("x", "y", fold(F.col("doc_id")).alias("fold")), "quality-training")
    size = len(CLASSES) + 6
    sums = rows.agg(F.count("*"), *[f(F.col("x")[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    if not sums[0]:
        return None
    kernel = Kernel(np.array(sums[1::2], float), np.array(sums[2::2], float))

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((2, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            y, second = batch["y"].to_numpy(), batch["fold"].to_numpy() > 0
            phi = np.column_stack([kernel(_matrix(batch["x"])), y])
            for k in (0, 1):
                part = phi[second == k]
                gram[k] += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array([gram.tobytes()], pa.binary())], names=["gram"])

    # The rows are bounded, so a few tasks sum them, and as many matrices reach the driver.
    parts = rows.coalesce(16).mapInArrow(products, "gram binary").collect()
    gram = sum(np.frombuffer(p[0]).reshape(2, FEATURES + 2, FEATURES + 2) for p in parts)
    by_fold = np.stack([_solve(g) for g in gram])

    def raw_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other = 1 - (batch["fold"].to_numpy() > 0)
            raw = (kernel(_matrix(batch["x"])) * by_fold[other]).sum(axis=1)
            bins = ((np.clip(raw, *RANGE) - RANGE[0]) / (RANGE[1] - RANGE[0]) * (BINS - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch["y"]], names=["bin", "y"])

    seen = rows.mapInArrow(raw_scores, "bin int, y double").groupBy("bin").agg(F.count("*"), F.sum("y")).orderBy("bin").collect()
    bins, weight, total = np.array(seen, float).T
    steps = isotonic_steps(weight, total, RANGE[0] + (bins + 0.5) / (BINS - 1) * (RANGE[1] - RANGE[0]))
    return QualityModel(kernel, _solve(gram.sum(axis=0)), steps)


def quality_scores(docs: DataFrame, labels: DataFrame, max_labelled: int = 1_000_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted (1 from 0.5 on).

    NULL texts count as empty and get the score of an empty text. Rows that
    repeat an id are scored by their own texts; a row without an id is scored
    and never held out. Without any usable label every score is 0.5.
    """
    statistics = staged(docs.select("doc_id", "text").mapInArrow(_statistics, _schema(docs)), "text-statistics")
    model = fit_quality(statistics, labels, max_labelled)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s = model.score(_matrix(batch["x"])) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(s)], names=["doc_id", "score"])

    scored = statistics.mapInArrow(scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select(
        "doc_id", (fold(F.col("doc_id")) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def _schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>"


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is predicted to be good, with all columns.

    The model is fitted as in :func:`quality_scores`, and each row is scored in place.
    """
    labelled = if_small(staged(labels.select("doc_id").distinct(), "labelled-ids"))
    statistics = docs.select("doc_id", "text").join(labelled, "doc_id", "left_semi")
    model = fit_quality(staged(statistics.mapInArrow(_statistics, _schema(docs)), "labelled-statistics"), labels)
    if model is None:
        return docs

    @F.arrow_udf("boolean")
    def good(text: pa.Array) -> pa.Array:
        slices = text_slices([pa.RecordBatch.from_arrays([text], names=["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(model.score(text_statistics(s["text"])) for s in slices)]) >= 0.5)

    return docs.where(good(F.col("text")))
