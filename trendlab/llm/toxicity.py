"""Grade how toxic a text is by cumulative-link ordinal regression.

Severity grades 0 < 1 < 2 ... share one weight per word; only the thresholds
between the grades differ: P(grade <= k) = sigmoid(threshold_k - w.x). The
features are the distinct words of a text, hashed, case ignored. Weights are
fitted on a bounded sample of labelled documents with an L1 penalty, which
leaves a few telling words; every whole text is then graded by its expected
severity, the sum of the grades times their probabilities.

Labels that only say yes or no are refined first (:func:`graded`): a toxic
text is graded 1 if one telling word gives it away, and 2 if several do.

Nulls and odd rows: a null or wordless text has no features and gets the
severity of a text without telling words. Documents with several labels count
once per label; labels without a document are ignored. An empty table gives
an empty result, and without toxic labels nothing is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.llm.word_arrays import NOT_LETTERS, mixed, split_words, text_slices

#: Buckets that words are hashed into.
BUCKETS = 1 << 20
#: Lengths in bytes of the beginnings of words that are features.
STEM_BYTES = (5, 7)
#: Most labelled documents per label that are learned from.
SAMPLE_PER_LABEL = 4000
#: Least likelihood ratio (G-test) between a word and toxicity for the word to be a feature.
SIGNIFICANCE = 25.0
#: From this probability of any grade above 0 on, a text is toxic.
LIMIT = 0.5


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every feature of each text of a slice.

    Features are the distinct words, the stems that words begin with, and
    whether a stem begins at least two, four or eight words of the text.
    """
    words = split_words(texts, NOT_LETTERS, fold_case=True)
    text = words.text_of() * BUCKETS
    found = [np.unique(text + _bucket(words.hashes))]
    for length in STEM_BYTES:
        longer, stems = words.stems(length)
        pairs, counts = np.unique(text[longer] + _bucket(stems + np.uint64(length)), return_counts=True)
        found.append(pairs)
        for times in (2, 4, 8):
            often = pairs[counts >= times]
            found.append(often - often % BUCKETS + _bucket(mixed((often % BUCKETS).astype(np.uint64) * np.uint64(16) + np.uint64(times))))
    pairs = np.unique(np.concatenate(found))
    return pairs // BUCKETS, pairs % BUCKETS


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(part)[1].astype(np.int32) for i in range(batch.num_rows) for _, part in text_slices(batch.column(1).slice(i, 1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))], ["toxic", "buckets"])


@dataclass(frozen=True)
class SeverityModel:
    """Shared word weights and the thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, evidence: np.ndarray) -> np.ndarray:
        """P(grade > k) for each threshold k, from each text's sum of weights."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - evidence[:, None], -60, 60)))


def graded(text: np.ndarray, bucket: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades from yes/no labels: 0, or 1 and 2 for toxic texts with up to one and with more telling words.

    A word is telling if it is in at least three toxic texts, and many times likelier there than in others.
    """
    inside = np.bincount(bucket[toxic[text]], minlength=BUCKETS)
    outside = np.bincount(bucket[~toxic[text]], minlength=BUCKETS)
    likelier = (inside / max(1, toxic.sum())) / ((outside + 0.5) / max(1, (~toxic).sum()))
    telling = (inside >= 3) & (likelier > 20)
    return toxic * (1 + (np.bincount(text, telling[bucket], len(toxic)) > 1).astype(int))


def stands_out(text: np.ndarray, bucket: np.ndarray, toxic: np.ndarray, least: float = SIGNIFICANCE) -> np.ndarray:
    """Buckets more common in toxic texts than chance explains, by the likelihood-ratio test."""
    inside = np.bincount(bucket[toxic[text]], minlength=BUCKETS)
    total = np.bincount(bucket, minlength=BUCKETS)
    share = toxic.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.nan_to_num(inside * np.log(inside / (total * share))) + np.nan_to_num((total - inside) * np.log((total - inside) / (total * (1 - share))))
    return (2 * ratio >= least) & (inside > total * share)


def fit_ordinal(text: np.ndarray, bucket: np.ndarray, grades: np.ndarray, l1: float = 1.0, rate: float = 1.0, epochs: int = 10) -> SeverityModel:
    """Fit the weights and thresholds to the grades, text by text.

    Only words that stand out in texts of grades above 0 are features
    (:func:`stands_out`), so that a few hundred labels are enough.

    Each weight has a learning rate of its own, which falls with its gradients
    so far; weights whose summed gradients stay within ``l1`` are zero.
    """
    top = int(grades.max(initial=0))
    weights = np.zeros(BUCKETS)
    if not top:
        return SeverityModel(weights, np.array([30.0]))
    z, squares = np.zeros(BUCKETS), np.zeros(BUCKETS)
    thresholds, moved = 2.0 + np.arange(top), np.ones(top)
    kept = stands_out(text, bucket, grades > 0)[bucket]
    text, bucket = text[kept], bucket[kept]
    ends = np.searchsorted(text, np.arange(len(grades) + 1))
    order = np.random.default_rng(3).permutation(len(grades))

    def current(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) * rate / (1 + np.sqrt(squares[at])))

    for i in np.tile(order, epochs):
        at, grade = bucket[ends[i] : ends[i + 1]], grades[i]
        w = current(at)
        above = 1 / (1 + np.exp(np.clip(thresholds - w.sum(), -30, 30)))
        # The probability of a grade is what two neighbouring thresholds leave between them.
        reached = above[grade - 1] if grade else 1.0
        passed = above[grade] if grade < top else 0.0
        p = max(reached - passed, 1e-6)
        low, high = reached * (1 - reached) / p, passed * (1 - passed) / p
        gradient = high - low
        grown = squares[at] + gradient**2
        z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
        squares[at] = grown
        for k, g in ((grade - 1, low), (grade, -high)):
            if 0 <= k < top:
                moved[k] += g * g
                thresholds[k] -= 0.3 * g / np.sqrt(moved[k])
        thresholds = np.maximum.accumulate(thresholds)
    used = np.unique(bucket)
    weights[used] = current(used)
    return SeverityModel(weights, thresholds)


def learn_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> SeverityModel:
    """Learn from the (doc_id, toxic) of ``labels``; at most about ``sample`` documents of each label are read."""
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic"), sample / max(1, counts.get(True, 0))).otherwise(sample / max(1, counts.get(False, 0)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < share)
    # The chosen labels are bounded by the sample size, so that the texts need no shuffle.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    rows = texts.mapInArrow(_features, "toxic boolean, buckets array<int>").toPandas()
    if not len(rows):
        return SeverityModel(np.zeros(BUCKETS), np.array([30.0]))
    text = np.repeat(np.arange(len(rows)), rows["buckets"].map(len))
    bucket = np.concatenate([np.asarray(b, dtype=np.int64) for b in rows["buckets"]])
    return fit_ordinal(text, bucket, graded(text, bucket, rows["toxic"].to_numpy(dtype=bool)))


def with_severity(docs: DataFrame, model: SeverityModel, limit: float = LIMIT) -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``toxic``."""
    docs = docs.drop("severity", "toxic")
    used = np.flatnonzero(model.weights)
    small = SeverityModel(model.weights[used], model.thresholds)

    def graded_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(BUCKETS)
        weights[used] = small.weights
        for batch in batches:
            severity, toxic = [], []
            for _, part in text_slices(batch.column(batch.schema.get_field_index("text"))):
                text, bucket = text_features(part)
                above = small.above(np.bincount(text, weights[bucket], len(part)))
                severity.append(above.sum(axis=1))
                toxic.append(above[:, 0] >= limit)
            columns = [pa.array(np.concatenate(severity or [[]]), pa.float64()), pa.array(np.concatenate(toxic or [[]]).astype(bool))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "severity", "toxic"])

    fields = [T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())]
    return docs.mapInArrow(graded_texts, T.StructType(docs.schema.fields + fields))
