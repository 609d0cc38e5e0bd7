"""Tell the language of a text from its characters.

A multinomial logistic regression on character n-grams, weighted by TF-IDF.
Document frequencies are counted over all training documents; the weights are
learned from a bounded sample by follow-the-regularised-leader with L1 and L2
penalties, and a temperature fitted on texts left out of the training makes
the scores honest probabilities.

Term frequencies are shares of the text's n-grams, so a text's evidence is a
mean over its positions: whole texts of any length are scored by array
lookups.

Nulls and odd rows: a text that is null or has no letter gets the language
``und`` with score 0, and so does every text when there was nothing to learn
from. Documents without a language are not learned from. Repeated rows are
predicted alike; an empty table gives an empty result; further columns are
carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.llm.word_arrays import mixed, text_slices

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 16
#: Lengths of the n-grams in characters.
NGRAMS = (1, 2, 3)
#: Documents per language that the weights are learned from; document frequencies use all.
SAMPLE_PER_LANGUAGE = 600
#: Shares of n-grams are small numbers; scaled, they suit the usual learning rates.
_SCALE = 20.0
#: Language of texts without letters.
UNDETERMINED = "und"


def text_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the text and the bucket of every n-gram within the texts, case ignored."""
    folded = [t.lower() for t in texts]
    codes = np.frombuffer("".join(folded).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    text = np.repeat(np.arange(len(folded)), [len(t) for t in folded])
    hashes = np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        hashes = hashes[: len(codes) - n + 1] * np.uint64(0x10001B3) + codes[n - 1 :]
        if n in NGRAMS:
            within = text[: len(hashes)] == text[n - 1 :]
            yield text[: len(hashes)][within], (mixed(hashes[within] + np.uint64(n)) >> np.uint64(48)).astype(np.int64)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the texts each bucket occurs, and the number of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for _, part in text_slices(batch.column(0), 1 << 18):
                values = part.to_pylist()
                for a in range(0, len(values), 64):
                    block = values[a : a + 64]
                    seen = np.zeros((len(block), BUCKETS), dtype=bool)
                    for text, bucket in text_ngrams(block):
                        seen[text, bucket] = True
                    found += seen.sum(axis=0)
                n += len(values)
        used = np.flatnonzero(found)
        buckets, counts = np.append(used, BUCKETS), np.append(found[used], n)
        yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array(counts)], ["bucket", "n"])

    totals = texts.select("text").mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS + 1, dtype=np.int64)
    out[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return out[:-1], int(out[-1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets of each text with the share of its n-grams that fall there."""
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            buckets = np.concatenate([b for _, b in text_ngrams([text])])
            used, counts = np.unique(buckets, return_counts=True)
            rows.append((used.astype(np.int32), (counts / max(1, len(buckets))).astype(np.float32)))
        arrays = [pa.array([r[k] for r in rows], pa.list_(t)) for k, t in ((0, pa.int32()), (1, pa.float32()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["lang", "buckets", "shares"])


@dataclass
class FollowTheLeader:
    """Multinomial logistic regression by FTRL-proximal with elastic-net penalties.

    Every weight follows from the sum of its gradients so far; weights whose
    sum stays within ``l1`` are exactly zero.
    """

    classes: int
    size: int
    rate: float = 0.5
    l1: float = 0.02
    l2: float = 0.01
    z: np.ndarray = field(init=False)
    squares: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.z = np.zeros((self.size, self.classes))
        self.squares = np.zeros((self.size, self.classes))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, scale = self.z[at], (1.0 + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / scale)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = softmax(values @ w)
        error[label] -= 1.0
        gradient = values[:, None] * error
        squares = self.squares[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * w
        self.squares[at] = squares


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fitted_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 20, 61), key=loss)) if len(labels) else 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Languages and their weights per bucket, with IDF and temperature already in them."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language for each text."""
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for text, bucket in text_ngrams(texts):
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(text, self.weights[k][bucket], len(texts))
            n += np.bincount(text, minlength=len(texts))
        return softmax(total / np.maximum(n, 1)[:, None])


def drawn(labelled: DataFrame, per_language: dict[str, int], sample: int) -> DataFrame:
    """About ``sample`` documents of each language. Copies of a text are drawn one by one, so that a large group of them cannot come whole."""
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share: Column = F.lit(0.0)
    for lang, count in per_language.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, sample / count))).otherwise(share)
    return labelled.where(draw < share)


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, epochs: int = 8) -> LanguageModel:
    """Learn from the (doc_id, text, lang) of ``labelled``; about ``sample`` documents per language fit the weights."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    per_language = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), dtype=np.float32))
    found, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + found)) + 1

    chosen = drawn(labelled, per_language, sample).select("lang", "text")
    # Fetched and kept as arrays: as rows of lists, the sample would take several times the memory.
    rows = chosen.mapInArrow(_features, "lang string, buckets array<int>, shares array<float>").toArrow()
    buckets, shares = (pc.list_flatten(rows[c]).to_numpy() for c in ("buckets", "shares"))
    values = shares * idf[buckets] * _SCALE
    ends = np.cumsum(pc.list_value_length(rows["buckets"]).to_numpy(), dtype=np.int64)
    starts, labels = np.append(0, ends)[:-1], [languages.index(lang) for lang in rows["lang"].to_pylist()]
    shuffled = np.random.RandomState(5).permutation(len(labels))
    examples = [(buckets[starts[i] : ends[i]], values[starts[i] : ends[i]], labels[i]) for i in shuffled]
    kept_back = examples[: len(examples) // 5]
    model = FollowTheLeader(len(languages), BUCKETS)
    for _ in range(epochs):
        for at, values, label in examples[len(kept_back) :]:
            model.learn(at, values, label)
    weights = model.weights()
    logits = np.array([values @ weights[at] for at, values, _ in kept_back]).reshape(-1, len(languages))
    temperature = fitted_temperature(logits, np.array([label for *_, label in kept_back], dtype=int))
    return LanguageModel(languages, (weights * idf[:, None] * (_SCALE / temperature)).T.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language."""
    docs = docs.drop("lang_pred", "score")

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            names, best = [], []
            for _, part in text_slices(batch.column(at), 1 << 19):
                texts = part.to_pylist()
                scores = model.scores(texts) if model.languages else np.zeros((len(texts), 1))
                known = [bool(model.languages) and any(map(str.isalpha, t)) for t in texts]
                names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(scores.argmax(axis=1), known, strict=True)]
                best += np.where(known, scores.max(axis=1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(best, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(predicted, T.StructType(docs.schema.fields + fields))


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by the checksum of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def language_report(docs: DataFrame) -> DataFrame:
    """Learn on the documents that are not held out, and predict all: (doc_id, held_out, lang_pred, score)."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
