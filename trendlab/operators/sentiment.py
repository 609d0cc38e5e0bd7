"""Sentence and message sentiment on columns, with a word lexicon.

A sentence's class is ``2 + sum of the valences of its words``, clamped to
0..4; a message's score is the length-weighted mean of its sentence classes
(2.0 when it has no sentence), clamped to [0, 4]. This replaces a per-row
neural parser with a lexicon that Spark evaluates on columns.

Two physical forms give the same numbers:

* inline (lexicon up to ``MAX_INLINE_LEXICON`` entries, checked by reading
  at most one entry more): the lexicon becomes one hash-set membership test
  per distinct valence, and every message is scored by higher-order
  functions inside its own row. Narrow: no shuffle, no join.
* join (larger lexicons): words are exploded and joined with the lexicon
  (Spark broadcasts it if its size in bytes allows), then summed back per
  sentence and message.

A learned model can replace the lexicon, see ``model_scorer`` and
``message_sentiment_with_model``.
"""

from __future__ import annotations

import logging
from typing import Callable, Iterator

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trendlab.functions import scoring as S
from trendlab.functions import text as T

# Lexicons up to this many entries are inlined into the plan as literal word
# sets; the bound keeps the plan small.
MAX_INLINE_LEXICON = 2_000


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per token: stripped and lower-cased, null valence as 0, largest valence wins."""
    return (
        lexicon.select(
            F.lower(T.strip_control("token")).alias("token"),
            F.coalesce(F.col("valence"), F.lit(0)).cast("int").alias("valence"),
        )
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.max("valence").alias("valence"))
    )


def _clamp_class(total: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.lit(4), F.lit(2) + total)).cast("int")


def _weighted_score(num: Column, den: Column) -> Column:
    mean = F.when(den > 0, num / den).otherwise(F.lit(S.NEUTRAL_SENTIMENT))
    return S.clamp(mean, 0.0, 4.0)


class Lexicon:
    """A normalised word lexicon and the physical form chosen for its size."""

    def __init__(self, lexicon: DataFrame, max_inline: int = MAX_INLINE_LEXICON):
        self.entries = normalize_lexicon(lexicon)
        # At most max_inline + 1 rows reach the driver: enough to decide.
        head = self.entries.limit(max_inline + 1).collect()
        self.inline = len(head) <= max_inline
        self._by_valence: list[tuple[int, list[str]]] = []
        if self.inline:
            groups: dict[int, list[str]] = {}
            for r in head:
                if r["valence"] != 0:
                    groups.setdefault(int(r["valence"]), []).append(r["token"])
            self._by_valence = sorted((v, sorted(toks)) for v, toks in groups.items())

    # ---- inline form -------------------------------------------------------
    def word_valence(self, word: Column) -> Column:
        """Valence of a lower-cased word, 0 when unrated.

        A membership test in the set of all rated words, then one per
        distinct valence; Catalyst turns each list into a hash-set lookup
        (``InSet``), so the cost per word does not grow with the lexicon.
        """
        if not self._by_valence:
            return F.lit(0)
        rated = [t for _, tokens in self._by_valence for t in tokens]
        out = None
        for valence, tokens in self._by_valence[:-1]:
            hit = word.isin(tokens)
            out = F.when(hit, F.lit(valence)) if out is None else out.when(hit, F.lit(valence))
        last = F.lit(self._by_valence[-1][0])
        which = last if out is None else out.otherwise(last)
        # Most words are unrated: one probe of the set of all rated words first.
        return F.when(word.isin(rated), which).otherwise(F.lit(0))

    def sentence_class(self, sentence) -> Column:
        """Class 0..4 of one sentence of cleaned (ASCII) text, inline form."""
        total = F.aggregate(
            T.ascii_words(sentence),
            F.lit(0).cast("long"),
            lambda acc, w: acc + self.word_valence(w).cast("long"),
        )
        return _clamp_class(total)

    def message_score(self, cleaned) -> Column:
        """Length-weighted mean class of a cleaned text, 2.0 without sentences.

        One pass over the raw sentence matches: a match that is blank once
        stripped has length 0 and adds nothing to either sum.
        """

        def step(acc, match):
            s = F.trim(match)
            n = F.char_length(s).cast("long")
            return F.struct(
                (acc["num"] + self.sentence_class(s) * n).alias("num"),
                (acc["den"] + n).alias("den"),
            )

        return F.aggregate(
            T.sentence_matches(cleaned),
            F.struct(F.lit(0).cast("long").alias("num"), F.lit(0).cast("long").alias("den")),
            step,
            lambda a: _weighted_score(a["num"].cast("double"), a["den"].cast("double")),
        )

    def row_score(self, cleaned: Column) -> Column:
        """Message score for a lexicon of any size, without a join: for streams.

        Sentences and words are split on the JVM; their valences are looked up
        in Python, in a table that goes to every worker once.
        """
        valences = {r["token"]: r["valence"] for r in self.entries.where("valence <> 0").toLocalIterator()}

        @pandas_udf("double")
        def score(words: pd.Series, lengths: pd.Series) -> pd.Series:
            out = []
            for sentences, weights in zip(words, lengths):
                classes = [max(0, min(4, 2 + sum(valences.get(w, 0) for w in s))) for s in sentences]
                total = sum(int(n) for n in weights)
                out.append(sum(c * int(n) for c, n in zip(classes, weights)) / total if total else S.NEUTRAL_SENTIMENT)
            return pd.Series(out, dtype="float64")

        sentences = T.sentences(cleaned)
        return score(F.transform(sentences, T.words), F.transform(sentences, F.char_length))


def split_sentences(cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """One row per sentence: ``sentence_no`` from 0, stripped text and its length."""
    return cleaned.select(
        *keys, F.posexplode(T.sentences("cleaned")).alias("sentence_no", "sentence")
    ).select(
        *keys,
        F.col("sentence_no").cast("int"),
        "sentence",
        F.char_length("sentence").cast("int").alias("length"),
    )


def sentence_sentiment(sentences: DataFrame, lexicon: Lexicon, keys: list[str]) -> DataFrame:
    """Class 0..4 of every sentence row (``keys``, sentence_no, sentence, length)."""
    if lexicon.inline:
        return sentences.select(
            *keys, "sentence_no", lexicon.sentence_class("sentence").alias("class"), "length"
        )
    sent_key = keys + ["sentence_no"]
    word_rows = sentences.select(*sent_key, F.explode(T.words("sentence")).alias("token"))
    sums = (
        word_rows.join(lexicon.entries, "token", "inner")
        .groupBy(*sent_key)
        .agg(F.sum("valence").alias("_total"))
    )
    return sentences.join(sums, sent_key, "left").select(
        *keys,
        "sentence_no",
        _clamp_class(F.coalesce(F.col("_total"), F.lit(0))).alias("class"),
        "length",
    )


def message_sentiment(kept: DataFrame, lexicon: Lexicon, keys: list[str]) -> DataFrame:
    """Adds ``sentiment`` (0..4) and ``sentiment_type`` to every kept message.

    The score is computed once per message, before any explode of its tags.
    ``lexicon`` may also be a scorer from :func:`model_scorer`.
    """
    if not isinstance(lexicon, Lexicon):
        return message_sentiment_with_model(kept, lexicon, keys)
    if not lexicon.inline and kept.isStreaming:
        scored = kept.withColumn("sentiment", lexicon.row_score(T.clean_text("text")))
    elif lexicon.inline:
        scored = kept.withColumn("sentiment", lexicon.message_score(T.clean_text("text")))
    else:
        cleaned = kept.select(*keys, T.clean_text("text").alias("cleaned"))
        classes = sentence_sentiment(split_sentences(cleaned, keys), lexicon, keys)
        sums = classes.groupBy(*keys).agg(
            F.sum(F.col("class") * F.col("length")).cast("double").alias("_num"),
            F.sum("length").cast("double").alias("_den"),
        )
        scored = (
            kept.join(sums, keys, "left")
            .withColumn("sentiment", _weighted_score(F.col("_num"), F.coalesce("_den", F.lit(0.0))))
            .drop("_num", "_den")
        )
    return scored.withColumn("sentiment_type", S.sentiment_label("sentiment"))


# ---- learned model --------------------------------------------------------

SentenceModel = Callable[[list[str]], list[float]]


def model_scorer(load_model: Callable[[], SentenceModel]):
    """A pandas UDF scoring arrays of sentences with a sentence model.

    ``load_model()`` is called once per task and returns a function mapping a
    list of sentences to classes 0..4. Each Arrow batch is scored with one
    model call over all its sentences; if that call fails, the batch's
    messages are scored one by one so a failure only affects its own
    message. A message whose model call fails, or gives a value that is not
    a number, scores 2.0; without sentences it scores 2.0; otherwise it is
    the length-weighted mean of its classes, clamped to [0, 4]. Failures are
    logged by the worker and never stop the job.
    """
    neutral = S.NEUTRAL_SENTIMENT

    def weighted(classes, items) -> float:
        weights = [len(x) for x in items]
        mean = float(sum(float(c) * w for c, w in zip(classes, weights))) / float(sum(weights))
        if mean != mean:
            raise ValueError("not a number")
        return max(0.0, min(4.0, mean))

    def one(model, items) -> float:
        if not items:
            return neutral
        try:
            classes = list(model(items))
            if len(classes) != len(items):
                raise ValueError("one class per sentence expected")
            return weighted(classes, items)
        except Exception as error:
            logging.getLogger(__name__).warning("scored as neutral, as the sentence model failed: %r", error)
            return neutral

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for sents in batches:
            messages = [list(x) if x is not None else [] for x in sents]
            flat = [x for m in messages for x in m]
            out = None
            if flat:
                try:
                    classes = list(model(flat))
                    if len(classes) == len(flat):
                        out, i = [], 0
                        for m in messages:
                            part = classes[i : i + len(m)]
                            i += len(m)
                            try:
                                out.append(weighted(part, m) if m else neutral)
                            except Exception:
                                out.append(one(model, m))
                except Exception:
                    out = None
            if out is None:
                out = [one(model, m) for m in messages]
            yield pd.Series(out, dtype="float64")

    return score


def message_sentiment_with_model(kept: DataFrame, scorer, keys: list[str]) -> DataFrame:
    """Adds ``sentiment`` and ``sentiment_type`` from a ``model_scorer`` UDF.

    Text cleaning and sentence splitting stay on the JVM; only the arrays of
    sentences go to Python, in Arrow batches.
    """
    scored = kept.withColumn("sentiment", scorer(T.sentences(T.clean_text("text"))))
    return scored.withColumn("sentiment_type", S.sentiment_label("sentiment"))
