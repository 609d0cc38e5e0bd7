"""Mix sources to target weights by repeating or thinning their documents.

The words of every source are summed, each source gets a target in words from
its weight, and its repetition rate is target / size. A document is emitted
``floor(rate)`` times, plus once more when a hash of the document falls below
the fractional part of the rate. The draw depends only on the document and
the seed, so reruns take the same documents whatever the partitioning. With few
or very long documents a single draw can miss the target by far, so the words
taken under several seeds are summed in one pass, and each source uses the seed
that comes nearest.

Nulls and odd rows: a null text has size 0; null sources form one source of
their own, ordered last; a source without words has target 0 and is not
taken. Repeated rows are separate documents with the same draw. An empty
table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlab.llm.patterns import word_count
from trendlab.llm.storage import stored

#: Weights given to the sources in code-point order, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix, as a share of the words of all sources.
MIX_SHARE = 1.5
#: No source is repeated more often than this.
MAX_REPEATS = 2.0
#: Seeds tried for each source.
SEEDS = 32
#: Hashes are reduced to this many equally likely values before they are compared with a rate.
_DRAWS = 2**52


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Target words per source: (source, source_size, target).

    ``sizes`` holds (source, size) per document. Targets are proportional to
    the weights; a source stops at ``max_repeats`` times its size, and what it
    leaves is shared among the others by weight. Sorted by the level at which
    a source fills up, the common level of the unfilled ones follows from
    running sums, without a loop. The windows run over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(max_repeats))

    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onwards))
    # The level rises while sources below it are taken as full, and falls once one above it is: the highest is the common one.
    return levels.withColumn("common", F.max("level").over(everything)).select(
        "source", "source_size", F.least(F.col("cap"), F.col("common") * F.col("weight")).alias("target")
    )


def _key() -> Column:
    """Names a document in the draws."""
    return F.xxhash64("doc_id", "text")


def _copies(rate: Column, seed: Column, key: Column) -> Column:
    """How often a document is taken: the whole part of the rate, and once more with the probability of the rest."""
    draw = F.pmod(F.xxhash64(seed, key), F.lit(_DRAWS)) / F.lit(float(_DRAWS))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _plan(docs: DataFrame, seed: int, target_options: dict) -> tuple[DataFrame, DataFrame]:
    """The documents' (doc_id, source, size, key), and for each source (name, source_size, target, rate, seed).

    Both are stored: texts are read once for the sizes, and the small table of
    sources is known to be small when it is joined, so that texts stay in place.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _key().alias("key")), "document-sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = source_targets(sized.select("source", "size"), **target_options)
    rates = stored(targets.select(F.col("source").alias("name"), "source_size", "target", rate.alias("rate")), "source-rates")
    seeds = range(seed, seed + SEEDS)
    joined = sized.join(rates, F.col("source").eqNullSafe(F.col("name")))
    taken = joined.groupBy("name", "source_size", "target", "rate").agg(
        F.array(*(F.sum(F.col("size") * _copies(F.col("rate"), F.lit(k), F.col("key"))) for k in seeds)).alias("taken")
    )
    misses = F.transform("taken", lambda words: F.abs(words - F.col("target")))
    best = (F.array_position(misses, F.array_min(misses)) - 1 + seed).cast("int")
    return sized, stored(taken.select("name", "source_size", "target", "rate", best.alias("seed")), "source-seeds")


def repetitions(docs: DataFrame, seed: int = 7, **target_options) -> DataFrame:
    """How often each document is taken: (doc_id, source, size, source_size, target, copies)."""
    sized, sources = _plan(docs, seed, target_options)
    joined = sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
    return joined.select("doc_id", "source", "size", "source_size", "target", _copies(F.col("rate"), F.col("seed"), F.col("key")).alias("copies"))


def mix(docs: DataFrame, seed: int = 7, **target_options) -> DataFrame:
    """The mixed documents: the rows of ``docs``, each as often as it is taken, columns unchanged."""
    _, sources = _plan(docs, seed, target_options)
    sources = sources.select(F.struct("name", "rate", "seed").alias("source_of_mix"))
    of_source = sources["source_of_mix"]
    taken = docs.join(sources, docs["source"].eqNullSafe(of_source["name"]))
    copies = _copies(of_source["rate"], of_source["seed"], F.xxhash64(docs["doc_id"], docs["text"]))
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    repeated = taken.select(row, F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
    return repeated.select("row.*")
