"""Find documents that are nearly equal, by a multi-index join of MinHash signatures.

A document is the set of its five-word shingles, and two are linked when
their sets have a Jaccard similarity of 0.75 or more. A signature holds one
minimum per permutation of the shingles; two documents differ in a component
with probability 1 - similarity.

The signature is split into chunks of four components. By the pigeonhole
principle two signatures that differ in at most 2 x chunks - 1 components
have a chunk with one error at most. So every chunk is indexed four times,
each time leaving one component out, and all pairs under that distance meet
under a common key. At similarity 0.75 a pair exceeds the distance, or fails
to meet all the same, less than twice in a million.

The pairs of a key are not listed. First all documents of a key are compared
with a few of them, which joins groups of copies into components. Then only
documents outside the component of their key's first one are compared with
the others. A parity sketch rules out nearly all pairs below the similarity:
it has one bit per hash value, flipped by every shingle with that value, so
that two sketches differ in no more bits than the sets differ in shingles.
Each link is confirmed on the full sets.

Nulls and odd rows: texts without words are linked with nothing; with fewer
than five words, the whole sequence is the one shingle. A document without id
belongs to the group of its copies but never represents one that has an id.
Repeated rows belong to one group and are both marked as kept if it is theirs;
:func:`without_near_duplicates` leaves a single row of each group all the same.
An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.llm.components import connected_components
from trendlab.llm.storage import checkpointed, stored
from trendlab.llm.word_arrays import mixed, ngram_hashes, split_words, text_slices

#: Words of a shingle.
SHINGLE = 5
#: Least similarity of a link, in percent.
SIMILARITY = 75
#: Chunks of a signature, and components of a chunk.
CHUNKS, CHUNK = 10, 4
#: Documents of a key that all others of the key are compared with first.
LEADERS = 8
#: Bits of a parity sketch, in 64-bit words.
SKETCH_WORDS = 16

_FACTORS = np.random.default_rng(17).integers(1, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Column for the names of rows while whole documents are looked up by them.
_ROW = "__row_id"
_WORDS = [f"s{i}" for i in range(SKETCH_WORDS)]
_SIGNED = ["doc_id long", "row_id long", "n_shingles long", "node long", "keys array<long>", *(f"{w} long" for w in _WORDS)]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text of a slice, the sorted distinct hashes of its shingles; A-Z count as a-z."""
    words = split_words(texts, fold_case=True)
    hashes = ngram_hashes(words.hashes, SHINGLE)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            yield np.unique(hashes[a : b - SHINGLE + 1])
        else:
            yield ngram_hashes(words.hashes[a:b], b - a) if b > a else np.empty(0, dtype=np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest shingle under each permutation; multiplying by an odd number permutes the hashes."""
    least = np.full(len(_FACTORS), 2**64 - 1, dtype=np.uint64)
    for a in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[a : a + 2048, None] * _FACTORS).min(axis=0), out=least)
    return least


def _keys(minima: np.ndarray) -> np.ndarray:
    """Index keys of a signature: each chunk with one component left out."""
    chunks = mixed(minima).reshape(CHUNKS, CHUNK) * np.arange(1, 2 * CHUNK, 2, dtype=np.uint64)
    left_out = chunks.sum(axis=1, dtype=np.uint64, keepdims=True) - chunks
    return mixed(left_out + np.arange(CHUNKS * CHUNK, dtype=np.uint64).reshape(CHUNKS, CHUNK)).ravel()


def _parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bit k tells whether an odd number of shingles has the hash value k."""
    counts = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, keys, sketches = [], [], [], []
        for _, part in text_slices(batch.column(1)):
            for shingles in shingle_sets(part):
                sizes.append(len(shingles))
                nodes.append(_set_id(shingles) if len(shingles) else None)
                keys.append(_keys(_minima(shingles)).view(np.int64) if len(shingles) else None)
                sketches.append(_parity_sketch(shingles))
        columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
        words = np.array(sketches, dtype=np.int64).reshape(-1, SKETCH_WORDS).T
        yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, words)], [f.split()[0] for f in _SIGNED])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of (a, b, text_a, text_b) whose full sets are similar enough."""
    for batch in batches:
        keep = []
        texts_a = [s for _, part in text_slices(batch.column(2)) for s in shingle_sets(part)]
        texts_b = (s for _, part in text_slices(batch.column(3)) for s in shingle_sets(part))
        for one, other in zip(texts_a, texts_b, strict=True):
            common = len(one) + len(other) - len(np.union1d(one, other))
            keep.append(100 * common >= SIMILARITY * (len(one) + len(other) - common))
        yield pa.RecordBatch.from_arrays(list(batch.columns[:2]), ["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _facts(side: str) -> Column:
    """What :func:`_may_be_linked` reads of a set, as one column."""
    return F.struct("n_shingles", *_WORDS).alias(side)


def _may_be_linked(one: str, other: str) -> Column:
    """Whether sizes and sketches allow the least similarity.

    Linked sets differ in at most a seventh of their summed sizes. Where that
    is many shingles, some share a bit; the bits expected then, and five
    standard deviations more, are a closer limit.
    """
    a, b = F.col(f"{one}.n_shingles"), F.col(f"{other}.n_shingles")
    differing = (a + b) * F.lit((100 - SIMILARITY) / (100 + SIMILARITY))
    bits = 64 * SKETCH_WORDS
    expected = bits / 2 * (1 - F.exp(differing * (-2 / bits))) + 5 * bits**0.5 / 2
    distance = sum((F.bit_count(F.col(f"{one}.{w}").bitwiseXOR(F.col(f"{other}.{w}"))) for w in _WORDS), F.lit(0))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY) & (distance <= F.least(differing + 1e-6, expected))


def _confirmed_links(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those pairs (a, b) of sets that are similar enough, each judged on the text of one document per set."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(sets.select("node", "row_id"), "node")
    # Exact repeats of a row share its name; one of them speaks for the set.
    texts = stored(docs.join(wanted, "row_id").select("node", "text").dropDuplicates(["node"]), "compared-texts")
    of_b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    of_a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    both = pairs.join(of_b, "b").join(of_a, "a").select("a", "b", "text_a", "text_b")
    return checkpointed(both.mapInArrow(_confirmed, "a long, b long"))


def _row_id() -> Column:
    """Names a row by its id and text; only exact repeats share a name."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _rooted_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, row_id, n_shingles, root) of every row; rows of a group share the root, texts without words have none."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", _row_id().alias("row_id"))
    signed = stored(docs.mapInArrow(_signed, ", ".join(_SIGNED)), "signatures")
    entries = signed.where("node IS NOT NULL").select("node", F.explode("keys").alias("key"))
    # Documents with equal sets are one node from here on.
    sets = checkpointed(signed.where("node IS NOT NULL").groupBy("node").agg(*(F.min(c).alias(c) for c in ("row_id", "n_shingles", *_WORDS))))
    facts_a, facts_b = sets.select(F.col("node").alias("a"), _facts("x")), sets.select(F.col("node").alias("b"), _facts("y"))

    # Every set against the leaders of its keys: the first set, and the first ones in other orders.
    shared = entries.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("key", "first")
    members = stored(entries.join(shared, "key").distinct(), "shared-keys")
    orders = [F.min_by("node", F.xxhash64(F.lit(k), "node")) for k in range(1, LEADERS)]
    leaders = members.groupBy("key").agg(F.array_distinct(F.array(F.min("node"), *orders)).alias("leaders")).select("key", F.explode("leaders").alias("a"))
    led = members.select("key", F.col("node").alias("b")).join(facts_b, "b").join(leaders.join(facts_a, "a"), "key").where((F.col("a") != F.col("b")) & _may_be_linked("x", "y"))
    pairs = checkpointed(led.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = _confirmed_links(pairs, sets, docs)
    roots = connected_components(links)

    # What is still apart from the first set of a key, against all sets of that key.
    first_roots = roots.select(F.col("node").alias("first"), F.col("root").alias("first_root"))
    grouped = (
        members.join(roots, "node", "left")
        .join(first_roots, "first", "left")
        .select("key", "node", F.coalesce("root", "node").alias("root"), F.coalesce("first_root", "first").alias("first_root"))
        .withColumn("apart", F.col("root") != F.col("first_root"))
    )
    apart = grouped.where("apart").join(facts_a, F.col("node") == F.col("a")).select("key", "a", "x", F.col("root").alias("root_a"))
    others = grouped.join(facts_b, F.col("node") == F.col("b")).select("key", "b", "y", F.col("root").alias("root_b"), "apart")
    left = apart.join(others, "key").where((F.col("root_a") != F.col("root_b")) & (~F.col("apart") | (F.col("a") < F.col("b"))) & _may_be_linked("x", "y"))
    more = checkpointed(left.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        roots = connected_components(links.union(_confirmed_links(more, sets, docs)))

    return signed.select("doc_id", "row_id", "n_shingles", "node").join(roots, "node", "left").select("doc_id", "row_id", "n_shingles", F.coalesce("root", "node").alias("root"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: (doc_id, n_shingles, component_id, kept).

    ``component_id`` is the smallest doc_id reachable over links; ``kept``
    marks the document that has it.
    """
    rows = _rooted_rows(docs)
    smallest = rows.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return rows.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, and all rows without any.

    The row with the smallest id stays; one without id only where no row of the group has one.
    """
    rows = _rooted_rows(docs).where("root IS NOT NULL").groupBy("root", "row_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    rows = checkpointed(rows)
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"].alias("first"))
    judged = checkpointed(rows.join(first, "root").select("row_id", (F.col("row_id") == F.col("first")).alias("stays"), "n").where("NOT stays OR n > 1"))
    named = docs.withColumn(_ROW, _row_id())
    name = judged["row_id"] == named[_ROW]
    single = named.join(judged, name, "left_anti").drop(_ROW)
    repeated = judged.where("stays")
    if repeated.isEmpty():
        return single
    # The rows that stay and are there several times: one of each.
    return single.unionByName(named.join(repeated, name, "left_semi").dropDuplicates([_ROW]).drop(_ROW))
