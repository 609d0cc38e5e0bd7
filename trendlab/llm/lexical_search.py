"""Rank documents for search items by their common terms, in a pipeline over term owners.

The index covers the terms that occur in the items. It is cut two ways: into
shards of documents, and within a shard into parts that each own some terms. A
bundle of items visits the owners of every shard one after the other, rarest
terms first. It carries a sparse list of documents with their scores so far;
each owner adds what its terms contribute and hands the bundle on. Documents
that cannot reach the best ones of their shard any more, whatever the terms to
come, are left behind on the way. The last station replaces document numbers
by ids, and the best of all shards are selected.

A term's weight grows with its rarity, its share in a document's score with its
frequency there, less so in long documents. Scores are whole numbers.

Nulls and odd rows: a null text has no terms; a document without id ranks after
others of its score; repeated rows are ranked as documents of their own; rows
of one item_id are one item with the terms of all; items that match nothing,
and empty tables, give no rows; further columns are ignored. Items are taken in
blocks of bounded size, so that their terms fit into every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.llm.storage import stored
from trendlab.llm.word_arrays import NOT_LETTERS, split_words, text_slices
from trendlab.plans.workspace import new_run_dir

#: Documents returned per item.
BEST = 50
#: Parts of the vocabulary, each owned by one station of the pipeline.
OWNERS = 4
#: Documents of a shard, on average.
SHARD_DOCUMENTS = 8192
#: Items and characters of their texts that are searched together.
BLOCK_ITEMS, BLOCK_CHARACTERS = 500, 4_000_000

#: Bytes outside terms: ASCII characters other than letters and digits.
OUTSIDE = NOT_LETTERS & ~np.isin(np.arange(256), range(48, 58))

COUNTED = "doc_id long, n_terms long, terms array<int>, counts array<int>"
INDEX = "shard int, terms array<int>, begins array<int>, docs array<int>, shares array<int>, doc_ids array<long>, owner int"
BUNDLES = "shard int, item int, docs array<int>, scores array<long>"


@dataclass(frozen=True)
class Items:
    """A block of search items: pairs of an item's number and the number of one of its terms, sorted."""

    ids: list[int | None]
    #: Hashes of all terms in ascending order; a term's number is its place here.
    vocabulary: np.ndarray
    item: np.ndarray
    term: np.ndarray


def _items(ids: list[int | None], texts: list[str]) -> Items:
    item, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, part in text_slices(pa.array(texts, pa.string())):
        words = split_words(part, OUTSIDE, fold_case=True)
        item.append(words.text_of() + first)
        hashes.append(words.hashes)
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs = np.unique(np.stack([np.concatenate(item), term]), axis=1)
    return Items(ids, vocabulary, pairs[0], pairs[1])


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The items in blocks of bounded size."""
    whole = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    ids, texts, size = [], [], 0
    for row in whole.toLocalIterator():
        if ids and (len(ids) == BLOCK_ITEMS or size + len(row["text"]) > BLOCK_CHARACTERS):
            yield _items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
    if ids:
        yield _items(ids, texts)


def counted_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Number of terms of every document, and how often it has each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(1)):
                words = split_words(part, OUTSIDE, fold_case=True)
                term = np.searchsorted(vocabulary, words.hashes).clip(max=max(len(vocabulary) - 1, 0))
                known = vocabulary[term] == words.hashes if len(vocabulary) else np.zeros(len(term), dtype=bool)
                pair, n = np.unique(words.text_of()[known] * len(vocabulary) + term[known], return_counts=True)
                document, term = np.divmod(pair, max(len(vocabulary), 1))
                ends = np.searchsorted(document, np.arange(len(part) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (term, n)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), pa.array(np.diff(words.first)), *lists], ["doc_id", "n_terms", "terms", "counts"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, COUNTED)


@dataclass(frozen=True)
class Statistics:
    """Figures of the whole collection that scores depend on."""

    documents: int
    all_terms: int
    #: By the number of a term: how many documents have it, its weight, and the station that owns it.
    found_in: np.ndarray
    weight: np.ndarray
    owner: np.ndarray


def _statistics(counted: DataFrame, terms: int) -> Statistics:
    totals = counted.agg(F.count_if(F.col("n_terms") > 0).alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    found_in = np.zeros(terms, dtype=np.int64)
    # One row per term of the items at most.
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        found_in[row["term"]] = row["count"]
    n = totals["documents"]
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in found_in.tolist()], dtype=np.int64)
    order = np.argsort(found_in, kind="stable")
    owner = np.empty(terms, dtype=np.int64)
    before = np.cumsum(found_in[order]) - found_in[order]
    owner[order] = before * OWNERS // max(int(found_in.sum()), 1)
    return Statistics(n, totals["terms"], found_in, weight, np.minimum(owner, OWNERS - 1))


def _stored_index(counted: DataFrame, known: Statistics) -> DataFrame:
    """The index: per shard a row for every owner, and one (owner = OWNERS) with the ids of its documents."""

    def index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id").combine_chunks()
        lengths = [50 + 50 * n * known.documents // known.all_terms for n in shard["n_terms"].to_pylist()]
        terms, counts = (pc.list_flatten(shard[c]).to_numpy() for c in ("terms", "counts"))
        docs = pc.list_parent_indices(shard["terms"]).to_numpy()
        counts = counts.astype(np.int64)
        shares = 1_000_000_000 * counts // (1000 * counts + 20 * np.array(lengths, dtype=np.int64)[docs])
        rows = []
        for owner in range(OWNERS):
            own = np.flatnonzero(known.owner[terms] == owner)
            own = own[np.argsort(terms[own], kind="stable")]
            distinct, begins = np.unique(terms[own], return_index=True)
            rows.append((distinct, np.append(begins, len(own)), docs[own], shares[own], [], owner))
        rows.append(([], [], [], [], shard["doc_id"].to_pylist(), OWNERS))
        types = [pa.list_(pa.int32())] * 4 + [pa.list_(pa.int64()), pa.int32()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
        return pa.table([pa.array([shard["shard"][0].as_py()] * len(rows), pa.int32()), *columns], [f.split()[0] for f in INDEX.split(", ")])

    documents = counted.where("n_terms > 0")
    shards = max(1, -(-known.documents // SHARD_DOCUMENTS))
    dealt = documents.withColumn("shard", F.pmod(F.xxhash64("doc_id", "n_terms", "terms"), F.lit(shards)).cast("int"))
    folder = new_run_dir(counted.sparkSession, "term-index")
    dealt.groupBy("shard").applyInArrow(index, INDEX).write.partitionBy("owner").parquet(folder)
    return counted.sparkSession.read.schema(INDEX).parquet(folder)


def _values(table: pa.Table, column: str) -> np.ndarray:
    """The list in the only row of a table."""
    return table[column][0].values.to_numpy(zero_copy_only=False)


def _best(scores: np.ndarray, to_come: int, best: int) -> np.ndarray:
    """The places of scores that may still be among the best, ties included, when ``to_come`` can be added to any."""
    found = np.flatnonzero(scores)
    if len(found) <= best:
        return found
    least = np.partition(scores[found], -best)[-best]
    return found[scores[found] + to_come >= least]


def _station(items: Items, known: Statistics, owner: int, best: int):
    """What the owner of some terms does with the bundles of a shard."""
    own = known.owner[items.term] == owner
    later = known.owner[items.term] > owner
    to_come = np.zeros(len(items.ids), dtype=np.int64)
    # A term contributes less than a million times its weight.
    np.add.at(to_come, items.item[later], 1_000_000 * known.weight[items.term[later]])
    item_of, term_of = items.item[own], items.term[own]
    begins = np.searchsorted(item_of, np.arange(len(items.ids) + 1))

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not postings.num_rows:
            return bundles
        terms, starts, docs, shares = (_values(postings, c) for c in ("terms", "begins", "docs", "shares"))
        carried = {row: at for at, row in enumerate(bundles["item"].to_pylist())}
        highest = max([int(docs.max(initial=-1)), *(int(d.values.to_numpy().max(initial=-1)) for d in bundles["docs"])])
        out = []
        for item in range(len(items.ids)):
            scores = np.zeros(highest + 1, dtype=np.int64)
            if item in carried:
                scores[bundles["docs"][carried[item]].values.to_numpy()] = bundles["scores"][carried[item]].values.to_numpy()
            wanted = term_of[begins[item] : begins[item + 1]]
            at = np.searchsorted(terms, wanted)
            for term, place in zip(wanted.tolist(), at.tolist()):
                if place < len(terms) and terms[place] == term:
                    part = slice(starts[place], starts[place + 1])
                    scores[docs[part]] += known.weight[term] * shares[part].astype(np.int64)
            kept = _best(scores, int(to_come[item]), best)
            if len(kept):
                out.append((item, kept, scores[kept]))
        shard = postings["shard"][0].as_py()
        numbers, lists, sums = zip(*out) if out else ([], [], [])
        columns = [pa.array([shard] * len(out), pa.int32()), pa.array(numbers, pa.int32()), pa.array(lists, pa.list_(pa.int32())), pa.array(sums, pa.list_(pa.int64()))]
        return pa.table(columns, ["shard", "item", "docs", "scores"])

    return add


def _selection(ids: list[int | None], best: int):
    """The best documents of a shard for every item, by id."""

    def select(bundles: pa.Table, names: pa.Table) -> pa.Table:
        doc_ids = names["doc_ids"][0].values if names.num_rows else pa.array([], pa.int64())
        out = [pa.table({"item_id": pa.array([], pa.int64()), "doc_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})]
        for item, docs, scores in zip(bundles["item"].to_pylist(), bundles["docs"], bundles["scores"]):
            docs, scores = docs.values.to_numpy(), scores.values.to_numpy()
            first = np.lexsort([docs, -scores])[:best]  # documents are numbered by ascending id
            out.append(pa.table({"item_id": pa.array([ids[item]] * len(first), pa.int64()), "doc_id": doc_ids.take(pa.array(docs[first])), "score": scores[first]}))
        return pa.concat_tables(out)

    return select


def _search(spark: SparkSession, docs: DataFrame, items: Items, best: int) -> DataFrame:
    """(item_id, doc_id, score): per item and shard the best documents."""
    counted = stored(counted_terms(docs, items.vocabulary), "counted-terms")
    known = _statistics(counted, len(items.vocabulary))
    index = _stored_index(counted, known)
    bundles = spark.createDataFrame([], BUNDLES)
    for owner in range(OWNERS):
        postings = index.where(F.col("owner") == owner).groupBy("shard")
        bundles = bundles.groupBy("shard").cogroup(postings).applyInArrow(_station(items, known, owner, best), BUNDLES)
    names = index.where(F.col("owner") == OWNERS).groupBy("shard")
    return bundles.groupBy("shard").cogroup(names).applyInArrow(_selection(items.ids, best), "item_id long, doc_id long, score long")


def best_matches(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item: (item_id, rank, doc_id, score), ranks from 1, equal scores by ascending id."""
    spark = docs.sparkSession
    found = [_search(spark, docs, block, best) for block in item_blocks(items)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
