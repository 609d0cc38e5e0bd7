"""Link embeddings that point almost the same way, by an inverted multi-index.

Two codebooks, one for each half of the vectors, span a grid of cells; every
vector is filed in the cell of its nearest codes. A query visits cells from
the nearest on, by the sum of the squared distances to the borders of the two
codes' regions, and stops where fewer than one link in a hundred thousand
would still be found. All vectors of the visited cells are compared by cosine
in double precision, so that no pair below the limit is linked.

The codebooks are fitted on a bounded sample; all vectors are indexed. The
stopping distance is measured: sample vectors are turned by the largest angle
of a link in random directions, and the distance is taken that reaches nearly
all of them.

Only vectors with equal labels and of equal length are compared. Each length
has an index of its own; the vectors of a rare length share one cell and are
all compared. Equal vectors are one node, so
that a group of copies of any size costs no more than one vector. Cells are
cut into blocks of bounded size, which are compared block by block; a block
returns link counts and a spanning forest, never its pairs.

Nulls and odd rows: vectors that are null, empty or zero, or hold null or
non-finite components, and those without label, are linked with nothing. Rows
with equal ids count as one vector. An empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.llm.components import connected_components
from trendlab.llm.storage import checkpointed, stored

#: Least cosine of a link.
COSINE = 0.98
#: Vectors of a length that its codebooks and stopping distance are fitted on.
SAMPLE = 8_000
#: Most codes for each half, and vectors per cell to aim at below that.
MOST_CODES, PER_CELL = 128, 200
#: Share of links that the visited cells hold, as measured on the sample.
RECALL = 0.99999
#: Most vectors on either side of a comparison.
BLOCK = 2_048


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squares(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] + (codes**2).sum(1) - 2 * points @ codes.T, 0)


def _codebook(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the points."""
    codes = points[np.random.default_rng(1).choice(len(points), k, replace=False)]
    for _ in range(rounds if points.shape[1] else 0):
        nearest = _squares(points, codes).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, points[:, d], k) for d in range(points.shape[1])], axis=1)
        codes = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], codes)
    return codes


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves, and how far from a vector cells are visited."""

    codes: tuple[np.ndarray, np.ndarray]
    reach: float = 0.0

    def halves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return units[:, : self.codes[0].shape[1]], units[:, self.codes[0].shape[1] :]

    def cells(self, units: np.ndarray) -> np.ndarray:
        first, second = (_squares(h, c).argmin(axis=1) for h, c in zip(self.halves(units), self.codes))
        return first * len(self.codes[1]) + second

    def borders(self, units: np.ndarray) -> list[np.ndarray]:
        """Squared distance from each half to the region of each code: to the plane between that code and the nearest."""
        out = []
        for half, codes in zip(self.halves(units), self.codes):
            squares = _squares(half, codes)
            nearest = squares.argmin(axis=1)
            apart = np.sqrt(_squares(codes, codes))[nearest]
            gap = squares - squares[np.arange(len(half)), nearest][:, None]
            out.append(np.divide(gap, 2 * apart, out=np.zeros_like(gap), where=apart > 0) ** 2)
        return out

    def visited(self, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(vector, cell) in the order in which cells are visited.

        The codes of each half are sorted by distance. Step by step the next
        pair of ranks is taken, for all vectors that have not passed their reach.
        """
        first, second = self.borders(units)
        order_a, order_b = first.argsort(axis=1), second.argsort(axis=1)
        near_a, near_b = np.take_along_axis(first, order_a, 1), np.take_along_axis(second, order_b, 1)
        for diagonal in range(first.shape[1] + second.shape[1] - 1):
            reached = False
            for i in range(max(0, diagonal - second.shape[1] + 1), min(diagonal, first.shape[1] - 1) + 1):
                within = np.flatnonzero(near_a[:, i] + near_b[:, diagonal - i] <= self.reach)
                if len(within):
                    reached = True
                    yield within, order_a[within, i] * len(self.codes[1]) + order_b[within, diagonal - i]
            if not reached:
                return


def fit_index(sample: np.ndarray, rows: int) -> MultiIndex:
    """Fit codebooks for ``rows`` vectors on a sample of them, and measure how far cells must be visited."""
    units = _units(sample)
    k = int(np.clip((rows / PER_CELL) ** 0.5, 1, min(MOST_CODES, len(units) // 20 + 1)))
    half = units.shape[1] // 2
    index = MultiIndex((_codebook(units[:, :half], k), _codebook(units[:, half:], k)))
    noise = np.random.default_rng(2).normal(size=units.shape)
    noise = _units(noise - (noise * units).sum(1, keepdims=True) * units) if units.shape[1] > 1 else noise * 0
    turned = COSINE * units + (1 - COSINE**2) ** 0.5 * noise
    cell, at = index.cells(turned), np.arange(len(units))
    first, second = index.borders(units)
    needed = first[at, cell // k] + second[at, cell % k]
    # The sample shows its own largest values only; a margin stands in for the rarer ones.
    return MultiIndex(index.codes, float(np.quantile(needed, min(RECALL, 1.0)) * 1.5 + 1e-9))


def _filed(indexes: dict[int, tuple[int, MultiIndex]]):
    """Each vector as a member of its cell, and as a query of every cell it visits.

    ``indexes`` holds the first cell number and the index of each length that
    has one. Vectors of another length are in the cell with the negative length.
    """

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                vectors = batch.column(2).to_numpy(zero_copy_only=False)
                sizes = np.array([len(v) for v in vectors])
                for size in np.unique(sizes).tolist():
                    own = np.flatnonzero(sizes == size)
                    if size in indexes:
                        first, index = indexes[size]
                        units = _units(np.stack(vectors[own]).astype(np.float64))
                        visits = [(np.arange(len(own)), index.cells(units)), *index.visited(units)]
                    else:
                        first, visits = 0, [(np.arange(len(own)), np.full(len(own), -size))] * 2
                    at, cells = (np.concatenate(x) for x in zip(*visits))
                    query = np.arange(len(at)) >= len(own)
                    rows = pa.array(own[at])
                    columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((first + cells).astype(np.int32)), pa.array(query)]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "label", "cell", "query"])

    return filed


def _forest(query: np.ndarray, member: np.ndarray, n_queries: int, n_members: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query and member the smallest member number of its component; pairs are sorted by query."""
    of_member, of_query = np.arange(n_members), np.full(n_queries, n_members)
    by_member = np.argsort(member, kind="stable")
    q_starts, m_starts = np.flatnonzero(np.r_[True, np.diff(query) > 0]), np.flatnonzero(np.r_[True, np.diff(member[by_member]) > 0])
    while True:
        of_query[query[q_starts]] = np.minimum.reduceat(of_member[member], q_starts)
        best = np.minimum.reduceat(of_query[query][by_member], m_starts)
        at = member[by_member][m_starts]
        if (best >= of_member[at]).all():
            return of_query, of_member
        of_member[at] = np.minimum(of_member[at], best)


def _compared(block: pd.DataFrame) -> pd.DataFrame:
    """Link counts of a block's queries, and links that connect what the block's pairs connect."""
    queries, members = block[block["query"]], block[~block["query"]]
    empty = pd.DataFrame({"a": pd.Series(dtype="int64"), "b": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")})
    if not len(queries) or not len(members):
        return empty
    one, other = (_units(np.stack(x["embedding"].to_numpy()).astype(np.float64)) for x in (queries, members))
    query, member = np.nonzero(one @ other.T >= COSINE)
    if not len(query):
        return empty
    q_nodes, m_nodes, copies = queries["node"].to_numpy(), members["node"].to_numpy(), members["copies"].to_numpy()
    counts = np.bincount(query, copies[member], len(queries)).astype(np.int64)
    of_query, of_member = _forest(query, member, len(queries), len(members))
    linked = np.flatnonzero(counts)
    joined = np.flatnonzero(of_member != np.arange(len(members)))
    return pd.DataFrame({
        "a": np.r_[q_nodes[linked], m_nodes[joined]],
        "b": np.r_[m_nodes[of_query[linked]], m_nodes[of_member[joined]]],
        "n": np.r_[counts[linked], np.zeros(len(joined), dtype=np.int64)],
    })


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """Links of every vector: (vec_id, n_links, component_id, kept).

    ``n_links`` counts the other vectors linked directly; ``component_id`` is
    the smallest vec_id reachable over links.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").withColumn("node", F.xxhash64("label", "embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    nodes = stored(usable.groupBy("label", "embedding").agg(F.countDistinct("vec_id").alias("copies"), F.first("node").alias("node")), "vectors")
    links = _links(nodes, _fitted_indexes(usable, nodes))
    roots = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("found"))
    vectors = vectors.join(counts, "node", "left").join(roots, "node", "left")
    # Equal vectors are linked also where no other vector is: every usable vector finds itself and its copies.
    root = F.when(F.col("found").isNotNull(), F.coalesce("root", "node"))
    vectors = vectors.withColumn("root", root)
    smallest = vectors.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("smallest"))
    component = F.coalesce("smallest", "vec_id")
    return vectors.join(smallest, "root", "left").select(
        "vec_id", F.coalesce(F.col("found") - 1, F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def _fitted_indexes(usable: DataFrame, nodes: DataFrame) -> dict[int, tuple[int, MultiIndex]]:
    """First cell number and index for each length with enough vectors for more than one code per half."""
    size, indexes, first = F.size("embedding"), {}, 0
    common = nodes.groupBy(size.alias("size")).agg(F.count("*").alias("n")).where(F.col("n") >= 4 * PER_CELL)
    for length, n in sorted(map(tuple, common.collect())):
        sample = usable.where(size == length).select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).collect()
        index = fit_index(np.array([r["embedding"] for r in sample], dtype=np.float64), n)
        indexes[length] = first, index
        first += len(index.codes[0]) * len(index.codes[1])
    return indexes


def _links(nodes: DataFrame, indexes: dict[int, tuple[int, MultiIndex]]) -> DataFrame:
    """(a, b, n) from all blocks: a is connected with b; n is the number of links of query a in the block."""
    label = nodes.schema["label"].dataType.simpleString()
    filed = stored(nodes.select("node", "label", "embedding").mapInArrow(_filed(indexes), f"node long, label {label}, cell int, query boolean"), "cells")
    # Large cells are cut on both sides; every part of the one side meets every part of the other.
    sizes = filed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("query") / BLOCK).cast("int").alias("query_parts"), F.ceil(F.count_if(~F.col("query")) / BLOCK).cast("int").alias("member_parts")
    ).where("query_parts > 0 AND member_parts > 0")
    own = lambda parts: F.pmod(F.xxhash64(F.lit(5), "node"), F.col(parts)).cast("int")
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    dealt = (
        filed.join(sizes, ["label", "cell"])
        .withColumn("q", F.explode(F.when(F.col("query"), F.array(own("query_parts"))).otherwise(every("query_parts"))))
        .withColumn("m", F.explode(F.when(F.col("query"), every("member_parts")).otherwise(F.array(own("member_parts")))))
    )
    blocks = dealt.join(nodes.select("node", "embedding", "copies"), "node").select("label", "cell", "q", "m", "node", "query", "copies", "embedding")
    return checkpointed(blocks.groupBy("label", "cell", "q", "m").applyInPandas(_compared, "a long, b long, n long"))
