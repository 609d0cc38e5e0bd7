"""Show how quality filters act together: what each removes in every order of application.

A filter's yield depends on what the filters before it have left. The audit
counts the outcome of each step for all orders at once, without applying any
order to the documents. Only the set of filters that a document fails matters,
and that set decides its fate in every order. So each set is mapped to one big
integer made of 64-bit fields, one per order, step and measure. The sum of
these integers over the documents of a part holds all counts of the audit; no
field can overflow into the next below 2^64 documents. Documents with equal
sets are counted first, so the sum has few terms however large the part.

Nulls and odd rows: a null text is an empty one; a null source counts as the
empty string; a document without id comes after all others with its text;
repeated rows are counted one by one, and none is a copy of a row with its own
id; documents without a label lose nothing good or toxic; an empty table gives
an empty audit; further columns are ignored.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.llm.patterns import WORD
from trendlab.llm.storage import stored

#: Filter names, in the order of their bits in a set of failed filters.
FILTERS = "ABCDE"
#: What is counted at each step.
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in (*MEASURES, "shapley"))


@cache
def filter_orders(n: int) -> np.ndarray:
    """All orders of n filters, one per row."""
    return np.array(list(permutations(range(n))))


@cache
def packed_outcomes(n: int, failed: int, good: bool, toxic: bool) -> int:
    """The outcomes of a document that fails the filters in ``failed``: a 64-bit field per measure, order and step."""
    orders = filter_orders(n)
    fails = (failed >> orders) & 1 == 1
    gone = np.cumsum(fails, axis=1) > 0
    gone_before = np.concatenate([np.zeros((len(orders), 1), dtype=bool), gone[:, :-1]], axis=1)
    removed = fails & ~gone_before
    alone = fails & (failed.bit_count() == 1)
    fields = np.stack([~gone, removed, fails & gone_before, alone, removed & good, removed & toxic])
    return int.from_bytes(fields.astype("<u8").tobytes(), "little")


def _audit_of_part(counts: pa.Table) -> pa.Table:
    """The audit of one part from (part, failed, good, toxic, documents)."""
    n = len(FILTERS)
    total = sum(c["documents"] * packed_outcomes(n, c["failed"], c["good"], c["toxic"]) for c in counts.to_pylist())
    orders = filter_orders(n)
    fields = np.frombuffer(total.to_bytes(8 * len(MEASURES) * orders.size, "little"), dtype="<u8").astype(np.int64)
    by_measure = dict(zip(MEASURES, fields.reshape(len(MEASURES), orders.size), strict=True))
    filters = orders.ravel()
    share = np.array([by_measure["removed"][filters == f].sum() for f in range(n)])
    columns = {
        "part": pa.array([counts["part"][0].as_py()] * orders.size, pa.string()),
        "filter_order": pa.array(np.repeat(["".join(FILTERS[f] for f in order) for order in orders], n)),
        "step": pa.array(np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders))),
        **{m: pa.array(v) for m, v in by_measure.items()},
        "shapley": pa.array(share[filters]),
    }
    return pa.table(columns)


def audit(failures: DataFrame) -> DataFrame:
    """What each filter does in every order, from rows of (part, failed, good, toxic).

    ``failed`` has the bit of each filter that the document fails.
    """
    counts = failures.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("documents"))
    return counts.groupBy("part").applyInArrow(_audit_of_part, AUDIT)


def _bits(*conditions: Column) -> Column:
    return sum((F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)), F.lit(0))


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The filters that each document fails, with its part and labels: (doc_id, part, failed, good, toxic).

    A: fewer than 200 words. B: fewer than half of the words are distinct.
    C: more than 2 % of the characters are capitals A-Z. D: a sign of
    ``#$%&*|``. E: the same text as a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    facts = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
        .withColumn("n_words", F.size("words"))
        .select(
            "doc_id",
            "part",
            _bits(
                F.col("n_words") < 200,
                F.size(F.array_distinct("words")) * 100 < F.col("n_words") * 50,
                F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.length("text") * 2,
                F.col("text").rlike("[#$%&*|]"),
            ).alias("failed"),
            F.unhex(F.md5("text")).alias("text_id"),
        )
    )
    facts = stored(facts, "filter-facts")
    repeated = facts.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("text_id", "first")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic")
    )
    is_copy = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return (
        facts.join(repeated, "text_id", "left")
        .join(known, "doc_id", "left")
        .select(
            "doc_id",
            "part",
            F.col("failed").bitwiseOR(F.when(is_copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"),
            *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")),
        )
    )
