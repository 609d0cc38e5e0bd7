"""The corpus pipeline's output, and operators on repeated rows, clashing names and ordinary texts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_folders import data_dir

from trendlab.llm import jobs, mixing, near_duplicates, packing, secret_scan


def test_packed_sequences_decode_to_their_texts(spark):
    import corpus_pipeline

    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {i: f"text {i} Straße 中文\n" * (1 + i * i % 90) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    sequences, found = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        sequence = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(sequence) and r.length == len(r.ids)
        sequence += r.ids
        found.setdefault(r.doc_id, {})[r.start] = r.ids
    assert max(map(len, sequences.values())) <= 1024
    for i, pieces in found.items():
        ids = [x for start in sorted(pieces) for x in pieces[start]]
        assert ids.pop() == packing.END_TOKEN and vocabulary.decode(ids) == texts[i]
    assert found.keys() == texts.keys()


def test_stages_keep_columns_of_any_name(spark):
    import corpus_pipeline

    names = ["random", "known", "secrets", "score", "lang_pred", "row", "key", "rate", "seed", "name", "target", "size", "root", "node"]
    docs = jobs.table(spark, data_dir("sf0.001"), "documents").select("*", *(F.lit(name).alias(name) for name in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns[-len(names) :] == names
        assert [tuple(r) for r in docs.select(*names).distinct().collect()] == [tuple(names)]


def test_repeated_rows_of_near_duplicates_are_compared_once(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = spark.createDataFrame([(1, text), (2, text + " more")], "doc_id long, text string")
    repeated = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(2000))))
    groups = near_duplicates.near_duplicate_groups(repeated).groupBy("doc_id", "component_id", "kept").count()
    assert {tuple(r) for r in groups.collect()} == {(1, 1, True, 2000), (2, 1, False, 2000)}
    assert near_duplicates.without_near_duplicates(repeated).count() == 1


def plain_targets(sizes):
    """Share out 150 % of all words by weight, and the excess of full sources again, until none is over."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else level * weight[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_words_taken_are_near_the_targets(spark, tables):
    rows = mixing.repetitions(jobs.table(spark, data_dir(tables), "documents")).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken")
    ).collect()
    want = plain_targets({r.source: r["size"] for r in rows})
    for r in rows:
        assert r.target == pytest.approx(want[r.source])
        assert abs(r.taken - r.target) <= 0.05 * r.target


def test_addresses_paths_and_titles_are_no_secrets(spark):
    harmless = [
        "https://news.site.org/2023/05/some-article-title-about-cats",
        "/home/Anna/projects/report2/final-Version-notes.txt",
        "state-of-the-art-2nd-generation-model-of-cars",
        "someArticleTitle2023/withCamelCase/AndMore",
    ]
    # Made-up credentials.
    keys = ["q7Rk2ZpX9/vLw4TnB8sYd/3Hf6", "https://x.org/v1/8kq2v7mz4tn9wb3rj5h6c"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(harmless + keys)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    assert [got[i] for i in range(len(harmless))] == harmless
    assert all("[SECRET]" in got[len(harmless) + i] for i in range(len(keys)))


def test_groups_with_gaps_exchange_their_pieces(spark):
    lengths = [1 + (i * i * 7919) % 1023 for i in range(3000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, i) for i, n in enumerate(lengths)], packing.PIECES).repartition(4)
    packed = packing.pack_pieces(pieces, group_pieces=300).collect()
    assert sorted(r.doc_id for r in packed) == list(range(3000))
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024 and len(filled) <= 1.03 * packing.least_sequences(np.array(lengths), 1024)
