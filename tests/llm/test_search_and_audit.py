"""Lexical search, packing by length and the filter audit, against plain versions on made-up rows."""

import collections
import itertools
import math
import os
import re
import struct

import pytest
from pyspark.sql import functions as F

from trendlab.llm import filter_audit, lexical_search, multi_length

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_ranking(docs, items, best):
    counts = [(i, collections.Counter(TERM.findall(lower_ascii(text)))) for i, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    all_terms = sum(c.total() for _, c in counts)
    found_in = collections.Counter(term for _, c in counts for term in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            score = 0
            for term in set(TERM.findall(lower_ascii(text))) & c.keys():
                length = 50 + 50 * c.total() * n_docs // all_terms
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[term] + 1)))
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
            if score:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:best], 1)]
    return out


SEARCHED = [
    (1, "The red fox, the RED fox; a hare"),
    (2, "red-hot Fox news"),
    (3, "the the the the"),
    (4, "Ünder the bridge 42 foxes"),
    (5, "The red fox, the RED fox; a hare"),
    (6, None),
    (7, "?! ..."),
    (8, "fox " * 30_000 + "hare"),
    (None, "The red fox, the RED fox; a hare"),
    *((i, f"common words about number {i} and the rest") for i in range(10, 60)),
]
ITEMS = [(1, "A red FOX?"), (2, "ünder 42 Ünder"), (3, None), (4, "nothing matches zzz"), (5, "the common number 17")]


@pytest.mark.parametrize("shard_documents, best", [(8192, 50), (7, 3)])
def test_ranking_equals_the_plain_one(spark, monkeypatch, shard_documents, best):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard_documents)
    docs = spark.createDataFrame([(*row, "x") for row in SEARCHED], "doc_id long, text string, score string")
    got = lexical_search.best_matches(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), best)
    assert sorted(map(tuple, got.collect())) == plain_ranking(SEARCHED, ITEMS, best)


def test_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 2)
    docs = spark.createDataFrame(SEARCHED, "doc_id long, text string")
    got = lexical_search.best_matches(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_ranking(SEARCHED, ITEMS, 50)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame(SEARCHED, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.best_matches(docs.limit(0), items).isEmpty()
    assert lexical_search.best_matches(docs, items.limit(0)).isEmpty()


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as definition:
        return definition.read()


def test_packed_tokens_are_those_of_the_documents(spark):
    import tokenizers

    # Made up: odd white space, combining marks and a control string of the vocabulary.
    texts = ["Hello, World's end.", "", None, "a\x0bb\x0cc\x1cd e f\x85g", "J̌ ́x ΟΣ İ", "x<|endoftext|>y", "word " * 9000, "x" * 20_000]
    texts += [f"document {i} " * (i % 400) for i in range(700)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "no id", 1)], "doc_id long, text string, step int")
    definition = vocabulary()
    rows = multi_length.pack_by_length(docs.coalesce(3), definition, block_tokens=50_000).collect()

    tokenizer = tokenizers.Tokenizer.from_str(definition)
    want = collections.Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, _ in docs.collect())
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        ids = struct.unpack(f"<{len(r.ids) // 4}I", r.ids)
        pieces[r.doc_id].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, len(ids), r.window, r.step))
    for (doc_id, ids), n in want.items():
        assert all(ids[start : start + len(part)] == part for start, part in pieces[doc_id])
        assert sum(len(p) for _, p in pieces[doc_id]) == n * len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length, window, _ in sorted(parts):
            assert offset == at
            at += length
        assert at == window and window & (window - 1) == 0
    of_step = collections.defaultdict(set)
    for parts in sequences.values():
        of_step[parts[0][3]].add(parts[0][2])
    assert all(len(windows) == 1 for windows in of_step.values())


def test_long_windows_are_filled_from_shorter_tiers():
    pieces, windows = multi_length.pack_tiers([1500, 900, 500, 40, 8, 148], (256, 512, 1024, 2048))
    first = [p for p in pieces if p.sequence == 0]
    assert windows[0] == 2048 and [(p.document, p.length) for p in first] == [(0, 1500), (2, 500), (3, 40), (4, 8)]
    assert sum(windows) == 1500 + 900 + 500 + 40 + 8 + 148


def test_steps_have_about_the_same_cost():
    pieces, windows = multi_length.pack_tiers([10 + 37 * i % 3000 for i in range(4000)])
    steps = multi_length.step_groups(pieces, windows, step_tokens=1 << 15)
    cost, of_window = collections.Counter(), {}
    for p in pieces:
        cost[steps[p.sequence]] += p.length**2
        of_window[steps[p.sequence]] = windows[p.sequence]
    longest = [c for step, c in cost.items() if of_window[step] == 2048]
    assert len(longest) > 50 and max(longest) < 1.2 * min(longest)


def plain_audit(docs, labels):
    """Apply each order to the documents, one filter after the other."""
    failures = []
    for i, source, text in docs:
        words, text = WORD.findall(text or ""), text or ""
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any((t or "") == text and j is not None and (i is None or j < i) for j, _, t in docs),
        }
        failures.append((source or "", {f for f in failed if failed[f]}, *labels.get(i, (None, None))))
    out = {}
    for part in {row[0] for row in failures}:
        rows = [row[1:] for row in failures if row[0] == part]
        yields = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                failing = sum(f in r[0] for r in rows)
                alone = sum(r[0] == {f} for r in rows)
                out[part, "".join(order), step] = [len(left), len(removed), failing - len(removed), alone, sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed)]
                yields[f] += len(removed)
        for order in itertools.permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                out[part, "".join(order), step].append(yields[f])
    return out


def test_audit_equals_applying_every_order(spark):
    long_text = " ".join(f"word{i}" for i in range(250))
    texts = [long_text, long_text, long_text + " #", long_text.upper(), "a " * 300, "A|B", "", None, long_text, "short", "short", "x y " * 100_000]
    docs = [(i, ("web", None, "", "books")[i % 4], t) for i, t in enumerate(texts)]
    docs += [(20, "web", long_text), (20, "web", long_text), (None, "web", "short"), (None, "web", "only here")]
    labels = {0: (1, 0), 3: (1, 1), 4: (0, 1), 8: (1, None), 20: (1, 0)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, part int")
    labelled = spark.createDataFrame([(i, *q) for i, q in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.filter_failures(table, labelled)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == plain_audit(docs, labels)
    assert len(got) == 600 * 3


def test_counts_beyond_32_bits_do_not_overflow(spark):
    rows = spark.createDataFrame([("p", 3, False, False)], "part string, failed int, good boolean, toxic boolean")
    total = 2**40 * filter_audit.packed_outcomes(5, 3, False, False) + 5 * filter_audit.packed_outcomes(5, 0, False, False)
    fields = total.to_bytes(6 * 600 * 8, "little")
    assert struct.unpack_from("<Q", fields, 0)[0] == 5  # kept after step 1 of the first order
    assert struct.unpack_from("<Q", fields, 600 * 8)[0] == 2**40  # removed there
    assert filter_audit.audit(rows).where(F.col("removed") > 0).count() == 120  # once in every order


def test_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert filter_audit.audit(filter_audit.filter_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).isEmpty()
