"""Remove passages that repeat text of earlier documents, by relative Lempel-Ziv parsing.

Every document is parsed against the documents with a smaller id: a factor is
a run of words copied from one of them, taken as long as it goes. Factors of
thirteen words or more are repeated text.

1. The reference is indexed in blocks: each window of thirteen words is filed
   under its smallest four-word sequence, the same one wherever the window
   occurs. Text whose blocks no other document fills is dropped early; the rest
   is kept as pieces of word hashes.
2. About every tenth window is an anchor, chosen by its words alone. Anchors
   that an earlier document has as well are matched with the first such place,
   and each match is extended word by word in the pieces on both sides.
3. Windows inside a factor need no further search. Only those across factor
   boundaries, and those that no anchor led to, are looked up one by one. The
   first place of a window is never inside a factor, so these windows are all
   that must be searched, and a word goes exactly if some window around it
   starts in an earlier document.
4. Matches that go on in the same source are joined, and each document is
   covered from left to right by the matches that reach farthest.

A passage that many documents share is asked for by many rows. Such index
entries are few, whatever the size of the corpus, and are broadcast, so that
no task gathers the rows that ask for them.

A document whose whole text an earlier one has is a single factor. Only the
first of equal texts is parsed, so that groups of copies of any size add
nothing to the index.

Nulls and odd rows: a null text has no words. Documents without an id neither
give nor lose text. Rows with the same id count as one document and do not
shorten each other. An empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.llm.storage import stored
from trendlab.llm.word_arrays import Words, ngram_hashes, split_words, text_slices

#: Words of a window; shorter copies stay.
WINDOW = 13
#: Words of the sequences that name the blocks of the index.
SEED = 4
#: Most windows in a piece of the reference.
PIECE = 64
#: Most index entries that are broadcast because many rows ask for them.
MOST_ASKED = 2_000

_PIECES = "name long, doc_id long, first int, words binary"
_ANCHORS = "window long, name long, doc_id long, first int, place int"
_PARSED = "name long, doc_id long, start int, end int, source long, shift int, window long"
_SHORTENED = "doc_id long, n_words long, n_removed long, text string, factors array<struct<start:int,length:int,source:bigint>>"


def _window_texts(words: Words) -> np.ndarray:
    """The text of each window by its first word; -1 where the text ends within it."""
    text = words.text_of()
    if len(text) < WINDOW:
        return np.full(0, -1)
    return np.where(text[: len(text) - WINDOW + 1] == text[WINDOW - 1 :], text[: len(text) - WINDOW + 1], -1)


def _smallest_seeds(words: Words) -> np.ndarray:
    """For each window, the smallest of the hashes of its four-word sequences."""
    least, width, span = ngram_hashes(words.hashes, SEED), WINDOW - SEED + 1, 1
    if len(least) < width:
        return least[:0]
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[: len(least) - (width - span)], least[width - span :])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks in which a document's windows are filed, one row per run of neighbouring windows."""
    for batch in batches:
        for at, part in text_slices(batch.column(1)):
            words = split_words(part)
            text = _window_texts(words)
            if not len(text):
                continue
            seeds = _smallest_seeds(words)
            begins = np.flatnonzero(np.r_[True, (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])])
            begins = begins[text[begins] >= 0]
            rows = pa.array(at + text[begins])
            yield pa.RecordBatch.from_arrays([pa.array(seeds[begins].view(np.int64)), batch.column(0).take(rows), batch.column(2).take(rows)], ["block", "doc_id", "name"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the parts of a text that lie in shared blocks, cut so that each window is in one piece."""
    for batch in batches:
        for at, part in text_slices(batch.column(2)):
            words = split_words(part)
            text, seeds, places = _window_texts(words), _smallest_seeds(words), []
            for i, shared in enumerate(batch.column(3).slice(at, len(part))):
                a, b = words.first[i], max(words.first[i], words.first[i + 1] - WINDOW + 1)
                known = np.sort(shared.values.to_numpy().view(np.uint64))
                found = np.minimum(np.searchsorted(known, seeds[a:b]), len(known) - 1)
                places.append(a + np.flatnonzero(known[found] == seeds[a:b]))
            place = np.concatenate(places)
            if not len(place):
                continue
            runs = np.r_[True, (np.diff(place) != 1) | (np.diff(text[place]) != 0)]
            within = np.arange(len(place)) - np.flatnonzero(runs)[np.cumsum(runs) - 1]
            begins = np.flatnonzero(within % PIECE == 0)
            first, sizes = place[begins], np.diff(np.r_[begins, len(place)]) + WINDOW - 1
            offsets = np.r_[0, np.cumsum(sizes)]
            data = _upper(words.hashes)[np.repeat(first - offsets[:-1], sizes) + np.arange(offsets[-1])]
            column = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(data)])
            rows = pa.array(at + text[first])
            own = pa.array((first - words.first[text[first]]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), own, column], ["name", "doc_id", "first", "words"])


def _upper(hashes: np.ndarray) -> np.ndarray:
    """Half of each word's hash; enough, as at least thirteen words in a row are compared."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _flat(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all pieces in a row, and where each piece starts."""
    offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], dtype=np.uint32, count=int(offsets[-1] - offsets[0]) // 4, offset=int(offsets[0]))
    return data, (offsets - offsets[0]) // 4


def _starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows start in pieces that follow each other, and the piece of each."""
    counts = np.diff(offsets) - WINDOW + 1
    piece = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(piece)) + piece * (WINDOW - 1), piece


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows that start with their smallest four-word sequence."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words, offsets = _flat(batch.column(3))
        at, piece = _starts(offsets)
        seeds = ngram_hashes(words.astype(np.uint64), SEED)
        least = np.lib.stride_tricks.sliding_window_view(seeds, WINDOW - SEED + 1).min(axis=1)
        chosen = np.flatnonzero(seeds[at] == least[at])
        at, piece = at[chosen], piece[chosen]
        rows = pa.array(piece)
        first = batch.column(2).take(rows)
        place = pa.array((first.to_numpy() + at - offsets[piece]).astype(np.int32))
        window = pa.array(ngram_hashes(words.astype(np.uint64), WINDOW)[at].view(np.int64))
        yield pa.RecordBatch.from_arrays([window, batch.column(0).take(rows), batch.column(1).take(rows), first, place], ["window", "name", "doc_id", "first", "place"])


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece's matches extended as far as both sides agree, and its windows that no match holds."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words, offsets = _flat(batch.column(3))
        first = batch.column(2).to_numpy().astype(np.int64)
        matches = batch.column(4)
        counts = matches.value_lengths().fill_null(0).to_numpy()
        piece, matches = np.repeat(np.arange(len(counts)), counts), matches.flatten()
        inside = np.zeros(len(words) + 1, dtype=np.int64)
        start = end = own = found = np.empty(0, dtype=np.int64)
        source, shift = (matches.field(i).to_numpy() for i in (0, 1))
        if len(piece):
            others, other_offsets = _flat(matches.field(3))
            # Places in the own document; the source's word at place - shift stands opposite.
            opposite = matches.field(2).to_numpy().astype(np.int64) + shift
            low = np.maximum(first[piece], opposite)
            high = np.minimum(first[piece] + np.diff(offsets)[piece], opposite + np.diff(other_offsets))
            sizes = np.maximum(high - low, 0)
            match = np.repeat(np.arange(len(piece)), sizes)
            place = low[match] + np.arange(len(match)) - (np.cumsum(sizes) - sizes)[match]
            equal = words[(offsets[piece] - first[piece])[match] + place] == others[(other_offsets[:-1] - opposite)[match] + place]
            same = np.r_[False, match[1:] == match[:-1]] if len(match) else np.empty(0, bool)
            begins = np.flatnonzero(equal & ~(np.r_[False, equal[:-1]] & same))
            ends = np.flatnonzero(equal & ~(np.r_[equal[1:], False] & np.r_[same[1:], False]))
            long = ends - begins >= WINDOW - 1
            found, start, end = match[begins[long]], place[begins[long]], place[ends[long]] + 1
            own = piece[found]
            np.add.at(inside, offsets[own] + start - first[own], 1)
            np.add.at(inside, offsets[own] + end - first[own] - WINDOW + 1, -1)
        at, of = _starts(offsets)
        left = np.cumsum(inside)[at] == 0
        at, of = at[left], of[left]
        place = first[of] + at - offsets[of]
        rows, none = pa.array(np.r_[own, of]), pa.nulls(len(at), pa.int64())
        columns = [
            batch.column(0).take(rows),
            batch.column(1).take(rows),
            pa.array(np.r_[start, place].astype(np.int32)),
            pa.array(np.r_[end, place + WINDOW].astype(np.int32)),
            pa.concat_arrays([pa.array(source[found], pa.int64()), none]),
            pa.concat_arrays([pa.array(shift[found], pa.int32()), none.cast(pa.int32())]),
            pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(ngram_hashes(words.astype(np.uint64), WINDOW)[at].view(np.int64))]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "start", "end", "source", "shift", "window"])


def _factors(start: np.ndarray, end: np.ndarray, source: np.ndarray, shift: np.ndarray) -> list[dict]:
    """Matches that go on in the same source joined, then from left to right those that reach farthest."""
    order = np.lexsort((start, shift, source))
    start, end, source, shift = start[order].astype(np.int64), end[order].astype(np.int64), source[order], shift[order]
    line = np.cumsum(np.r_[False, (np.diff(source) != 0) | (np.diff(shift) != 0)]) << 32
    reached = np.maximum.accumulate(line + end)
    begins = np.flatnonzero(np.r_[True, line[1:] + start[1:] > reached[:-1]])
    ends = (reached - line)[np.r_[begins[1:], len(start)] - 1]
    factors, at, best = [], -1, None
    for match in sorted(zip(start[begins].tolist(), ends.tolist(), source[begins].tolist())):
        while match[0] > at:
            if best:
                factors.append(best)
            at, best = (best[1], None) if best else (match[0], None)
        if match[1] > (best[1] if best else at):
            best = match
    factors += [best] if best else []
    return [{"start": a, "length": b - a, "source": s} for a, b, s in factors]


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the words of their factors."""
    for batch in batches:
        for at, part in text_slices(batch.column(1)):
            words = split_words(part)
            covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            factors = []
            for i, matches in enumerate(batch.column(2).slice(at, len(part))):
                a, n = words.first[i], words.first[i + 1] - words.first[i]
                fields = [matches.values.field(k).to_numpy() for k in range(4)] if matches.is_valid and n >= WINDOW else None
                factors.append(_factors(fields[0], np.minimum(fields[1], n), *fields[2:]) if fields else [])
                for f in factors[-1]:
                    covered[a + f["start"]] += 1
                    covered[a + f["start"] + f["length"]] -= 1
            yield _without(batch.column(0).slice(at, len(part)), words, np.cumsum(covered[:-1]) == 0, factors)


def _without(ids: pa.Array, words: Words, kept: np.ndarray, factors: list[list[dict]]) -> pa.RecordBatch:
    """The documents with only the kept words, one space between them."""
    text, n = words.text_of(), len(ids)
    left = np.flatnonzero(kept)
    last = np.r_[text[left][1:] != text[left][:-1], True] if len(left) else np.empty(0, bool)
    # Bytes of the kept words, and for all but a text's last one the byte after it, which becomes the space.
    edges = np.zeros(len(words.data) + 2, dtype=np.int64)
    np.add.at(edges, words.starts[left], 1)
    np.add.at(edges, words.ends[left] + ~last, -1)
    data = words.data.copy()
    data[words.ends[left][~last]] = 0x20
    data = data[np.cumsum(edges[: len(data)]) > 0]
    sizes = np.bincount(text[left], weights=words.ends[left] - words.starts[left] + ~last, minlength=n).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)]
    texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
    n_words = np.diff(words.first)
    removed = n_words - np.bincount(text[left], minlength=n)
    spans = pa.array(factors, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source", pa.int64())])))
    return pa.RecordBatch.from_arrays([ids, pa.array(n_words.astype(np.int64)), pa.array(removed.astype(np.int64)), texts, spans], ["doc_id", "n_words", "n_removed", "text", "factors"])


def _looked_up(rows: DataFrame, index: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with the ``index`` entries they ask for; ``asked`` is the number of rows that ask for an entry.

    Entries asked for by more than one row in MOST_ASKED can be no more than
    that many; they are broadcast, and their rows stay where they are.
    """
    often = F.col("asked") > max(rows.count() // MOST_ASKED, 1)
    hot = F.broadcast(index.where(often))
    cold = rows.join(F.broadcast(index.where(often).select(keys)), keys, "left_anti").join(index.where(~often), keys)
    return rows.join(hot, keys).unionByName(cold)


def _first_places(windows: DataFrame, *place: str) -> DataFrame:
    """For each window of several documents, its place in the first of them."""
    first = F.min(F.struct("doc_id", *place)).alias("origin")
    return windows.groupBy("window").agg(first, F.max("doc_id").alias("last"), F.count("*").alias("asked")).where("origin.doc_id < last").drop("last")


def _shared_pieces(known: DataFrame, texts: DataFrame) -> DataFrame:
    """Pieces of the parts of each text that lie in blocks filled more than once."""
    filed = known.select("doc_id", "text", "name").mapInArrow(_blocks, "block long, doc_id long, name long")
    # A block that one document fills twice passes as well; its windows then find no earlier document.
    shared = filed.groupBy("block").count().where("count > 1").select("block")
    blocks = filed.join(shared, "block").groupBy("name", "doc_id").agg(F.collect_set("block").alias("blocks")).join(texts, ["name", "doc_id"], "left_semi")
    return known.join(blocks, ["name", "doc_id"]).select("name", "doc_id", "text", "blocks").mapInArrow(_pieces, _PIECES)


def _with_matches(pieces: DataFrame) -> DataFrame:
    """Pieces with the pieces of earlier documents that hold one of their anchors."""
    anchors = stored(pieces.mapInArrow(_anchors, _ANCHORS), "anchors")
    origins = stored(_first_places(anchors, "name", "first", "place"), "anchor-origins")
    matches = _looked_up(anchors, origins, ["window"]).where("origin.doc_id < doc_id").select(
        "name", "first", F.col("origin.doc_id").alias("source"), (F.col("place") - F.col("origin.place")).alias("shift"),
        F.col("origin.name").alias("source_name"), F.col("origin.first").alias("source_first"),
    )
    matches = stored(matches.distinct(), "matches")
    wanted = matches.groupBy("source_name", "source_first").agg(F.count("*").alias("asked"))
    named = pieces.select(F.col("name").alias("source_name"), F.col("first").alias("source_first"), F.col("words").alias("source_words"))
    # Repeated rows of a document give the same piece several times.
    reference = named.join(wanted, ["source_name", "source_first"]).groupBy("source_name", "source_first").agg(
        F.first("source_words").alias("source_words"), F.first("asked").alias("asked")
    )
    matched = _looked_up(matches, stored(reference, "reference"), ["source_name", "source_first"])
    per_piece = matched.groupBy("name", "first").agg(F.collect_list(F.struct("source", "shift", "source_first", "source_words")).alias("matches"))
    return pieces.join(per_piece, ["name", "first"], "left").select("name", "doc_id", "first", "words", "matches")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Documents without repeated passages: (doc_id, n_words, n_removed, text, factors).

    ``text`` joins the words that stay by one space. ``factors`` are the copied
    runs: first word, length and the document they come from. Each is one run
    there; neighbours may overlap.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("name"))
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = stored(known.groupBy("name").agg(F.min("doc_id").alias("doc_id")), "texts")
    pieces = stored(_shared_pieces(known, texts), "pieces")
    parsed = stored(_with_matches(pieces).mapInArrow(_parsed, _PARSED), "parsed")
    windows = parsed.where("source IS NULL").select("window", "name", "doc_id", "start")
    late = _looked_up(windows, stored(_first_places(windows, "start"), "window-origins"), ["window"]).where("origin.doc_id < doc_id").select(
        "name", "doc_id", "start", (F.col("start") + WINDOW).alias("end"), F.col("origin.doc_id").alias("source"), (F.col("start") - F.col("origin.start")).alias("shift")
    )
    copies = known.select("name", "doc_id").distinct().join(texts.withColumnRenamed("doc_id", "source"), "name").where("source < doc_id").select(
        "name", "doc_id", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"), "source", F.lit(0).alias("shift")
    )
    found = parsed.where("source IS NOT NULL").drop("window").unionByName(late).unionByName(copies)
    matches = found.groupBy("name", "doc_id").agg(F.collect_list(F.struct("start", "end", "source", "shift")).alias("matches"))
    return docs.join(matches, ["name", "doc_id"], "left").select("doc_id", "text", "matches").mapInArrow(_shortened, _SHORTENED)


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many of them repeat earlier documents, and a hash of the rest."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))
