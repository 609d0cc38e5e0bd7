"""Pack documents into training sequences of fixed length.

Documents become token ids; only those longer than a sequence are cut. Pieces
are dealt into groups, and each group is packed by best-fit decreasing: the
longest piece first, each into the fullest sequence that still has room.

A lower bound from dual feasible functions certifies groups: when a group
needs no more sequences than its bound, no packing of it is better. In groups
with a gap the full sequences are settled, and the pieces of the others are
exchanged: they are dealt anew into fewer groups and packed again, until the
bounds are met or one group holds all that is left.

Nulls and odd rows: a null text is an empty one and still takes its end
token; repeated rows are packed as rows of their own; an empty table gives an
empty result.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlab.plans.workspace import new_run_dir

#: Tokens of a sequence.
SEQUENCE_TOKENS = 1024
#: Token put after each document.
END_TOKEN = 2
#: Pieces packed together by one task.
GROUP_PIECES = 100_000
#: Characters of white space in a row from which on a text is not left to the fast encoder.
LONG_SPACE = 100_000

#: How the byte-level vocabulary splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_encoders: dict[int, Encoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level vocabulary: its rank file (one ``base64-token rank`` per line) and its tokenizer definition."""

    ranks: bytes
    definition: str


class Encoder:
    """Token ids of texts.

    ``tiktoken`` is several times faster than ``tokenizers`` and gives the same
    ids, but knows no added tokens and fails on very long white space. Texts
    with either are encoded by ``tokenizers``.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.ranks.splitlines())}
        self._fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
        self._definition = vocabulary.definition
        self._added = [token["content"] for token in json.loads(vocabulary.definition)["added_tokens"]]

    @cached_property
    def _complete(self):
        import tokenizers

        return tokenizers.Tokenizer.from_str(self._definition)

    def ids(self, text: str) -> list[int]:
        long_space = len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text))
        if long_space or any(token in text for token in self._added):
            return self._complete.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of a vocabulary, built once per worker process."""
    key = zlib.crc32(vocabulary.definition.encode(), zlib.crc32(vocabulary.ranks))
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file and of the ``.json`` definition beside it, to be sent along with the tasks."""
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as definition:
        return Vocabulary(ranks.read(), definition.read())


def tokenized_pieces(docs: DataFrame, vocabulary: Vocabulary, tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Pieces of the tokenized documents: (doc_id, piece, start, length, ids_crc32) and, if asked for, ``ids``.

    A document of more than ``tokens`` ids is cut so that all pieces but the
    first are full. ``ids_crc32`` is the checksum of the little-endian 32-bit ids.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*encoder.ids(text.as_py() or ""), END_TOKEN], dtype="<u4")
                cuts = [0, *range((len(ids) - 1) % tokens + 1, len(ids) + 1, tokens)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    raw = ids[a:b].tobytes()
                    rows.append((doc_id, n, a, b - a, zlib.crc32(raw)) + ((ids[a:b].astype(np.int32),) if with_ids else ()))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    source = docs.select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(pieces, PIECES + ", ids array<int>" * with_ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece; pieces go longest first into the fullest sequence with room."""
    place = np.empty(len(lengths), dtype=np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the room they have left
    rooms = 0  # bit r is set while some sequence has room r
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = open_with[room].pop()
            if not open_with[room]:
                rooms ^= 1 << room
        else:
            room, sequence, used = capacity, used, used + 1
        place[i] = sequence
        if left := room - length:
            open_with[left].append(sequence)
            rooms |= 1 << left
    return place


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed, by dual feasible functions.

    For a threshold t, pieces longer than capacity - t count as a whole
    sequence and pieces shorter than t as nothing; the sum of what is left
    over the capacity is a bound for every t up to half the capacity. Pieces
    longer than half a sequence also never share one, so that only the room
    they leave can take shorter ones.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.cumsum(counts * np.arange(capacity + 1))
    number = np.cumsum(counts)
    t = np.arange(1, capacity // 2 + 1)
    whole = number[capacity] - number[capacity - t]
    middle = tokens[capacity - t] - tokens[t - 1]
    half = capacity // 2
    alone = number[capacity - t] - number[half]
    beside = alone * capacity - (tokens[capacity - t] - tokens[half])
    short = tokens[half] - tokens[t - 1]
    bounds = np.maximum(whole + -(-middle // capacity), whole + alone + np.maximum(0, -(-(short - beside) // capacity)))
    return int(np.max(bounds, initial=-(-int(tokens[-1]) // capacity)))


def _pack_group(round_number: int, capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        place = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(place, weights=lengths).astype(np.int64)
        certified = len(filled) == least_sequences(lengths, capacity)
        by_sequence = np.argsort(place, kind="stable")
        before = np.cumsum(lengths[by_sequence]) - lengths[by_sequence]
        begins = np.concatenate([[0], np.cumsum(filled)[:-1]])
        offset = np.empty(len(lengths), dtype=np.int64)
        offset[by_sequence] = before - begins[place[by_sequence]]
        pieces["sequence_id"] = round_number * 2**56 + pieces["part"] * 2**28 + place
        pieces["offset"] = offset
        pieces["settled"] = certified | (filled[place] == capacity)
        return pieces

    return pack


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps.

    ``pieces`` is read several times and should be a stored table.
    """
    spark = pieces.sparkSession
    columns = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", part long, sequence_id long, offset long, settled boolean"
    left, done, round_number, groups = pieces, [], 0, None
    while True:
        n = left.count()
        fewest = -(-n // group_pieces) or 1
        last = fewest == 1 or (groups is not None and fewest >= groups)
        groups = fewest
        dealt = left.select(*columns, F.pmod(F.xxhash64(F.lit(round_number), "doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("part"))
        folder = new_run_dir(spark, "packing")
        dealt.groupBy("part").applyInPandas(_pack_group(round_number, tokens), schema).write.parquet(folder)
        packed = spark.read.schema(schema).parquet(folder)
        done.append(packed if last else packed.where("settled"))
        if last:
            break
        left, round_number = packed.where("NOT settled"), round_number + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs``: one row per piece with its sequence and its place there, and its ``ids`` if asked for."""
    folder = new_run_dir(docs.sparkSession, "pieces")
    pieces = tokenized_pieces(docs, vocabulary, tokens, with_ids)
    if not with_ids:
        pieces.write.parquet(folder)
        return pack_pieces(docs.sparkSession.read.schema(PIECES).parquet(folder), tokens)
    # Only numbers are dealt and packed; the ids join them at the end.
    pieces = pieces.withColumn("key", F.monotonically_increasing_id())
    pieces.write.option("compression", "zstd").parquet(folder)
    stored = docs.sparkSession.read.schema(pieces.schema).parquet(folder)
    places = pack_pieces(stored.drop("ids"), tokens).select("key", "sequence_id", "offset")
    return stored.join(places, "key").drop("key")
