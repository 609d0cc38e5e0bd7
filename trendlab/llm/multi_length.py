"""Pack documents into training sequences of several lengths, without padding.

Documents are routed to tiers by length: each goes to the shortest context
window that holds it whole, a longer one first fills windows of the longest
tier by itself. The tiers are packed from the longest to the shortest. The gap
that a document leaves in its window is filled with the longest documents of
shorter tiers that still fit, and closed by cutting a last one, whose rest goes
back to its tier. Where fewer tokens are left than a window takes, they fill
windows of smaller powers of two.

Sequences of one length are dealt into step groups of about the same number of
tokens, longest attention first and back and forth, so that the steps of a
training run cost about the same.

Each task packs what it reads, in blocks of bounded size, and nothing is
shuffled. A sequence never spans two tasks, so a task that is run again only
replaces its own sequences.

Nulls and odd rows: a null text is an empty one and still has its end token;
repeated rows are packed as documents of their own; a very long text is a block
by itself; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Context windows of the tiers, powers of two.
TIERS = (256, 512, 1024, 2048)
#: Token put after each document.
END_TOKEN = 1
#: Tokens of a step group.
STEP_TOKENS = 1 << 16
#: Tokens packed together.
BLOCK_TOKENS = 1 << 22
#: Words whose ids a worker remembers.
KNOWN_WORDS = 1 << 20

PACKED = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step long"

_known: dict[int, WordIds] = {}


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, by their UTF-8 bytes.

    The vocabulary merges nothing across white space, so the ids of a text are
    those of its words.
    """

    def __init__(self, definition: str) -> None:
        import tokenizers

        self._tokenizer = tokenizers.Tokenizer.from_str(definition)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = packed
        return packed

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def _word_ids(definition: str) -> WordIds:
    """The ids of a vocabulary's words, gathered once per worker process."""
    key = hash(definition)
    if key not in _known:
        _known[key] = WordIds(definition)
    return _known[key]


class Piece(NamedTuple):
    """Tokens ``start`` to ``start + length`` of a document, at ``offset`` of a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


class _Waiting:
    """Parts of documents that have no sequence yet, by length."""

    def __init__(self) -> None:
        self._by_length: dict[int, list[tuple[int, int]]] = {}
        self._lengths = 0  # bit n is set while some part has length n
        self.tokens = 0

    def put(self, document: int, start: int, length: int) -> None:
        if length:
            self._by_length.setdefault(length, []).append((document, start))
            self._lengths |= 1 << length
            self.tokens += length

    def take(self, limit: int) -> tuple[int, int, int] | None:
        """The longest part of at most ``limit`` tokens: (document, start, length)."""
        length = (self._lengths & ((2 << limit) - 1)).bit_length() - 1
        if length < 1:
            return None
        parts = self._by_length[length]
        document, start = parts.pop()
        if not parts:
            self._lengths ^= 1 << length
        self.tokens -= length
        return document, start, length


def pack_tiers(lengths: Iterable[int], tiers: tuple[int, ...] = TIERS) -> tuple[list[Piece], list[int]]:
    """Places of all tokens of documents of these lengths, and the length of each sequence."""
    longest = tiers[-1]
    pieces, windows, waiting = [], [], _Waiting()
    for document, length in enumerate(lengths):
        rest = length % longest
        waiting.put(document, 0, rest)
        for start in range(rest, length, longest):
            pieces.append(Piece(document, start, longest, len(windows), 0))
            windows.append(longest)
    while waiting.tokens:
        left = waiting.tokens
        document, start, length = waiting.take(longest)
        window = next(t for t in tiers if t >= length)
        if left < window:
            window = 1 << (left.bit_length() - 1)
        gap = window
        while True:
            used = min(length, gap)
            pieces.append(Piece(document, start, used, len(windows), window - gap))
            waiting.put(document, start + used, length - used)
            gap -= used
            if not gap:
                break
            document, start, length = waiting.take(gap) or waiting.take(longest)
        windows.append(window)
    return pieces, windows


def step_groups(pieces: list[Piece], windows: list[int], step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """The step of each sequence: equal lengths together, with about the same attention cost per step."""
    cost = np.zeros(len(windows))
    np.add.at(cost, [p.sequence for p in pieces], [float(p.length) ** 2 for p in pieces])
    sizes, steps, used = np.array(windows), np.zeros(len(windows), dtype=np.int64), 0
    for window in np.unique(sizes):
        members = np.flatnonzero(sizes == window)
        members = members[np.argsort(-cost[members], kind="stable")]
        n = -(-len(members) * int(window) // step_tokens)
        turn, place = np.divmod(np.arange(len(members)), n)
        steps[members] = used + np.where(turn % 2, n - 1 - place, place)
        used += n
    return steps


def _packed_block(documents: list[tuple[int | None, bytes]], tiers: tuple[int, ...], step_tokens: int, first: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a block, and the number of its sequences; these are numbered from ``first``."""
    pieces, windows = pack_tiers((len(ids) // 4 for _, ids in documents), tiers)
    steps = step_groups(pieces, windows, step_tokens)
    columns = zip(
        *(
            (
                documents[p.document][0],
                p.start,
                documents[p.document][1][4 * p.start : 4 * (p.start + p.length)],
                len(documents[p.document][1]) // 4,
                first + p.sequence,
                p.offset,
                windows[p.sequence],
                first + int(steps[p.sequence]),
            )
            for p in pieces
        )
    )
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in PACKED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names), len(windows)


def pack_by_length(
    docs: DataFrame, definition: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """``docs`` as token pieces with their places in sequences of the tiers' lengths.

    ``definition`` is the text of the vocabulary's ``.json`` file. A row per
    piece: ``doc_id``, ``start`` (tokens of its document before it), ``ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, ``window`` (the sequence's length) and ``step``
    (its step group).
    """
    end = struct.pack("<I", END_TOKEN)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(definition)
        next_sequence = TaskContext.get().partitionId() << 40
        block, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = word_ids.of_text(text.as_py() or b"") + end
                block.append((doc_id, ids))
                size += len(ids) // 4
                if size >= block_tokens:
                    out, n = _packed_block(block, tiers, step_tokens, next_sequence)
                    next_sequence += n
                    block, size = [], 0
                    yield out
        if block:
            yield _packed_block(block, tiers, step_tokens, next_sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(packed, PACKED)
