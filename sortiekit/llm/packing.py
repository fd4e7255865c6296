"""Pack tokenized documents into training sequences of a fixed length with little padding.

Documents longer than a sequence fill whole sequences first. The lengths of what is left
form a histogram. Combinations of two or three lengths that fill a sequence exactly are
enumerated, and non-negative least squares finds how often to use each so that together
they use up the histogram. The counts are rounded; what remains is packed greedily, and cut
where nothing fits. Each task packs its own documents in blocks of bounded size, so nothing
is shuffled and a lost task is repeated alone.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import text_blocks
from sortiekit.llm.tokens import corpus_tokenizer

# Documents are packed together in blocks of about this many tokens.
BLOCK_TOKENS = 6 << 20
TEXT_BYTES = 6 << 20
# Combinations of three lengths hold one of this many most frequent lengths.
FREQUENT_LENGTHS = 24
ITERATIONS = 60


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, *, length: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Place every token of every document in a sequence of at most ``length`` tokens.

    ``end_id`` is appended to each document; a null text is empty. Returns one row per piece
    of a document: its id, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence) and ``tokens``, its ids
    as little-endian unsigned 32-bit integers. Rows that repeat an id are packed like any
    other; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {dict(rows.dtypes)['id']}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, tokens binary")
    return rows.mapInArrow(_packer(tokenizer, end_id, length), schema).withColumnRenamed("id", id_col)


def _packer(tokenizer: str, end_id: int, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, held, ids = TaskContext.get().partitionId() << 33, [], []
        for batch in batches:
            for block in text_blocks(batch.column(1), TEXT_BYTES):
                found, first = corpus_tokenizer(tokenizer).encode(block)
                held.append(np.insert(found, first[1:], end_id))
                ids.append((batch.column(0).slice(block.first_row, len(block)), np.diff(first) + 1))
                if sum(map(len, held)) >= BLOCK_TOKENS:
                    out, sequence = _packed(ids, held, length, sequence)
                    held, ids = [], []
                    yield from out
        if held:
            yield from _packed(ids, held, length, sequence)[0]
    return pack


def _packed(ids: list, held: list, length: int, first_sequence: int) -> tuple[Iterator[pa.RecordBatch], int]:
    doc_ids = pa.concat_arrays([i for i, _ in ids])
    doc_tokens = np.concatenate([n for _, n in ids])
    tokens = np.concatenate(held)
    doc, start, size, sequence, offset = place(doc_tokens, length)
    begins = (np.cumsum(doc_tokens) - doc_tokens)[doc] + start
    columns = [pa.array(x.astype(np.int64)) for x in (start, size, doc_tokens[doc], sequence + first_sequence, offset)]
    content = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(
        np.append(begins, len(tokens)).astype(np.int64) * 4), pa.py_buffer(tokens.astype("<u4"))])

    def rows() -> Iterator[pa.RecordBatch]:
        for k in range(0, len(doc), 2_000):
            part = slice(k, k + 2_000)
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(doc[part])), *(c[part] for c in columns), content[part].cast(pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"])
    return rows(), first_sequence + int(sequence.max()) + 1


def place(doc_tokens: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pieces (document, start, size, sequence, offset) of documents of the given sizes,
    ordered by document and start."""
    whole = doc_tokens // length
    pieces = [np.stack([np.repeat(np.arange(len(whole)), whole), (np.arange(whole.sum()) - np.repeat(
        np.cumsum(whole) - whole, whole)) * length, np.full(whole.sum(), length), np.arange(whole.sum()),
        np.zeros(whole.sum(), int)])]
    sequence = int(whole.sum())
    rest = doc_tokens % length
    order = np.argsort(rest, kind="stable")
    order = order[rest[order] > 0]
    histogram = np.bincount(rest[order], minlength=length)
    begins = np.cumsum(histogram) - histogram  # documents of a rest length within order
    left = histogram.copy()

    for lengths, repeats in _combinations(histogram, length):
        offset = 0
        for n in lengths:
            left[n] -= repeats
            docs = order[begins[n] + left[n]:begins[n] + left[n] + repeats]
            pieces.append(np.stack([docs, whole[docs] * length, np.full(repeats, n), sequence + np.arange(repeats),
                                    np.full(repeats, offset)]))
            offset += n
        sequence += repeats

    remaining = [(int(n), int(d), int(whole[d]) * length) for n in np.flatnonzero(left)
                 for d in order[begins[n]:begins[n] + left[n]]]
    placed, offset = [], 0
    while remaining:
        k = bisect_right(remaining, length - offset, key=lambda piece: piece[0])
        size, d, start = remaining.pop(k - 1)
        if k == 0:  # nothing fits: pop(-1) took the longest, which is cut
            room = length - offset
            insort(remaining, (size - room, d, start + room))
            size = room
        placed.append((d, start, size, sequence, offset))
        offset += size
        if offset == length:
            sequence, offset = sequence + 1, 0
    if placed:
        pieces.append(np.array(placed, int).T)
    out = np.concatenate(pieces, axis=1)
    return tuple(out[:, np.lexsort((out[1], out[0]))])


def _combinations(histogram: np.ndarray, length: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Combinations of two or three lengths that fill a sequence, with whole repeat counts
    that the histogram can serve."""
    present = np.flatnonzero(histogram)
    pairs = present[(2 * present <= length) & (histogram[(length - present) % length] > 0)]
    frequent = present[np.argsort(-histogram[present], kind="stable")[:FREQUENT_LENGTHS]]
    a, b = (x.ravel() for x in np.meshgrid(frequent, present, indexing="ij"))
    c = length - a - b
    fits = (c > 0) & (b <= c)
    fits[fits] = histogram[c[fits]] > 0
    # Rows of three lengths; length 0 stands for none.
    columns = np.concatenate([np.stack([pairs, length - pairs, np.zeros_like(pairs)], 1),
                              np.stack([a, b, c], 1)[fits]])
    columns = np.unique(np.sort(columns, axis=1), axis=0)
    if not len(columns):
        return
    repeats = nonnegative_least_squares(columns, histogram)
    left = histogram.copy()
    for k in np.argsort(-repeats, kind="stable"):
        lengths = columns[k][columns[k] > 0]
        distinct, times = np.unique(lengths, return_counts=True)
        n = int(min(np.ceil(repeats[k] - 0.25), (left[distinct] // times).min()))
        if n > 0:
            left[distinct] -= n * times
            yield tuple(int(x) for x in lengths), n


def nonnegative_least_squares(columns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 of the length combinations that minimize the squared difference
    between the lengths used and the histogram, by accelerated projected gradient."""
    target = histogram.astype(float)
    target[0] = 0.0

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(columns.ravel(), np.repeat(x, columns.shape[1]), len(target))
        total[0] = 0.0
        return total

    # The largest row sum of A'A bounds its largest eigenvalue.
    step = 1.0 / used(np.ones(len(columns)))[columns].sum(axis=1).max()
    x = y = np.zeros(len(columns))
    momentum = 1.0
    for _ in range(ITERATIONS):
        after = np.maximum(0.0, y - step * (used(y) - target)[columns].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y = after + (momentum - 1) / faster * (after - x)
        x, momentum = after, faster
    return x
