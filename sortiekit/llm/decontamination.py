"""Find passages of benchmark items in training texts, through a positional inverted index.

The index is partitioned by documents: each row covers the texts of one block and holds,
for every word, the list of its positions. It is built in one pass without a shuffle and can
serve any number of benchmarks. A passage is looked up from its rarest word in a block:
that word's positions give the possible places, and the position lists of the other words,
each shifted by the word's place in the passage, rule them out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import ALPHANUMERIC, find_words, text_blocks
from sortiekit.llm.storage import stored

INDEX_BLOCK_BYTES = 512 << 10
# Benchmark items are looked up in groups of about this many bytes of text.
ITEM_BLOCK_BYTES = 8 << 20
# Unused positions between two texts of a block, so that no passage spans both.
GAP = 1 << 10


def build_index(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional index over the whole texts, stored in the shared scratch folder.

    One row per block of texts: ``block`` (unique), ``ids`` and ``n_words`` of its texts, and
    for each distinct word ``terms``, its number of ``counts`` and, one word after the
    other, its ascending ``positions``. Words are runs of letters, digits and non-ASCII
    characters with A-Z in lower case. Null texts have no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"block long, ids array<{dict(rows.dtypes)['id']}>, n_words array<int>, terms array<binary>, "
              "counts array<int>, positions array<int>")
    return stored(rows.mapInArrow(_index_blocks, schema), "positional-index", row_group_bytes=32 << 20)


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        for block in text_blocks(batch.column(1), INDEX_BLOCK_BYTES):
            words = find_words(block, ALPHANUMERIC)
            per_text = np.diff(words.first)
            encoded = words.texts().dictionary_encode()
            codes = encoded.indices.to_numpy()
            places = np.arange(len(codes)) + np.repeat(np.arange(len(block)) * GAP, per_text)
            positions = places[np.argsort(codes, kind="stable")]
            counts = np.bincount(codes, minlength=len(encoded.dictionary))
            columns = [batch.column(0).slice(block.first_row, len(block)), pa.array(per_text.astype(np.int32)),
                       encoded.dictionary.cast(pa.binary()), pa.array(counts.astype(np.int32)),
                       pa.array(positions.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), *(pa.ListArray.from_arrays([0, len(c)], c) for c in columns)],
                ["block", "ids", "n_words", "terms", "counts", "positions"])
            number += 1


@dataclass
class Passages:
    """Word windows of benchmark items, as codes into ``terms``; -1 fills up short ones."""

    items: pa.Array
    terms: pa.Array
    codes: np.ndarray
    item_of: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array, window: int) -> Passages:
        codes, owners, terms, first = [], [], [], 0
        for block in text_blocks(texts):
            words = find_words(block, ALPHANUMERIC)
            terms.append(words.texts())
            for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:]), block.first_row):
                if a == b:
                    continue
                width = min(window, b - a)
                grid = np.arange(a, b - width + 1)[:, None] + np.arange(window)
                grid[:, width:] = -1
                codes.append(np.where(grid >= 0, grid + first, -1))
                owners.append(np.full(len(grid), item))
            first += len(words.starts)
        if not codes:
            return cls(ids, pa.array([], pa.binary()), np.zeros((0, window), int), np.zeros(0, int))
        encoded = pa.concat_arrays(terms).dictionary_encode()
        grid = np.concatenate(codes)
        of_word = np.append(encoded.indices.to_numpy(), -1)
        return cls(ids, encoded.dictionary.cast(pa.binary()), of_word[grid], np.concatenate(owners))


def find_passages(index: DataFrame, items: DataFrame, *, item_col: str = "item_id", text_col: str = "text",
                  window: int = 10, slop: int = 0) -> DataFrame:
    """Where windows of ``window`` consecutive item words occur in the indexed texts.

    An item of fewer words, but not none, is one window. With ``slop`` above zero, a window
    also matches where its words stand near their places: each at most ``slop`` words off
    (``exact`` is then false). Overlapping windows of one item are returned as one row:
    (block, text, id, item, first_word, last_word, exact), where ``text`` is the text's
    place within its index block and words are counted from 0.
    """
    if window + slop >= GAP:
        raise ValueError(f"window and slop must stay below {GAP} words together")
    rows = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(
        F.col("text").isNotNull())
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // ITEM_BLOCK_BYTES + 1
    id_type = dict(index.dtypes)["ids"].removeprefix("array<").removesuffix(">")
    schema = (f"block long, text int, id {id_type}, item {dict(rows.dtypes)['item']}, first_word int, "
              "last_word int, exact boolean")
    found = index.sparkSession.createDataFrame([], schema)
    for group in range(groups):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).toArrow().combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in part.columns]
        passages = index.sparkSession.sparkContext.broadcast(Passages.of(*columns, window))
        found = found.unionByName(index.mapInArrow(_prober(passages, slop), schema))
    return found


def _prober(shared, slop: int):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row] for name in batch.schema.names}
                block = values.pop("block").as_py()
                yield _matches(block, {k: v.values for k, v in values.items()}, passages, slop)
    return probe


def _matches(block: int, index: dict[str, pa.Array], passages: Passages, slop: int) -> pa.RecordBatch:
    counts, positions = index["counts"].to_numpy(), index["positions"].to_numpy()
    starts = np.cumsum(counts) - counts
    span = int(positions.max(initial=0)) + 2 * GAP
    lists = np.repeat(np.arange(len(counts)), counts) * span + positions  # ascending over all words
    known = pc.fill_null(pc.index_in(passages.terms, value_set=index["terms"]), -1).to_numpy(zero_copy_only=False)
    found = np.append(known, -2)[passages.codes]  # -1: not in this block, -2: no word
    live = np.flatnonzero((found != -1).all(axis=1))
    found = found[live]
    frequency = np.where(found >= 0, np.append(counts, 0)[found], np.iinfo(np.int64).max)
    order = np.argsort(frequency, axis=1)
    rarest = found[np.arange(len(live)), order[:, 0]]
    n = counts[rarest] if len(live) else np.zeros(0, int)
    which = np.repeat(np.arange(len(live)), n)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    place = positions[starts[rarest[which]] + nth] - order[which, 0]
    which, place = which[place >= 0], place[place >= 0]
    exact = np.ones(len(which), bool)
    lists = np.append(lists, np.iinfo(np.int64).max)
    for rank in range(1, found.shape[1]):
        offset = order[which, rank]
        term = found[which, offset]
        wanted = term * span + place + offset
        near = (lists[np.searchsorted(lists, np.maximum(wanted - slop, term * span))] <= wanted + slop) | (term < 0)
        if slop:
            exact &= (lists[np.searchsorted(lists, wanted)] == wanted) | (term < 0)
        which, place, exact = which[near], place[near], exact[near]

    lengths = index["n_words"].to_numpy()
    bases = np.cumsum(lengths) - lengths + np.arange(len(lengths)) * GAP
    text = np.searchsorted(bases, place, side="right") - 1
    first = place - bases[text]
    last = np.minimum(first + (found[which] >= 0).sum(axis=1), lengths[text]) - 1
    item = passages.item_of[live[which]]
    by = np.lexsort((first, exact, item, text))
    text, item, exact, first, last = (x[by] for x in (text, item, exact, first, last))
    begins = np.ones(len(by), bool)
    begins[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (exact[1:] != exact[:-1])
                  | (first[1:] > last[:-1] + 1))
    heads = np.flatnonzero(begins)
    ends = np.append(heads[1:], len(by)) - 1 if len(heads) else heads
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(heads), block)), pa.array(text[heads].astype(np.int32)),
         index["ids"].take(pa.array(text[heads])), passages.items.take(pa.array(item[heads])),
         pa.array(first[heads].astype(np.int32)), pa.array(last[ends].astype(np.int32)), pa.array(exact[heads])],
        ["block", "text", "id", "item", "first_word", "last_word", "exact"])


def contamination(docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                  slop: int = 0) -> DataFrame:
    """How much of each text occurs in benchmark items.

    Returns one row per input row: the id, ``n_words``, ``n_hit`` (words inside any matching
    window) and ``items`` (the matching item ids, each once). Texts without words and items
    without words match nothing; other input columns are not read.
    """
    index = build_index(docs, id_col=id_col, text_col=text_col)
    found = find_passages(index, items, item_col=item_col, text_col=item_text_col, window=window, slop=slop)
    hits = found.groupBy("block", "text").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.sequence("first_word", "last_word"))))).alias("n_hit"),
        F.collect_set("item").alias("items"))
    texts = index.select("block", F.posexplode(F.arrays_zip("ids", "n_words")).alias("text", "t"))
    empty = F.array().cast(dict(hits.dtypes)["items"])
    return texts.join(hits, ["block", "text"], "left").select(
        F.col("t.ids").alias(id_col), F.col("t.n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", empty).alias("items"))
