"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Tokens of both cover the same bytes. Where a token of each ends at the same byte, the text can
be cut; the tokens between two cuts form a group. Groups are found by pointer jumping: every
token points to the farthest-right token that overlaps it, and pointers are followed in steps
that double in length until each has reached the last token of its group.

Tokens of a group are linked with each other. How many texts link a pair of ids tells how
reliably one token stands for the other. Those counts go back to every text: the most frequent
pairs, a fixed number, are sent to all tasks; the others have no frequent key and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import Block, text_blocks
from sortiekit.llm.storage import stored
from sortiekit.llm.tokens import corpus_tokenizer, piece_tokenizer

# A worker holds two tokenizers, so each remembers fewer pieces than usual.
REMEMBERED = 150_000
BLOCK_BYTES = 1 << 20
# So many of the most frequent pairs are sent to every task.
FREQUENT_PAIRS = 500_000
# A task hands on its counts when it holds this many distinct pairs.
HELD_PAIRS = 500_000

_ALIGNED = "row long, id {id}, a binary, b binary, a_sizes binary, b_sizes binary"
_COLUMNS = ["a", "b", "a_sizes", "b_sizes"]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of every text by a byte-level tokenizer (a) and a sentencepiece model (b), in groups.

    Both see the text after one space. Returns one row per input row: ``row`` (a number of its
    own), ``id``, the token ids ``a`` and ``b``, and for each group how many tokens of each it
    has, ``a_sizes`` and ``b_sizes``; all four as little-endian unsigned 32-bit integers. Null and empty texts have no tokens, nor have texts that
    the tokens of either do not give back byte by byte. Special tokens written in a text are
    ordinary text. Repeated rows and ids are aligned like any others; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = _ALIGNED.format(id=dict(rows.dtypes)["id"])
    return stored(rows.mapInArrow(_aligner(byte_tokenizer, piece_model), schema), "aligned-tokens", 16 << 20)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """Every pair of ids that some text links: (a, b, documents, best).

    ``documents`` counts the texts, ``best`` tells whether no other pair of this ``a`` has more.
    """
    counted = aligned.select("row", *_COLUMNS).mapInArrow(_count_pairs, "pair long, n long")
    pairs = counted.groupBy("pair").agg(F.sum("n").alias("documents")).select(
        F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"),
        "documents")
    # A window holds at most one row for each id of the other vocabulary.
    most = F.max("documents").over(Window.partitionBy("a"))
    return pairs.withColumn("best", F.col("documents") == most)


def link_agreement(aligned: DataFrame, pairs: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How well the links of each text agree with all texts: (row, n_links, n_best, count_sum).

    ``n_links`` counts pairs of linked tokens, ``n_best`` those whose ids are a ``best`` pair, and
    ``count_sum`` adds up their ``documents``.
    """
    known = pairs.orderBy(F.desc("documents"), "a", "b").limit(frequent_pairs).toArrow()
    code = known["a"].to_numpy().astype(np.int64) << 32 | known["b"].to_numpy()
    order = np.argsort(code)
    table = aligned.sparkSession.sparkContext.broadcast(
        (code[order], known["documents"].to_numpy()[order], known["best"].to_numpy(zero_copy_only=False)[order]))
    scored = stored(aligned.select("row", *_COLUMNS).mapInArrow(
        _scorer(table), "row long, n_links long, n_best long, count_sum long, rare array<long>, times array<long>"),
        "aligned-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select(
        "row", F.shiftright("r.rare", 32).cast("int").alias("a"),
        F.col("r.rare").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "r.times")
    rare = rare.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
        F.sum(F.col("times") * F.col("documents")).alias("rare_sum"))
    return scored.join(rare, "row", "left").select(
        "row", "n_links", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))


def group_texts(aligned: DataFrame) -> DataFrame:
    """The groups of each text as written numbers, (row, groups): ``a1,a2|b1;a3|b2,b3``."""
    return aligned.select("row", *_COLUMNS).mapInArrow(_write_groups, "row long, groups string")


@lru_cache(maxsize=1)
def _bytes_of_ids(path: str) -> pa.Array:
    """The bytes of every id of a byte-level tokenizer, whose vocabulary writes each byte as a
    visible character: itself where it is one in Latin-1, else the next after U+00FF."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    vocabulary = corpus_tokenizer(path, True, REMEMBERED).tokenizer.get_vocab()
    found = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        found[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else b""
    return pa.array(found, pa.large_binary())


@lru_cache(maxsize=1)
def _bytes_of_pieces(path: str) -> pa.Array:
    """The bytes of every piece of a sentencepiece model."""
    model = piece_tokenizer(path, REMEMBERED).model

    def content(i: int) -> bytes:
        if model.is_control(i) or model.is_unknown(i):
            return b""
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
    return pa.array([content(i) for i in range(model.get_piece_size())], pa.large_binary())


def _thrifty(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches. After each, Arrow gives back memory that it would keep for later.

    Workers live on after a step, and two tokenizers take much of their memory already.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def _aligner(byte_tokenizer: str, piece_model: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in _thrifty(batches):
            for part in text_blocks(batch.column(1), BLOCK_BYTES):
                rows = batch.slice(part.first_row, len(part))
                block = _after_space(rows.column(1))
                a, first_a = corpus_tokenizer(byte_tokenizer, True, REMEMBERED).encode(block)
                b, first_b = piece_tokenizer(piece_model, REMEMBERED).encode(block)
                faithful = (_gives_back(a, first_a, _bytes_of_ids(byte_tokenizer), block)
                            & _gives_back(b, first_b, _bytes_of_pieces(piece_model), block))
                a, first_a = _only(faithful, a, first_a)
                b, first_b = _only(faithful, b, first_b)
                group_a, group_b = overlap_groups(_sizes(a, _bytes_of_ids(byte_tokenizer)),
                                                  _sizes(b, _bytes_of_pieces(piece_model)))
                # Groups end with a text, so each text's first token opens one.
                first_group = np.append(group_a, group_a[-1] + 1 if len(a) else 0)[first_a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(len(block))), rows.column(0),
                     _packed(a, first_a), _packed(b, first_b), _packed(np.bincount(group_a), first_group),
                     _packed(np.bincount(group_b), first_group)], ["row", "id", *_COLUMNS])
                row += len(block)
    return align


def _after_space(texts: pa.Array) -> Block:
    """The texts as one block, a space before each that is not empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    space, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
    texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), nothing, pc.binary_join_element_wise(space, texts, nothing))
    return next(text_blocks(texts, texts.nbytes))


def _sizes(ids: np.ndarray, contents: pa.Array) -> np.ndarray:
    return pc.binary_length(contents).to_numpy()[ids]


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Integers of each text, which begin at ``first``, as bytes."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [
        None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(values.astype("<u4"))])


def _unpacked(column: pa.Array) -> np.ndarray:
    """All integers of a column of :func:`_packed`."""
    _, offsets, content = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(content or b"", "<u4")[ends[0] // 4:ends[-1] // 4].astype(np.int64)


def _lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).to_numpy().astype(np.int64) // 4


def _gives_back(ids: np.ndarray, first: np.ndarray, contents: pa.Array, block: Block) -> np.ndarray:
    """For each text, whether its tokens' bytes are the text."""
    ends = np.append(0, np.cumsum(_sizes(ids, contents)))[first]
    text_sizes = np.diff(block.offsets)
    same = np.diff(ends) == text_sizes
    kept, _ = _only(same, ids, first)
    joined = np.frombuffer(contents.take(pa.array(kept)).buffers()[2] or b"", np.uint8)
    text = np.repeat(np.arange(len(block)), np.where(same, text_sizes, 0))
    differing = text[joined[:len(text)] != block.data[np.repeat(same, text_sizes)]]
    same[differing] = False
    return same


def _only(kept: np.ndarray, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the kept texts; others have none."""
    n = np.diff(first)
    return ids[np.repeat(kept, n)], np.append(0, np.cumsum(np.where(kept, n, 0)))


def overlap_groups(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups, numbered from 0, of the tokens of two sequences that cover the same bytes."""
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    if not len(ends_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The last token of the other sequence that begins before this one ends. Where both end
    # together, the one of the first sequence stands for the end of the group.
    last_b = np.searchsorted(ends_b - sizes_b, ends_a) - 1
    last_a = np.searchsorted(ends_a - sizes_a, ends_b) - 1
    own = np.arange(len(ends_a))
    after = np.concatenate([np.where(ends_b[last_b] > ends_a, len(ends_a) + last_b, own), last_a])
    while not np.array_equal(further := after[after], after):
        after = further
    number = np.cumsum(after[:len(own)] == own) - 1
    groups = number[after]
    return groups[:len(own)], groups[len(own):]


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct links of each text: its place in the batch, the pair of ids, and how often."""
    a, b, sizes_a, sizes_b = map(_unpacked, batch.columns[1:])
    text = np.repeat(np.arange(batch.num_rows), _lengths(batch.column(3)))
    ids_a, times_a, n_a = _distinct(a, sizes_a)
    ids_b, times_b, n_b = _distinct(b, sizes_b)
    # Each distinct id of a group meets all distinct ids of the other side.
    group_a = np.repeat(np.arange(len(n_a)), n_a)
    repeats = n_b[group_a]
    left = np.repeat(np.arange(len(ids_a)), repeats)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + (np.cumsum(n_b) - n_b)[group_a[left]]
    pairs = ids_a[left] << 32 | ids_b[right]
    times = times_a[left] * times_b[right]
    links = text[group_a[left]]
    order = np.lexsort((pairs, links))
    pairs, links, times = pairs[order], links[order], times[order]
    new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (links[1:] != links[:-1]))[:len(pairs)])
    return links[new], pairs[new], np.add.reduceat(times, new) if len(new) else times


def _distinct(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group in order of groups, how often each occurs, and their number."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    found, times = np.unique(group << 32 | ids, return_counts=True)
    return found & 0xFFFFFFFF, times, np.bincount(found >> 32, minlength=len(sizes))


def _parts(batches: Iterator[pa.RecordBatch], tokens: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Batches of aligned texts in slices of about ``tokens`` tokens."""
    for batch in _thrifty(batches):
        ends, row = np.cumsum(_lengths(batch.column(1))), 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(ends, before + tokens, side="right")))
            yield batch.slice(row, end - row)
            row = end


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in _parts(batches):
        _, pairs, _ = _links(part)
        found, n = np.unique(pairs, return_counts=True)
        held, place = np.unique(np.concatenate([held, found]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(held)).astype(np.int64)
        if len(held) > HELD_PAIRS:
            yield from _pair_batches(held, counts)
            held, counts = held[:0], counts[:0]
    yield from _pair_batches(held, counts)


def _pair_batches(pairs: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(pairs), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(pairs[k:k + 100_000]), pa.array(counts[k:k + 100_000])], ["pair", "n"])


def _scorer(table):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, documents, best = table.value
        for part in _parts(batches):
            text, pairs, times = _links(part)
            size = part.num_rows
            place = np.minimum(np.searchsorted(codes, pairs), max(len(codes) - 1, 0))
            known = codes[place] == pairs if len(codes) else np.zeros(len(pairs), bool)
            at, n, here = place[known], times[known], text[known]
            n_links = np.zeros(size, np.int64)
            np.add.at(n_links, text, times)
            n_best, count_sum = np.zeros(size, np.int64), np.zeros(size, np.int64)
            np.add.at(n_best, here, n * best[at])
            np.add.at(count_sum, here, n * documents[at])
            first = pa.array(np.searchsorted(text[~known], np.arange(size + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n_links), pa.array(n_best), pa.array(count_sum),
                 pa.ListArray.from_arrays(first, pa.array(pairs[~known])),
                 pa.ListArray.from_arrays(first, pa.array(times[~known]))],
                ["row", "n_links", "n_best", "count_sum", "rare", "times"])
    return score


def _write_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    written = {}
    for part in _parts(batches):
        a, b, sizes_a, sizes_b = map(_unpacked, part.columns[1:])
        top = int(max(a.max(initial=0), b.max(initial=0))) + 1
        if written.get("top", 0) < top:
            numbers = [str(i) for i in range(top)]
            written = {"top": top, "table": pa.array([n + mark for mark in ",|;" for n in numbers], pa.large_string())}
        # Each id with the mark that follows it, in the order of groups and first a, then b.
        last_a, last_b = np.cumsum(sizes_a) - 1, np.cumsum(sizes_b) - 1
        a[last_a] += written["top"]
        b[last_b] += 2 * written["top"]
        both = np.empty(len(a) + len(b), np.int64)
        both[np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)] = a
        both[np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)] = b
        text = written["table"].take(pa.array(both))
        ends = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
        cuts = ends[np.append(0, np.cumsum(_lengths(part.column(1)) + _lengths(part.column(2))))]
        groups = pa.Array.from_buffers(pa.large_string(), part.num_rows, [None, pa.py_buffer(cuts.copy()), text.buffers()[2]])
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pc.utf8_rtrim(groups, characters=";").cast(pa.string())], ["row", "groups"])
