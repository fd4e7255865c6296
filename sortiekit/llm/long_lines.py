"""Pairs of long lines within a tenth of their characters, none missed.

The lines are dealt into pieces of bounded size, in which every line meets all lines that are as
long or up to a tenth longer, and each piece is compared on its own. Lines within so many edits
share one of edits + 1 short segments, at about the same place. One edit changes at most six
six-character sequences of a line, so sets of these rule out nearly all lines that share a segment
by chance; the edit distance decides on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One edit is allowed for so many characters of the shorter line.
CHARS_PER_EDIT = 10
# Lines that may be near are in the same band of lengths or in neighbouring ones.
BAND = 1.11
PIECE_CHARS = 16_000_000
GRAM = 6
# So many places are looked up at once, and so many pairs of lines compared.
PROBES, PAIRS = 1 << 20, 1 << 18
# Cells of the distance tables that are computed at once.
CELLS = 1 << 16


def near_long_lines(texts: DataFrame) -> DataFrame:
    """Lines (h1, h2) near an earlier one, of distinct lines (h1, h2, first, line, chars).

    ``first`` is a struct (id, doc, pos), by which lines are ordered.
    """
    band = F.floor(F.log(F.col("chars")) / float(np.log(BAND))).cast("int")
    # A cell holds the lines of a band, and those of the next one for them to be compared with.
    cells = F.explode(F.array(band - 1, band)).alias("cell")
    placed = texts.select("h1", "h2", "first.*", "line", "chars", band.alias("band"), cells)
    own = F.col("band") == F.col("cell")
    count = lambda chars: F.greatest(F.ceil(F.sum(chars) / PIECE_CHARS), F.lit(1)).cast("int")
    parts = texts.select("chars", band.alias("band"), cells).groupBy("cell").agg(
        F.max(own).alias("used"), count(F.when(own, F.col("chars")).otherwise(0)).alias("rows"), count("chars").alias("columns"))
    parts = parts.where("used").drop("used")
    pieces = parts.agg(F.sum(F.col("rows").cast("long") * F.col("columns"))).first()[0] or 1
    row, column = (F.pmod("h1", n).cast("int") for n in ("rows", "columns"))
    shorter = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda k: F.struct(row.alias("i"), k.alias("j")))
    longer = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda k: F.struct(k.alias("i"), column.alias("j")))
    dealt = placed.join(F.broadcast(parts), "cell").withColumn(
        "piece", F.explode(F.when(own, F.array_union(shorter, longer)).otherwise(longer)))
    dealt = dealt.select("cell", "piece.i", "piece.j", (own & (row == F.col("piece.i"))).alias("shorter"),
                         (column == F.col("piece.j")).alias("longer"), "h1", "h2", "id", "doc", "pos", "line", "chars")
    # The work of a piece is no matter of its bytes, so small ones are not to be put together.
    dealt = dealt.repartition(min(2 * pieces, 10_000), "cell", "i", "j")
    return dealt.groupBy("cell", "i", "j").applyInArrow(_near_in_piece, "h1 long, h2 long").distinct()


def _near_in_piece(lines: pa.Table) -> pa.Table:
    lines = lines.take(pc.sort_indices(lines["chars"]))
    chars, h1, h2 = (lines[c].to_numpy() for c in ("chars", "h1", "h2"))
    rank = np.empty(len(lines), np.int64)
    rank[pc.sort_indices(lines, sort_keys=[(c, "ascending") for c in ("id", "doc", "pos")], null_placement="at_start")] = np.arange(len(lines))
    first = np.append(0, np.cumsum(chars, dtype=np.int64))
    shorter, longer = (np.flatnonzero(lines[c].to_numpy()) for c in ("shorter", "longer"))
    text = np.frombuffer("".join(lines["line"].to_pylist()).encode("utf-32-le"), np.uint32)
    del lines
    near = np.zeros(len(chars), bool)
    grams = _gram_sets(text, first, GRAM, int(8 * chars[0]).bit_length())
    size = np.bitwise_count(grams).sum(axis=1, dtype=np.int32)
    edits = chars // CHARS_PER_EDIT
    waiting, count = [], 0
    for x, y in sharing_segment(text, first, shorter, longer):
        # Of two lines of one length, each meets the other; one time is enough.
        fits = ((chars[x] < chars[y]) | (x < y)) & ~near[np.where(rank[x] > rank[y], x, y)]
        x, y = x[fits], y[fits]
        step = max(1, PROBES // grams.shape[1])
        common = np.concatenate([np.zeros(0, np.int32), *(np.bitwise_count(grams[x[k:k + step]] & grams[y[k:k + step]]).sum(
            axis=1, dtype=np.int32) for k in range(0, len(x), step))])
        fits = common >= np.maximum(size[x], size[y]) - GRAM * edits[x]
        waiting.append(x[fits] * len(chars) + y[fits])
        count += len(waiting[-1])
        if count >= PAIRS:
            _compare(text, first, *np.divmod(np.unique(np.concatenate(waiting)), len(chars)), edits, rank, near)
            waiting, count = [], 0
    if count:
        _compare(text, first, *np.divmod(np.unique(np.concatenate(waiting)), len(chars)), edits, rank, near)
    return pa.table({"h1": h1[near], "h2": h2[near]})


def sharing_segment(text: np.ndarray, first: np.ndarray, shorter: np.ndarray,
                     longer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (x, y) of lines where y holds a segment of x about where so many edits can have moved it.

    A line that allows ``edits`` edits is cut into edits + 1 segments, one of which is unchanged in
    every near line: segment i has i edits at most to its left, and edits - i to its right.
    """
    chars = np.diff(first)
    edits = chars // CHARS_PER_EDIT
    widths = edits * CHARS_PER_EDIT // (edits + 1)
    for width in np.unique(widths[shorter]):
        group = shorter[widths[shorter] == width]
        most = int(edits[group].max())
        others = longer[(chars[longer] >= chars[group].min()) & (chars[longer] <= chars[group].max() + most)]
        # Windows may run into the next line, and those of the last line beyond it.
        codes = np.append(_codes(text, int(width)), np.zeros(int(chars.max()) + 2 * int(width), np.uint32))
        for i in range(most + 1):
            own = group[edits[group] >= i]
            keys = codes[first[own] + i * width]
            order = np.argsort(keys)
            own, keys = own[order], keys[order]
            drop = np.uint32(32 - min(24, (16 * len(keys)).bit_length()))
            known = np.zeros(1 << (32 - int(drop)), bool)
            known[keys >> drop] = True
            left = min(i, most - i)
            windows = np.lib.stride_tricks.sliding_window_view(codes, left + i + 1)
            step = max(1, PROBES // windows.shape[1])
            for at in range(0, len(others), step):
                there = windows[first[others[at:at + step]] + i * width - left]
                hit = np.flatnonzero(known[there >> drop])
                value = there.ravel()[hit]
                begin = np.searchsorted(keys, value)
                some = keys[np.minimum(begin, len(keys) - 1)] == value
                hit, value, begin = hit[some], value[some], begin[some]
                count = np.searchsorted(keys, value, side="right") - begin
                line, shift = np.divmod(hit, windows.shape[1])
                total = np.cumsum(count)
                done = 0
                while done < len(hit):
                    last = max(done + 1, int(np.searchsorted(total, total[done] - count[done] + PAIRS, side="right")))
                    part = np.repeat(np.arange(done, last), count[done:last])
                    x = own[begin[part] + np.arange(len(part)) - (total - count)[part] + total[done] - count[done]]
                    y, moved = others[at + line[part]], shift[part] - left
                    more, right = chars[y] - chars[x], edits[x] - i
                    fits = (more >= 0) & (more <= edits[x]) & (np.abs(moved) <= i) & (np.abs(moved - more) <= right)
                    yield x[fits], y[fits]
                    done = last


def _codes(text: np.ndarray, n: int) -> np.ndarray:
    """A hash of the n characters from each place on."""
    out = np.empty(max(len(text) - n + 1, 0), np.uint32)
    for at in range(0, len(out), PROBES):
        part = text[at:at + PROBES + n - 1]
        code = np.zeros(len(part) - n + 1, np.uint64)
        for k in range(n):
            code = code * np.uint64(0x100000001B3) + part[k:len(part) - n + 1 + k]
        out[at:at + PROBES] = (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return out


def _gram_sets(text: np.ndarray, first: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Which of 2 ** bits buckets hold an n-gram of each line, as bits."""
    out = np.empty((len(first) - 1, (1 << bits) // 64), np.uint64)
    step = max(1, (1 << 22) >> bits)
    for at in range(0, len(out), step):
        ends = first[at:at + step + 1]
        bucket = _codes(text[ends[0]:ends[-1]], n) >> np.uint32(32 - bits)
        row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        inside = row[:len(bucket)] == row[n - 1:]
        present = np.zeros((len(ends) - 1) << bits, bool)
        present[((row[:len(bucket)] << bits) + bucket)[inside]] = True
        out[at:at + step] = np.packbits(present).view(np.uint64).reshape(len(ends) - 1, -1)
    return out


def _compare(text: np.ndarray, first: np.ndarray, x: np.ndarray, y: np.ndarray, edits: np.ndarray, rank: np.ndarray,
             near: np.ndarray) -> None:
    """Mark the later line of each pair (x, y) that is at most as far apart as x allows."""
    edits, later = edits[x], np.where(rank[x] > rank[y], x, y)
    while True:
        unknown = ~near[later]
        x, y, edits, later = x[unknown], y[unknown], edits[unknown], later[unknown]
        if not len(x):
            return
        count = max(1, CELLS // (2 * int(edits.max()) + 1))
        close = within(*([text[first[k]:first[k + 1]] for k in side[:count]] for side in (x, y)), edits[:count])
        near[later[:count][close]] = True
        x, y, edits, later = x[count:], y[count:], edits[count:], later[count:]


def within(a: list[np.ndarray], b: list[np.ndarray], edits: np.ndarray) -> np.ndarray:
    """Whether each text of ``a`` is at most so many edits from that of ``b``, which is as long or longer.

    Of each distance table only the diagonals that so few edits can reach are computed, for all
    pairs together. Diagonal d of row i stands for the first i characters of one text and the
    first i + d - reach of the other.
    """
    reach = int(edits.max())
    width, rows = 2 * reach + 1, np.array([len(t) for t in a])
    # No character equals these two.
    left = np.full((rows.max(), len(a)), 0xFFFFFFFF, np.uint32)
    right = np.full((len(a), rows.max() + width), 0xFFFFFFFE, np.uint32)
    for k, (s, t) in enumerate(zip(a, b)):
        left[:len(s), k] = s
        right[k, reach:reach + len(t)] = t
    step = np.arange(width, dtype=np.int32)
    far = np.int32(1 << 29)
    table = np.full((len(a), width + 1), far, np.int32)
    table[:, reach:width] = step[:reach + 1]
    end = np.array([len(t) for t in b]) - rows + reach
    found = np.zeros(len(a), bool)
    pair = np.arange(len(a))
    for i in range(1, len(left) + 1):
        best = table[:, :width] + (right[:, i - 1:i - 1 + width] != left[i - 1][:, None])
        np.minimum(best, table[:, 1:] + 1, out=best)
        if i <= reach:
            best[:, :reach - i] = far
            best[:, reach - i] = i
        best -= step
        table[:, :width] = np.minimum.accumulate(best, axis=1) + step
        done = np.flatnonzero(rows == i)
        found[pair[done]] = table[done, end[done]] <= edits[done]
        if i % 32 == 0:
            going = (rows > i) & (table.min(axis=1) <= edits)
            if not going.any():
                break
            if 4 * going.sum() < 3 * len(going):
                table, right, left = table[going], right[going], left[:, going]
                rows, end, edits, pair = rows[going], end[going], edits[going], pair[going]
    return found
