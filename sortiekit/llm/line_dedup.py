"""Remove lines that repeat, exactly or nearly, across a corpus.

The edits allowed between two lines grow with their length: a tenth of the shorter one.

Two lines at most ``edits`` character edits apart share one of edits + 1 segments unchanged.
Lines of a length are cut into that many segments; every line looks up its own segments, and
for the lengths a few characters shorter the substrings that could be such a segment. Lines that
meet are compared with a banded edit distance. The number of such substrings grows with the
square of the edits, so long lines are dealt out by length, and look segments up within a task.
Both ways find every pair.

Only hashes of segments and lines are shuffled, and the text only of long lines and of lines that
meet another. Near copies share many keys; of keys that the same lines share, only one is followed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.long_lines import CHARS_PER_EDIT, near_long_lines
from sortiekit.llm.storage import stored
from sortiekit.operators.joins import broadcast_if_small

MIN_CHARS = 20
# Pairs with a shorter line than this meet in segments.
LONG_CHARS = 60
# The longest line that is within a tenth of such a shorter one.
LONGEST_KEYED = LONG_CHARS - 1 + (LONG_CHARS - 1) // CHARS_PER_EDIT


def deduplicate_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                      edits: int | None = None) -> DataFrame:
    """Keep each line where it occurs first, by document id and then by place.

    A line goes if an earlier one equals it or is at most ``edits`` insertions, deletions or
    substitutions away; by default, a tenth of the characters of the shorter line. Lines of fewer than
    ``min_chars`` characters always stay. Returns all input columns with the new text, and the
    counts ``n_lines`` and ``n_removed``, which replace input columns of those names. Null texts
    stay null and have no lines. Rows that repeat both id and text are one document: they lose
    the same lines. Rows with a null id come first.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    lines = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), key.alias("doc"), F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"))
    lines = lines.withColumn("chars", F.length("line")).where(F.col("chars") >= min_chars)
    # Two hashes name a line; one of 64 bits would collide in a corpus of many billions.
    lines = lines.withColumn("h1", F.xxhash64("line")).withColumn("h2", F.xxhash64(F.lit(1), "line"))
    places = lines.select("h1", "h2", F.struct("id", "doc", "pos").alias("place"))
    repeated = places.groupBy("h1", "h2").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = _near_earlier(lines, edits)
    # Only lines that lose a place are shuffled again.
    marked = repeated.select("h1", "h2", "first", F.lit(False).alias("near")).unionByName(
        near.withColumn("near", F.lit(True)), allowMissingColumns=True)
    marked = marked.groupBy("h1", "h2").agg(F.max("first").alias("first"), F.max("near").alias("near"))
    removed = places.join(marked, ["h1", "h2"]).where(
        F.col("near") | (F.col("place") != F.col("first")))
    removed = removed.groupBy(F.col("place.id").alias("_id"), F.col("place.doc").alias("_doc")).agg(
        F.array_sort(F.collect_set("place.pos")).alias("_removed"))
    # As one column, the input cannot clash with the names used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), key.alias("doc"))
    found = rows.join(removed, rows["id"].eqNullSafe(F.col("_id")) & (rows["doc"] == F.col("_doc")), "left")
    text, gone = F.col("row")[text_col], F.col("_removed")
    split = F.split(text, "\n")
    return found.select(
        *(F.when(gone.isNull(), text).otherwise(_without(split, gone)).alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.when(text.isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).alias("n_removed"))


def _without(lines: Column, gone: Column) -> Column:
    """Lines joined again without those at the ascending places ``gone``: the runs between them."""
    cuts = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    runs = F.transform(F.sequence(F.lit(0), F.size(gone)), lambda k: F.slice(
        lines, F.get(cuts, k) + 2, F.get(cuts, k + 1) - F.get(cuts, k) - 1))
    return F.array_join(F.flatten(runs), "\n")


def segment_keys(line: Column, chars: Column, edits: int) -> Column:
    """Hashes of a line's own segments, and of its substrings that may be a segment of a line
    up to ``edits`` characters shorter.

    Of edits + 1 segments, segment i starts where i - 1 edits to its left or edits + 1 - i to its
    right can have moved it, given the difference in length.
    """
    keys = []
    for shorter in range(edits + 1):
        length = chars - shorter
        size = F.floor(length / (edits + 1)).cast("int")
        for i in range(edits + 1):
            width = size if i < edits else length - size * edits
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                keys.append(F.xxhash64(F.lit(i), length, F.substring(line, size * i + shift + 1, width)))
    return F.array_distinct(F.array(*keys))


def segment_places(chars: int) -> list[tuple[int, int, int, int]]:
    """Where a line of ``chars`` characters may hold a segment of a line as long or shorter that
    is within a tenth of its own length: (edits, segment, start, width), start from 0.

    All lines that allow the same number of edits are cut at the same places.
    """
    places = []
    for edits in range(1, chars // CHARS_PER_EDIT + 1):
        width = edits * CHARS_PER_EDIT // (edits + 1)
        shorter = [n for n in range(edits + 1) if (chars - n) // CHARS_PER_EDIT == edits]
        for i in range(edits + 1):
            shifts = {shift for n in shorter for shift in range(max(-i, n - (edits - i)), min(i, n + edits - i) + 1)}
            places += [(edits, i, width * i + shift, width) for shift in sorted(shifts)]
    return places


def _keys_by_length(lines: DataFrame) -> DataFrame:
    """Rows (h1, key): lines within a tenth of their length share a key, if one is not long."""
    places = lines.sparkSession.createDataFrame(
        [(n, *place) for n in range(CHARS_PER_EDIT, LONGEST_KEYED + 1) for place in segment_places(n)],
        "chars int, edits int, segment int, start int, width int")
    return lines.join(F.broadcast(places), "chars").select("h1", F.xxhash64(
        "edits", "segment", F.substring("line", F.col("start") + 1, F.col("width"))).alias("key"))


def _distinct_texts(lines: DataFrame) -> DataFrame:
    """Each line once, with the first place where it occurs."""
    return lines.groupBy("h1", "h2").agg(F.min(F.struct("id", "doc", "pos")).alias("first"), F.first("line").alias("line"),
                                         F.first("chars").alias("chars"))


def _near_earlier(lines: DataFrame, edits: int | None) -> DataFrame:
    """Lines (h1, h2) that have an earlier, different line within the edit distance."""
    if edits == 0:
        return lines.select("h1", "h2").limit(0)
    if edits is None:
        long = stored(_distinct_texts(lines.where(F.col("chars") >= LONG_CHARS)), "line-long-texts")
        return _near_by_keys(lines, edits).unionByName(near_long_lines(long)).distinct()
    return _near_by_keys(lines, edits)


def _near_by_keys(lines: DataFrame, edits: int | None) -> DataFrame:
    """Lines (h1, h2) near an earlier one with which they share a segment."""
    # One hash is enough to find the texts to compare: lines that share it are all compared.
    if edits is None:
        # Longer lines have no keys, and their texts are not shuffled to find that out.
        lines = lines.where(F.col("chars") <= LONGEST_KEYED)
        keys = _keys_by_length(lines)
        allowed = F.floor(F.least("chars", "chars2") / CHARS_PER_EDIT).cast("int")
    else:
        keys = lines.select("h1", F.explode(segment_keys(F.col("line"), F.col("chars"), edits)).alias("key"))
        allowed = F.lit(edits)
    # These numbers stand for the set of lines that share a key.
    members = [F.min("h1").alias("least"), F.max("h1").alias("most"), F.count(F.lit(1)).alias("n"),
               F.bit_xor("h1").alias("mix"), F.sum(F.pmod("h1", F.lit(1 << 31))).alias("total")]
    shared = keys.groupBy("key").agg(*members).where(F.col("least") != F.col("most"))
    shared = shared.groupBy("least", "most", "n", "mix", "total").agg(F.min("key").alias("key")).select("key")
    meeting = stored(keys.join(shared, "key", "left_semi").distinct(), "line-meeting")
    texts = lines.join(broadcast_if_small(meeting.select("h1").distinct()), "h1", "left_semi")
    texts = stored(_distinct_texts(texts), "line-texts")
    # Dealt out once, for both sides of the comparison.
    rows = meeting.join(texts, "h1").repartition("key")
    other = rows.select(F.col("key").alias("key2"), F.col("first").alias("first2"), F.col("line").alias("line2"),
                        F.col("chars").alias("chars2"))
    # A semi join stops at the first earlier line that is close enough.
    return rows.join(other, (F.col("key") == F.col("key2")) & (F.col("first2") < F.col("first"))
                     & (F.abs(F.col("chars") - F.col("chars2")) <= allowed)
                     & (F.call_function("levenshtein", "line", "line2", allowed) >= 0), "left_semi").select("h1", "h2").distinct()
