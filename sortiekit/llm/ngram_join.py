"""Similarity join of texts on their word n-gram sets, with rare-first prefix filtering.

Two texts are linked when the Jaccard similarity of their sets of distinct word n-grams
reaches a threshold. Steps:

1. Count n-grams over the whole corpus in a sketch of fixed size, and order each text's
   n-grams from rare to frequent. Any common order keeps the filters exact; a good one
   keeps them selective.
2. Texts with equal sets are one class from here on. Texts linked with each other must share
   an n-gram of their prefixes, so only prefixes are shuffled.
3. Link each class with the most central class of every prefix n-gram, which joins a large
   group of near copies in a number of comparisons in proportion to its size.
4. Compare all remaining candidates that are still in different components. Pairs inside a
   component cannot change it, so no links are lost and none are enumerated for nothing.

Length, positional and suffix filters discard candidates before the texts are compared. The
suffix filter bounds the number of differing n-grams from below by the bits in which two set
signatures differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import SPACE_SEPARATED, find_words, shingle_sets, text_blocks
from sortiekit.llm.storage import stored
from sortiekit.operators.graph import link_components
from sortiekit.operators.joins import broadcast_if_small

SKETCH_BITS = 20
SLICE = 1 << 12
# Bits of a set's signature, in words of 64: each tells whether an odd number of n-grams fall on it.
SIGNATURE_WORDS = 8
# Long texts fill those bits. Sets of this many n-grams have a second, wide signature.
LONG_SET = 500
WIDE_WORDS = 64
# Up to this many texts on an n-gram, pairs are listed first and signatures fetched for distinct pairs.
# Texts on more frequent ones carry their signature into the join, which then emits few pairs.
FEW_TEXTS = 32

_PROFILE = ("id {id}, n_shingles long, digest binary, centrality double, prefix array<long>, signature array<long>, "
            "wide array<long>")


def ngram_components(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5,
                     percent: int = 80) -> DataFrame:
    """Groups of texts connected by n-gram Jaccard similarity of at least ``percent`` / 100.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text
    with fewer words than ``ngram`` is one n-gram; null texts and texts without words have
    none and are linked with nothing. Returns one row per input row: the id, ``n_shingles``
    (size of its set) and ``component_id`` (smallest id in its group, itself included). Rows
    that repeat an id count as one document; rows without an id have no component. Other
    input columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(texts.dtypes)["id"]
    counts = texts.sparkSession.sparkContext.broadcast(ngram_counts(texts, ngram))
    profiles = stored(texts.mapInArrow(_profiler(ngram, percent, counts), _PROFILE.format(id=id_type)),
                      "ngram-profiles")
    classes = profiles.where((F.col("n_shingles") > 0) & F.col("id").isNotNull()).groupBy("digest").agg(
        F.min("id").alias("class"))
    members = profiles.select("id", "digest", "n_shingles").join(classes, "digest", "left")
    links = _linked_classes(texts, profiles, classes, ngram, percent)
    # A repeated id may stand in several classes, so classes are linked with their members too.
    links = links.unionByName(members.where(F.col("id") != F.col("class")).select(
        F.col("id").alias("a"), F.col("class").alias("b")))
    found = link_components(links)
    return members.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _linked_classes(texts: DataFrame, profiles: DataFrame, classes: DataFrame, ngram: int,
                    percent: int) -> DataFrame:
    """Links (a, b) between classes that suffice to connect all similar ones."""
    first = profiles.join(classes.select(F.col("class").alias("id"), "digest"), ["id", "digest"], "left_semi")
    first = first.dropDuplicates(["id", "digest"])
    grams = first.select("id", F.posexplode("prefix").alias("pos", "gram"))
    # Only n-grams in two or more prefixes can produce a candidate. Most occur in one, so the
    # shuffles over all of them carry little more than the n-gram.
    common = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    shared = stored(grams.join(common, "gram", "left_semi").join(
        first.select("id", "n_shingles", "centrality"), "id"), "ngram-shared")
    hubs = shared.groupBy("gram").agg(F.max_by(
        F.struct("id", "n_shingles", "pos"), F.struct("centrality", "id")).alias("hub"))

    to_hub = shared.join(hubs, "gram").select("id", "n_shingles", "pos", F.col("hub.id").alias("id2"),
                           F.col("hub.n_shingles").alias("n2"), F.col("hub.pos").alias("pos2"))
    to_hub = to_hub.where((F.col("id") != F.col("id2")) & _may_reach("n_shingles", "pos", "n2", "pos2", percent))
    links = stored(_verified(texts, _agreeing(to_hub, profiles, percent), ngram, percent), "ngram-links")

    groups = link_components(links)
    labelled = shared.join(groups, F.col("id") == F.col("node"), "left").select(
        "gram", "id", "n_shingles", "pos", F.coalesce("component", "id").alias("label"))
    # N-grams whose texts are all in one component are done. In the others, the label of the
    # most frequent component needs no comparison with itself.
    per_label = labelled.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = per_label.groupBy("gram").agg(F.count(F.lit(1)).alias("labels"), F.sum("n").alias("texts"), F.max_by(
        "label", F.struct("n", "label")).alias("main")).where("labels > 1").drop("labels")
    open_grams = stored(labelled.join(mixed, "gram"), "ngram-open")
    few = _open_pairs(open_grams.where(F.col("texts") <= FEW_TEXTS), percent)
    many = _open_pairs(open_grams.where(F.col("texts") > FEW_TEXTS).join(
        first.select("id", "signature"), "id"), percent).where(_may_agree("signature", percent))
    ends = ["id", "n_shingles", "id2", "n2"]
    rest = _agreeing(few.select(ends).unionByName(many.select(ends)), profiles, percent)
    return links.unionByName(_verified(texts, rest, ngram, percent))


def _open_pairs(open_grams: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts on one n-gram that are in different components and may be similar."""
    right = open_grams.drop("main", "texts").withColumnRenamed("n_shingles", "n2").withColumnsRenamed(
        {c: f"{c}2" for c in ("id", "pos", "label", "signature")})
    return open_grams.where("label != main").join(right, "gram").where(
        (F.col("label") != F.col("label2")) & ((F.col("label2") == F.col("main")) | (F.col("id") < F.col("id2")))
        & _may_reach("n_shingles", "pos", "n2", "pos2", percent))


def _agreeing(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose signatures, fetched by id, allow them to be similar."""
    pairs = stored(pairs.select("id", "n_shingles", "id2", "n2").distinct(), "ngram-candidates")
    ends = pairs.select("id").union(pairs.select("id2")).distinct()
    signatures = profiles.select("id", "digest", "signature", "wide").join(
        broadcast_if_small(ends), "id", "left_semi").dropDuplicates(["id", "digest"]).drop("digest")
    found = pairs.join(signatures, "id").join(
        signatures.withColumnsRenamed({c: f"{c}2" for c in signatures.columns}), "id2")
    return found.where(_may_agree("signature", percent)).where(
        F.col("wide").isNull() | F.col("wide2").isNull() | _may_agree("wide", percent))


def _may_reach(n1: str, pos1: str, n2: str, pos2: str, percent: int) -> Column:
    """Length filter, and positional filter for a shared n-gram at two prefix positions."""
    a, b, i, j = F.col(n1), F.col(n2), F.col(pos1), F.col(pos2)
    most = F.least(i, j) + 1 + F.least(a - i - 1, b - j - 1)
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * most >= percent * (a + b))


def _may_agree(signature: str, percent: int) -> Column:
    """Suffix filter: whether the signatures allow the sets to be similar."""
    differing = F.aggregate(F.zip_with(signature, f"{signature}2", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("n2"))


def _verified(texts: DataFrame, candidates: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Candidates (id, id2) whose sets are really similar, each compared once."""
    pairs = stored(candidates.select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b")).distinct(),
                   "ngram-pairs")
    id_type = dict(texts.dtypes)["id"]
    schema = f"a {id_type}, b {id_type}"
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    involved = stored(texts.join(ends, "id", "left_semi"), "ngram-texts")
    full = pairs.join(involved.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    full = full.join(involved.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return full.select("a", "b", "text_a", "text_b").mapInArrow(_comparer(ngram, percent), schema)


def ngram_counts(texts: DataFrame, ngram: int) -> np.ndarray:
    """In how many texts the n-grams of each hash bucket occur, over all of ``texts``.

    The table has 2**20 entries whatever the size of the corpus; tasks sum theirs in slices.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sets = list(shingle_sets(find_words(block, SPACE_SEPARATED), ngram))
                buckets = np.concatenate(sets) >> np.uint64(64 - SKETCH_BITS)
                total += np.bincount(buckets.astype(np.int64), minlength=len(total))
        yield _slices({k: total[k * SLICE:(k + 1) * SLICE] for k in range(len(total) // SLICE)
                       if total[k * SLICE:(k + 1) * SLICE].any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[k] = totals.get(k, 0) + _slice_counts(counts.as_buffer())
        yield _slices(totals)

    schema = "slice int, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect()
    table = np.zeros(1 << SKETCH_BITS, np.int64)
    for k, counts in rows:
        table[k * SLICE:(k + 1) * SLICE] = _slice_counts(counts)
    return table


def _slices(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(
        [pa.compress(np.ascontiguousarray(v), "zstd", asbytes=True) for v in totals.values()], pa.binary())], [
            "slice", "counts"])


def _slice_counts(compressed: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 8 * SLICE, "zstd"), np.int64)


def _profiler(ngram: int, percent: int, counts):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = []
                for grams in shingle_sets(find_words(block, SPACE_SEPARATED), ngram):
                    n = len(grams)
                    frequency = table[grams >> np.uint64(64 - SKETCH_BITS)]
                    length = n - -(-percent * n // 100) + 1 if n else 0
                    rows.append((n, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                                 float(frequency.mean()) if n else 0.0, _rarest(grams, frequency, length),
                                 _signature(grams, SIGNATURE_WORDS),
                                 _signature(grams, WIDE_WORDS) if n >= LONG_SET else None))
                n, digest, centrality, prefix, signature, wide = zip(*rows)
                lengths = np.cumsum([0, *map(len, prefix)], dtype=np.int32)
                prefix = pa.ListArray.from_arrays(lengths, np.concatenate(prefix).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, len(block)), pa.array(n, pa.int64()),
                     pa.array(digest, pa.binary()), pa.array(centrality, pa.float64()), prefix,
                     pa.array(signature, pa.list_(pa.int64())), pa.array(wide, pa.list_(pa.int64()))],
                    ["id", "n_shingles", "digest", "centrality", "prefix", "signature", "wide"])
    return profile


def _signature(grams: np.ndarray, words: int) -> np.ndarray:
    """For each of 64 * ``words`` hash buckets a bit: whether an odd number of n-grams fall on it."""
    odd = np.bincount((grams % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _rarest(grams: np.ndarray, frequency: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` n-grams by (frequency, hash)."""
    return grams[np.argsort(frequency, kind="stable")[:length]]


def _comparer(ngram: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for row in range(0, batch.num_rows, 64):
                part = batch.slice(row, 64)
                left, right = ([s for block in text_blocks(part.column(k))
                                for s in shingle_sets(find_words(block, SPACE_SEPARATED), ngram)] for k in (2, 3))
                for x, y in zip(left, right):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    similar.append(100 * common >= percent * (len(x) + len(y) - common) > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(similar, pa.bool_()))
    return compare
