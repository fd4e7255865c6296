"""Near-duplicate vectors by sorted projection passes.

Each pass hashes every vector with its own random hyperplanes, orders the vectors
lexicographically by the concatenated hash bits, and compares each with a bounded window of
neighbours. Similar vectors share long hash prefixes and so stand close together in some
pass. The verified pairs of all passes are united into components. The number of passes and
the window follow from the wanted recall and from how densely the vectors lie: where many are
moderately alike, a pair must share more hash bits to stand within a window.

Links are then counted exactly inside each component, block by block, so large groups of
copies are complete although no window could hold them and no list of pairs is made.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.storage import stored
from sortiekit.operators.graph import link_components

HASH_BITS = 63
# Each vector is compared with this many neighbours on either side at least.
WINDOW = 128
# Where that takes more than MANY_PASSES, the window is widened up to WIDEST_WINDOW.
MANY_PASSES = 48
WIDEST_WINDOW = 1_024
# The density is measured in this many passes.
MEASURED_PASSES = 2
# Expected share of isolated pairs, just at the threshold, that some pass brings together.
RECALL = 0.995
# Passes that are sorted in one shuffle.
PASSES_AT_ONCE = 8
COUNT_BLOCK = 1_024


def near_duplicates(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is ``threshold`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (whether
    it is that id). Vectors that are null, empty or zero, or hold a null, infinite or NaN
    component, link with nothing, nor do vectors of different lengths. Ids should be unique;
    a row without an id stays alone. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    id_type = dict(rows.dtypes)["id"]
    unit = stored(rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).mapInArrow(
        _unit_vectors, f"id {id_type}, size int, v binary"), "unit-vectors")

    def ordered(numbers: range) -> DataFrame:
        hashed = unit.mapInArrow(_hasher(numbers), f"pass int, size int, hash long, id {id_type}, v binary")
        return hashed.repartitionByRange("pass", "size", "hash").sortWithinPartitions("pass", "size", "hash")
    window, passes = WINDOW, passes_needed(unit.count(), threshold)
    if passes:
        measured = ordered(range(MEASURED_PASSES)).mapInArrow(_shared_bits(threshold), "window int, bits int, n long")
        crowded = measured.groupBy("window", "bits").agg(F.sum("n").alias("n")).collect()
        for window in _windows():
            dense = passes_for_density({r.bits: r.n for r in crowded if r.window == window}, threshold)
            if dense <= MANY_PASSES:
                break
        passes = max(passes, dense)
    links = None
    for first in range(0, passes, PASSES_AT_ONCE):
        numbers = range(first, min(first + PASSES_AT_ONCE, passes))
        found = ordered(numbers).mapInArrow(_window_links(threshold, window), f"a {id_type}, b {id_type}").distinct()
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = vectors.sparkSession.createDataFrame([], f"a {id_type}, b {id_type}")
    groups = stored(link_components(links), "vector-groups")
    counts = _count_links(unit, groups, threshold, id_type)
    found = rows.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left").join(counts, "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def passes_needed(count: int, threshold: float) -> int:
    """Passes after which a pair at the threshold has met in a window with probability RECALL.

    One hash bit agrees with probability 1 - angle / pi. The pair meets when as many leading
    bits agree as leave about a window of the other vectors.
    """
    if count < 2:
        return 0
    agree = 1 - math.acos(min(1.0, threshold)) / math.pi
    meets = agree ** max(0.0, math.log2(count / WINDOW))
    return 1 if meets >= RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - meets))


def passes_for_density(crowded: dict[int, int], threshold: float) -> int:
    """Passes after which RECALL of the pairs at the threshold have met, if ``crowded`` says how
    many vectors share so many leading hash bits with an unlike one a window away."""
    bits, n = np.array(list(crowded), float), np.array(list(crowded.values()), float)
    # One bit more tells such a vector from those beyond the window.
    apart = 1 - (1 - math.acos(min(1.0, threshold)) / math.pi) ** (bits + 1)

    def enough(passes: int) -> bool:
        return (n * apart ** passes).sum() <= (1 - RECALL) * n.sum()
    most = 1
    while not enough(most):
        most *= 2
    return bisect.bisect_left(range(most + 1), True, lo=1, key=enough)


def _windows() -> list[int]:
    return [WINDOW << k for k in range((WIDEST_WINDOW // WINDOW).bit_length())]


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, out, sizes = [], [], []
        for i, v in enumerate(batch.column(1)):
            if v.values.null_count or not len(v.values):
                continue
            x = v.values.to_numpy()
            with np.errstate(over="ignore", invalid="ignore"):
                largest = np.abs(x).max()
                if np.isfinite(x).all() and largest > 0:
                    x = x / largest  # squares of very large or small components stay in range
                    ids.append(i)
                    out.append((x / np.sqrt(x @ x)).tobytes())
                    sizes.append(len(x))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), pa.array(sizes, pa.int32()),
                                          pa.array(out, pa.binary())], ["id", "size", "v"])


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors of one length, as rows."""
    return np.frombuffer(b"".join(column.to_pylist())).reshape(len(column), -1)


def _hasher(passes: range):
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)
        for batch in batches:
            for size in pc.unique(batch.column(1)).to_pylist():
                part = batch.filter(pc.equal(batch.column(1), size))
                x = _matrix(part.column(2))
                for number in passes:
                    planes = np.random.default_rng([number, size]).normal(size=(size, HASH_BITS))
                    code = ((x @ planes > 0) * weights).sum(axis=1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(x), number, np.int32)), part.column(1), pa.array(code), part.column(0),
                         part.column(2)], ["pass", "size", "hash", "id", "v"])
    return hash_vectors


def _shared_bits(threshold: float):
    """For every window, how many ordered vectors share how many leading hash bits with the one a
    window further on. Copies do not count: a window full of them is already linked."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            both = now if before is None else pa.concat_tables([before, now]).combine_chunks()
            old = both.num_rows - now.num_rows
            before = both.slice(max(0, both.num_rows - WIDEST_WINDOW))
            number, size, code = (both[c].to_numpy() for c in ("pass", "size", "hash"))
            for window in _windows():
                right = np.arange(max(old, window), both.num_rows)
                right = right[(number[right] == number[right - window]) & (size[right] == size[right - window])]
                counts = np.zeros(HASH_BITS + 1, np.int64)
                for length in np.unique(size[right]):
                    at = right[size[right] == length]
                    x, y = (_matrix(both["v"].take(pa.array(i))) for i in (at - window, at))
                    at = at[np.einsum("ij,ij->i", x, y) < threshold]
                    shared = HASH_BITS - np.frexp((code[at] ^ code[at - window]).astype(float))[1]
                    counts += np.bincount(np.maximum(shared, 0), minlength=HASH_BITS + 1)
                bits = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bits), window, np.int32)), pa.array(
                    bits.astype(np.int32)), pa.array(counts[bits])], ["window", "bits", "n"])
    return measure


def _window_links(threshold: float, window: int):
    """Compare each run of ``window`` ordered vectors with itself and as many before it, and link
    every vector with the first one of its group among them."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, window):
                now = pa.Table.from_batches([batch.slice(at, window)])
                both = now if before is None else pa.concat_tables([before, now]).combine_chunks()
                before = both.slice(max(0, both.num_rows - window))
                keys = both.select(["pass", "size"]).group_by(["pass", "size"]).aggregate([])
                for number, size in zip(keys["pass"].to_pylist(), keys["size"].to_pylist()):
                    part = both.filter(pc.and_(pc.equal(both["pass"], number), pc.equal(both["size"], size)))
                    x = _matrix(part["v"])
                    linked = x @ x.T >= threshold
                    group = first_members(linked)
                    rows = np.flatnonzero(group != np.arange(len(group)))
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].combine_chunks().take(pa.array(i)) for i in (rows, group[rows])], ["a", "b"])
    return link


def first_members(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected group."""
    group = np.arange(len(linked))
    busy = np.flatnonzero(linked.sum(axis=1) > 1)
    links = linked[np.ix_(busy, busy)] | np.eye(len(busy), dtype=bool)
    while len(busy):
        least = np.where(links, group[busy][None, :], len(linked)).min(axis=1)
        if (least == group[busy]).all():
            break
        group[busy] = least
    return group


def _count_links(unit: DataFrame, groups: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """Direct links of every vector of a component. Components are cut into blocks by hash of
    the id; each vector is sent once for every block of its component."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    members = unit.join(groups, F.col("id") == F.col("node")).join(sizes, "component").withColumn(
        "blocks", F.ceil(F.col("n") / COUNT_BLOCK).cast("int"))
    members = stored(members.select("component", "id", "size", "v", "blocks", F.pmod(
        F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")), "vector-members")
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # A task holds one pair of blocks at a time, whatever the size of the component.
    pairs = pairs.select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                         "block", "id", "size", "v")

    def count(key: tuple, table: pa.Table) -> pa.Table:
        _, i, j = (k.as_py() for k in key)
        ids, links = [], []
        for size in pc.unique(table["size"]).to_pylist():
            part = table.filter(pc.equal(table["size"], size))
            x, block = _matrix(part["v"]), part["block"].to_numpy()
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            linked = x[left] @ x[right].T >= threshold
            names = part["id"].combine_chunks()
            ids.append(names.take(pa.array(left)))
            links.append(linked.sum(axis=1) - (np.diagonal(linked) if i == j else 0))
            if i != j:
                ids.append(names.take(pa.array(right)))
                links.append(linked.sum(axis=0))
        return pa.table({"id": pa.concat_arrays(ids), "n": np.concatenate(links).astype(np.int64)})

    counted = pairs.groupBy("component", "i", "j").applyInArrow(count, f"id {id_type}, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n_links"))
