"""Exact duplicates of whole texts, found by exchanging compressed fingerprints.

1. Every text gets a digest. Tasks send the sorted fingerprints of their texts, coded as
   Golomb-Rice gaps, to the owner of each range of fingerprints.
2. Owners answer with a bitmap that marks where a fingerprint came twice. The bitmaps of all
   owners together have a fixed size and go to every task.
3. Only texts on a marked place are shuffled, once per task and text, and compared byte by byte.

A mark can also catch a text without a duplicate; it then stays alone in the comparison.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import fold_case, text_blocks
from sortiekit.llm.storage import stored

# Bits of all bitmaps together: 16 MB.
PLACE_BITS = 27
# There are as many owners, a power of two, as leave each about this many fingerprints.
OWNED = 1 << 20
LEAST_OWNERS = 32
FINGERPRINT_BITS = 56
# A task sends its fingerprints when it holds this many.
SENT_AT_ONCE = 1 << 20
# Groups with more than one in so many rows are joined by broadcast; no more than this many exist.
LARGE_GROUPS = 10_000


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of texts that are equal once A-Z are in lower case; of each, the largest id stays.

    Null counts as the empty text. Returns one row per input row: ``id``, ``keep_id`` (the id
    that stays), ``group_size`` (rows with this text), ``kept`` and ``digest`` (SHA-256 of the
    lower-cased text). Rows that repeat both id and text are kept or dropped together; rows
    without an id stay only where no row with an id has their text. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(texts.dtypes)["id"]
    digests = stored(texts.mapInArrow(_digests, f"id {id_type}, digest binary"), "text-digests")
    rows = digests.count()
    marked = texts.sparkSession.sparkContext.broadcast(duplicate_places(digests, rows))
    suspects = texts.mapInArrow(_suspects(marked), f"id {id_type}, text binary")
    groups = stored(suspects.groupBy("text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where(
        "group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"), "text-groups")

    large = F.col("group_size") * LARGE_GROUPS > rows
    found = digests.join(F.broadcast(groups.where(large)), "digest", "left")
    others = found.where(F.col("group_size").isNull()).select("id", "digest").join(groups.where(~large), "digest", "left")
    found = found.where(F.col("group_size").isNotNull()).unionByName(others)
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select("id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("id")).alias("kept"), "digest")


def duplicate_places(digests: DataFrame, rows: int) -> np.ndarray:
    """The bitmap of places at which two of so many digests have the same fingerprint."""
    owner_bits = (max(rows // OWNED, LEAST_OWNERS) - 1).bit_length()
    sent = digests.select("digest").mapInArrow(_sender(owner_bits), "owner int, repeated boolean, coded binary")
    answers = sent.groupBy("owner").applyInArrow(_answerer(owner_bits), "owner int, bitmap binary").collect()
    places = np.zeros(1 << PLACE_BITS >> 3, np.uint8)
    share = len(places) >> owner_bits
    for owner, bitmap in answers:
        places[owner * share:(owner + 1) * share] = np.frombuffer(pa.decompress(bytes(bitmap), share, "zstd"), np.uint8)
    return places


def encode_gaps(values: np.ndarray) -> bytes:
    """Golomb-Rice code of ascending distinct integers: quotients in unary, then remainders."""
    n = len(values)
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = max((int(values[-1]) // n).bit_length() - 1, 0) if n else 0
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + n, np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    low = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)[:, 64 - width:]
    return struct.pack("<IIB", n, len(unary), width) + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def decode_gaps(coded: bytes) -> np.ndarray:
    """The integers of :func:`encode_gaps`."""
    n, size, width = struct.unpack_from("<IIB", coded)
    content = np.frombuffer(coded, np.uint8, offset=9)
    cut = -(-size // 8)
    quotients = np.diff(np.flatnonzero(np.unpackbits(content[:cut], count=size)), prepend=-1) - 1
    low = np.zeros((n, 64), np.uint8)
    low[:, 64 - width:] = np.unpackbits(content[cut:], count=n * width).reshape(n, width)
    gaps = np.packbits(low, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + gaps, dtype=np.uint64)


def _fingerprints(digests: list[bytes]) -> np.ndarray:
    first = np.frombuffer(b"".join(d[:8] for d in digests), ">u8").astype(np.uint64)
    return first >> np.uint64(64 - FINGERPRINT_BITS)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _folded(batches):
        found = [hashlib.sha256(text).digest() for text in texts]
        yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary())], ["id", "digest"])


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[memoryview]]]:
    """Ids and lower-cased texts, in blocks of bounded size."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            content = memoryview(fold_case(block.data))
            yield batch.column(0).slice(block.first_row, len(block)), [
                content[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:])]


def _sender(owner_bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(_fingerprints(batch.column(0).to_pylist()))
            if sum(map(len, held)) >= SENT_AT_ONCE:
                yield from _messages(np.concatenate(held), owner_bits)
                held = []
        if held:
            yield from _messages(np.concatenate(held), owner_bits)
    return send


def _messages(fingerprints: np.ndarray, owner_bits: int) -> Iterator[pa.RecordBatch]:
    """Distinct fingerprints to each owner, those that came twice apart from the others."""
    found, times = np.unique(fingerprints, return_counts=True)
    shift = np.uint64(FINGERPRINT_BITS - owner_bits)
    rows = []
    for repeated in (False, True):
        values = found[(times > 1) == repeated]
        owners = (values >> shift).astype(np.int64)
        bounds = np.searchsorted(owners, np.arange((1 << owner_bits) + 1))
        rows += [(owner, repeated, encode_gaps(values[a:b] & ((np.uint64(1) << shift) - np.uint64(1))))
                 for owner, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    if rows:
        owner, repeated, coded = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int32()), pa.array(repeated), pa.array(coded, pa.binary())],
                                         ["owner", "repeated", "coded"])


def _answerer(owner_bits: int):
    def answer(sent: pa.Table) -> pa.Table:
        """An owner's part of the bitmap, from all messages to it."""
        values = [decode_gaps(coded) for coded in sent["coded"].to_pylist()]
        twice = [v for v, repeated in zip(values, sent["repeated"].to_pylist()) if repeated]
        found, times = np.unique(np.concatenate(values), return_counts=True)
        twice = np.concatenate([found[times > 1], *twice])
        places = np.zeros(1 << (PLACE_BITS - owner_bits), np.uint8)
        places[(twice >> np.uint64(FINGERPRINT_BITS - PLACE_BITS)).astype(np.int64)] = 1
        return pa.table({"owner": sent["owner"][:1], "bitmap": pa.array(
            [pa.compress(np.packbits(places), "zstd", asbytes=True)], pa.binary())})
    return answer


def _suspects(marked):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _folded(batches):
            places = _fingerprints([hashlib.sha256(t).digest() for t in texts]) >> np.uint64(FINGERPRINT_BITS - PLACE_BITS)
            places = places.astype(np.int64)
            chosen = np.flatnonzero(marked.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(chosen)), pa.array([texts[k] for k in chosen], pa.binary())], ["id", "text"])
    return choose
