"""Token-id files with one shared compression dictionary and access to single documents.

A shard is a Parquet file of segments. A segment holds some hundred consecutive documents:
their ids, token counts and byte offsets, and ``frames``, in which every document is a
zstandard frame of its own. All frames use one dictionary, trained on serialized token ids
of this corpus and stored beside the shards; each segment names it by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import text_blocks
from sortiekit.llm.examples import first_by_hash
from sortiekit.llm.tokens import corpus_tokenizer
from sortiekit.operators.joins import broadcast_if_small

DICTIONARY_BYTES = 64 << 10
# The dictionary is trained on about this many documents, the first by hash of their id, and
# on this many bytes of each. It affects the size of the files only.
DICTIONARY_DOCUMENTS = 1_000
DICTIONARY_SAMPLE_BYTES = 4 << 10
SEGMENT_TEXT_BYTES = 2 << 20
LEVEL = 3


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, *, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Tokenize whole texts and write them in ascending order of id below ``path``.

    ``end_id`` is appended to every document. A null text is empty; rows without an id come
    first, and rows that repeat an id are all kept. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = rows.where(first_by_hash("id", DICTIONARY_DOCUMENTS, max(docs.count(), 1)))
    dictionary = _train(sample.mapInArrow(_samples(tokenizer), "ids binary"))
    spark = docs.sparkSession
    spark.createDataFrame([(_name(dictionary), dictionary)], "dictionary string, content binary").coalesce(
        1).write.parquet(f"{path}/dictionary")
    id_type = dict(rows.dtypes)["id"]
    schema = (f"part int, segment int, tokens_before long, first_id {id_type}, last_id {id_type}, "
              f"ids array<{id_type}>, n_tokens array<long>, offsets array<int>, dictionary string, frames binary")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    segments = ordered.mapInArrow(_segments(tokenizer, end_id, spark.sparkContext.broadcast(dictionary)), schema)
    segments.write.option("compression", "none").option("parquet.block.size", 32 << 20).parquet(f"{path}/shards")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """All documents of the shards: (id, start, n_tokens, tokens).

    ``start`` counts the tokens of all documents before this one; ``tokens`` holds its ids as
    little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(f"{path}/shards")
    # One row per written file.
    parts = segments.select("part", "tokens_before", F.aggregate(
        "n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n")).groupBy("part").agg(
        F.max(F.col("tokens_before") + F.col("n")).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    placed = segments.join(broadcast_if_small(parts), "part")
    placed = placed.select((F.col("base") + F.col("tokens_before")).alias("start"), "ids", "n_tokens", "offsets",
                           "dictionary", "frames")
    id_type = dict(segments.dtypes)["first_id"]
    return placed.mapInArrow(_unpack(_dictionaries(spark, path)), f"id {id_type}, start long, n_tokens long, tokens binary")


def read_documents(spark: SparkSession, path: str, ids: list) -> DataFrame:
    """Single documents (id, tokens). Only segments that may hold them are read, and only
    their own frames are decompressed."""
    near = F.lit(False)
    for i in ids:
        near |= (F.col("first_id") <= i) & (F.col("last_id") >= i)
    found = spark.read.parquet(f"{path}/shards").where(near).select("dictionary", "frames", F.explode(
        F.arrays_zip("ids", "offsets", F.slice(F.col("offsets"), 2, F.size("offsets")).alias("ends"))).alias("d"))
    frames = found.where(F.col("d.ids").isin(ids)).select(
        F.col("d.ids").alias("id"), "dictionary",
        F.substring("frames", F.col("d.offsets") + 1, F.col("d.ends") - F.col("d.offsets")).alias("frame"))
    known = _dictionaries(spark, path)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = _readers(known)
        for batch in batches:
            tokens = [_widened(readers[d].decompress(f)) for d, f in zip(*(batch.column(k).to_pylist() for k in (1, 2)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary())], ["id", "tokens"])

    return frames.mapInArrow(unpack, f"id {dict(frames.dtypes)['id']}, tokens binary")


def _name(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _dictionaries(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {name: bytes(content) for name, content in spark.read.parquet(f"{path}/dictionary").collect()}


def _readers(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdDecompressor]:
    return {name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            for name, content in dictionaries.items()}


def _serialized(ids: np.ndarray) -> bytes:
    """Two bytes an id where all fit, after a byte that tells the width."""
    narrow = len(ids) == 0 or ids.max() < 1 << 16
    return b"\2" + ids.astype("<u2").tobytes() if narrow else b"\4" + ids.astype("<u4").tobytes()


def _widened(content: bytes) -> bytes:
    return np.frombuffer(content, f"<u{content[0]}", offset=1).astype("<u4").tobytes()


def _samples(tokenizer: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                ids, first = corpus_tokenizer(tokenizer).encode(block)
                yield pa.RecordBatch.from_arrays([pa.array(
                    [_serialized(ids[a:b])[:DICTIONARY_SAMPLE_BYTES] for a, b in zip(first[:-1], first[1:])],
                    pa.binary())], ["ids"])
    return encode


def _train(samples: DataFrame) -> bytes:
    """The shared dictionary; raw samples serve where they are too few to train on."""
    content = [bytes(row[0]) for row in samples.collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, content).as_bytes()
    except zstandard.ZstdError:
        return b"\0" * 8 + b"".join(content)[:DICTIONARY_BYTES]


def _segments(tokenizer: str, end_id: int, dictionary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, segment, before = TaskContext.get().partitionId(), 0, 0
        name = _name(dictionary.value)
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary.value))
        for batch in batches:
            for block in text_blocks(batch.column(1), SEGMENT_TEXT_BYTES):
                ids, first = corpus_tokenizer(tokenizer).encode(block)
                frames = [writer.compress(_serialized(np.append(ids[a:b], np.uint32(end_id))))
                          for a, b in zip(first[:-1], first[1:])]
                docs = batch.column(0).slice(block.first_row, len(block))
                n = np.diff(first) + 1
                offsets = np.cumsum([0, *map(len, frames)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([before], pa.int64()),
                     docs.slice(0, 1), docs.slice(len(docs) - 1), pa.ListArray.from_arrays([0, len(docs)], docs),
                     pa.array([n], pa.list_(pa.int64())), pa.array([offsets], pa.list_(pa.int32())),
                     pa.array([name]), pa.array([b"".join(frames)], pa.binary())],
                    ["part", "segment", "tokens_before", "first_id", "last_id", "ids", "n_tokens", "offsets",
                     "dictionary", "frames"])
                segment, before = segment + 1, before + int(n.sum())
    return encode


def _unpack(dictionaries: dict[str, bytes]):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = _readers(dictionaries)
        for batch in batches:
            for row in range(batch.num_rows):
                start, ids, n, offsets, name, frames = (column[row] for column in batch.columns)
                n, offsets = n.values.to_numpy(), offsets.values.to_numpy()
                reader, frames = readers[name.as_py()], memoryview(frames.as_buffer())
                tokens = [_widened(reader.decompress(frames[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(start.as_py() + np.cumsum(n) - n), pa.array(n), pa.array(tokens, pa.binary())],
                    ["id", "start", "n_tokens", "tokens"])
    return decode
