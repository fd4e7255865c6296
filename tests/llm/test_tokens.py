"""Token ids, token files and packing, on small invented texts with odd characters."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sortiekit.llm.bytetext import text_blocks
from sortiekit.llm.packing import pack_documents, place
from sortiekit.llm.token_shards import read_documents, read_token_shards, write_token_shards
from sortiekit.llm.tokens import CorpusTokenizer, PieceTokenizer, default_tokenizer

# Made up to meet every cutting rule: contractions, accents, odd white space, marks.
PIECES = ["the", "The", " ", "  ", "\n", "\t", " \n", "é", "ÉTÉ", "ß", "don't", "'s", "we'll", ".", ",", "...", "!?", "a.b", "12",
          "3,5", " ", " ", "́", "日本", "İ", "ª", "º", "×", "÷", "…", "“x”", "-", "_", "<|endoftext|>", "ﬁ",
          "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", "</s>", "▁", "\x00", "​", "😀", "of", "and", "Ångström", ";̸", "\x1c", "\x85", "K"]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_whole_texts(name, special_as_text):
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(4000)]
    texts += ["", None, " ", "a", "x" * 5000, " word" * 3000]
    plain = Tokenizer.from_file(default_tokenizer(name))
    if special_as_text:
        plain.encode_special_tokens = True
    ours = CorpusTokenizer(default_tokenizer(name), special_as_text)
    for block in text_blocks(pa.array(texts), 10_000):
        ids, first = ours.encode(block)
        for k, (a, b) in enumerate(zip(first[:-1], first[1:]), block.first_row):
            assert ids[a:b].tolist() == plain.encode(texts[k] or "", add_special_tokens=False).ids, repr(texts[k])


def test_same_pieces_as_whole_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 40))) for _ in range(4000)]
    texts += [" ", "  ", "a ", "a  ", " a", "x" * 5000, " word" * 3000]
    path = default_tokenizer("piece_bpe_32k.model")
    plain, ours = SentencePieceProcessor(model_file=path), PieceTokenizer(path)
    for block in text_blocks(pa.array([" " + t for t in texts]), 10_000):
        ids, first = ours.encode(block)
        for k, (a, b) in enumerate(zip(first[:-1], first[1:]), block.first_row):
            assert ids[a:b].tolist() == plain.encode(texts[k]), repr(texts[k])


def invented(n):
    rng = random.Random(2)
    return [(k * 7 % 1009, " ".join(rng.choice(PIECES) for _ in range(rng.choice([0, 3, 50, 900])))) for k in range(n)] + [
        (5000, None), (5001, "")]


def test_token_files(spark, scratch):
    rows = invented(200)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as id", "1 as part").repartition(4)
    path = f"{scratch}/tokens"
    tokenizer = default_tokenizer("byte_bpe_50k.json")
    write_token_shards(df, path, tokenizer, 2)
    plain = Tokenizer.from_file(tokenizer)
    expected, start = [], 0
    for i, text in sorted(rows):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((i, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in read_token_shards(spark, path).collect()) == expected
    some = {r.id: bytes(r.tokens) for r in read_documents(spark, path, [0, 7, 5000]).collect()}
    assert some == {i: t for i, _, _, t in expected if i in (0, 7, 5000)}


def test_no_token_files(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    write_token_shards(df, f"{scratch}/none", default_tokenizer("byte_bpe_50k.json"), 2)
    assert read_token_shards(spark, f"{scratch}/none").collect() == []


def test_packing_keeps_every_token(spark):
    rows = invented(300)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    tokenizer = default_tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(tokenizer)
    docs, sequences = {}, {}
    for r in pack_documents(df, tokenizer, 1, length=256).collect():
        assert len(r.tokens) == 4 * r.length
        docs.setdefault(r.doc_id, []).append((r.start, bytes(r.tokens), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(docs) == len(rows)
    for i, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(docs[i])
        assert zlib.crc32(b"".join(p[1] for p in pieces)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert {p[2] for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 256


@pytest.mark.parametrize("sizes", [[1], [2048], [1100] * 500, [700] * 900 + [3], list(range(1, 6000, 7)), [2047, 1]])
def test_little_padding(sizes):
    doc, start, size, sequence, offset = place(np.array(sizes), 2048)
    assert np.bincount(doc, size).tolist() == sizes
    assert len(set(sequence.tolist())) == -(-sum(sizes) // 2048)
    assert (np.bincount(sequence, size) <= 2048).all()
