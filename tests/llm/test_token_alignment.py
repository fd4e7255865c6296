"""Token alignment against a plain comparison of all token pairs, on small invented texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sortiekit.llm import queries, token_alignment
from sortiekit.llm.token_alignment import align_tokens, group_texts, link_agreement, linked_pairs, overlap_groups
from sortiekit.llm.tokens import default_tokenizer

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made up: accents, scripts and marks that the two tokenizers cut differently.
PIECES = ["the", " ", "  ", "\n", "été", "don't", ".", "...", "1234", "日本語", "😀", "of", " and", "=====", "</s>", "<|endoftext|>",
          "▁", "\x00", "ungewöhnlich", "Ελλάδα", "\t\t"]


def plain_tokens(text, a, b):
    """Token ids with the byte offset of each token's end, or none where bytes differ."""
    wanted = (" " + text).encode()
    encoded = a.encode(" " + text, add_special_tokens=False)
    ids_b, bytes_b = b.encode(text), []
    for i in ids_b:
        piece = b.id_to_piece(i)
        bytes_b.append(bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode())
    if not text or b"".join(bytes_b) != wanted:
        return [], [], [], []
    # One visible character stands for each byte.
    ends_a = np.cumsum([len(t) for t in encoded.tokens]).tolist()
    assert ends_a[-1] == len(wanted)
    return encoded.ids, ends_a, ids_b, np.cumsum([len(c) for c in bytes_b]).tolist()


def plain_groups(text, a, b):
    ids_a, ends_a, ids_b, ends_b = plain_tokens(text, a, b)
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends_a) & set(ends_b)):
        i2, j2 = ends_a.index(cut) + 1, ends_b.index(cut) + 1
        groups.append((ids_a[i:i2], ids_b[j:j2]))
        i, j = i2, j2
    return groups


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choice(PIECES) for _ in range(rng.choice([1, 5, 30, 60]))) for _ in range(150)]
    return [*enumerate(made), (500, None), (501, ""), (502, " "), (503, made[0]), (503, made[1]), (None, "the end"),
            (504, "word " * 30_000)]


@pytest.fixture(scope="module")
def expected(texts):
    a, b = Tokenizer.from_file(default_tokenizer(A)), SentencePieceProcessor(model_file=default_tokenizer(B))
    a.encode_special_tokens = True
    groups = [(i, plain_groups(text or "", a, b)) for i, text in texts]
    links = [Counter((x, y) for left, right in g for x in left for y in right) for _, g in groups]
    counts = Counter(pair for link in links for pair in link)
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    rows = []
    for (i, g), link in zip(groups, links):
        rows.append((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(link.values()),
                     sum(n for (x, y), n in link.items() if counts[x, y] == most[x]),
                     sum(n * counts[pair] for pair, n in link.items()),
                     ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)))
    return rows


@pytest.mark.parametrize("frequent", [0, 40, 500_000])
def test_same_as_plain_comparison(spark, texts, expected, frequent):
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as row", "2 as a", "3 as id")
    aligned = align_tokens(df.repartition(3), default_tokenizer(A), default_tokenizer(B))
    found = aligned.selectExpr("row", "id", "length(a) div 4 n_a", "length(b) div 4 n_b", "length(a_sizes) div 4 n").join(
        link_agreement(aligned, linked_pairs(aligned), frequent), "row").join(group_texts(aligned), "row").drop("row")
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(expected, key=key)


def test_query_result(spark, texts, expected):
    import hashlib

    found = queries.alignment_digests(spark.createDataFrame(texts, "doc_id long, text string").repartition(2))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    assert Counter(tuple(r) for r in found.collect()) == Counter((*r[:-1], digest(r[-1])) for r in expected)


def test_groups_of_long_overlaps():
    a, b = np.array([1, *[2] * 50_000, 1, 3]), np.array([*[2] * 50_000, 2, 3])
    group_a, group_b = overlap_groups(a, b)
    assert group_a.tolist() == [0] * 50_002 + [1] and group_b.tolist() == [0] * 50_001 + [1]


def test_no_rows(spark):
    assert queries.alignment_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_unused_memory_is_given_back(monkeypatch):
    """A worker does not keep the memory of a batch after the step is done with it."""
    given = []
    pool = type("Pool", (), {"release_unused": lambda self: given.append(1)})()
    monkeypatch.setattr(token_alignment.pa, "default_memory_pool", lambda: pool)
    tokens = pa.array([b"\1\0\0\0"] * 2, pa.binary())
    batch = pa.RecordBatch.from_arrays([pa.array([0, 1]), *[tokens] * 4], ["row", "a", "b", "a_sizes", "b_sizes"])
    assert sum(part.num_rows for part in token_alignment._parts(iter([batch] * 3))) == 6
    assert len(given) == 3
