"""Language identification with a string kernel.

Two texts are compared by the character n-grams of one to three bytes that occur in both (the
blended spectrum, as presence or absence), divided by the geometric mean of their n-gram
counts. The kernel is approximated from a set of landmark texts (Nyström), and one ridge
regression per language is solved on it. The kernel is an inner product of presence
vectors, so landmarks and regressions fold into one weight matrix, and a batch of texts is
scored by one matrix product. Long texts are scored in passages, so that the language of most
of the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import Block, text_blocks
from sortiekit.llm.examples import labelled_examples

EXAMPLES_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 0.1
FEATURES = 1 << 14
PASSAGE_BYTES = 2_000
UNDETERMINED = "und"

# Letters in lower case; all other ASCII characters count as a space.
_FOLD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)],
                 dtype=np.uint32)


@dataclass
class LanguageModel:
    """``weights`` has a row for each n-gram bucket and a column for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, block: Block) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 for texts without a letter."""
        scores = np.zeros(len(block))
        lettered = np.array([_has_letter(block.data[a:b]) for a, b in zip(block.offsets[:-1], block.offsets[1:])], bool)
        if not self.languages:
            return [UNDETERMINED] * len(block), scores
        passages, text = _passages(block)
        fit = np.zeros((len(block), len(self.languages)))
        for first in range(0, len(passages), 256):
            last = min(first + 256, len(passages))
            present = presence(passages, first, last)
            size = np.sqrt(np.maximum(present.sum(axis=1), 1))[:, None]
            weight = np.diff(passages.offsets[first:last + 1])[:, None]
            np.add.at(fit, text[first:last], np.maximum(present @ self.weights / size, 1e-6) * weight)
        total = np.maximum(fit.sum(axis=1), 1e-9)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(fit.argmax(axis=1), lettered)]
        return names, np.where(lettered, fit.max(axis=1) / total, 0.0)


def _passages(block: Block) -> tuple[Block, np.ndarray]:
    """The texts cut into passages of at most PASSAGE_BYTES, and the text of each passage."""
    lengths = np.diff(block.offsets)
    count = -(-lengths // PASSAGE_BYTES)
    text = np.repeat(np.arange(len(block)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    starts = block.offsets[text] + nth * PASSAGE_BYTES
    return Block(0, block.data, np.append(starts, block.offsets[-1])), text


def _has_letter(data: np.ndarray) -> bool:
    folded = _FOLD[data]
    if ((folded >= 97) & (folded <= 122)).any():
        return True
    return bool((data > 127).any()) and any(c.isalpha() for c in data.tobytes().decode("utf-8", "replace"))


def presence(block: Block, first: int, last: int) -> np.ndarray:
    """Which n-gram buckets occur in each of the texts ``first`` to ``last``, as 0 or 1."""
    out = np.zeros((last - first) * FEATURES, np.uint8)
    begin, end = block.offsets[first], block.offsets[last]
    codes = _FOLD[block.data[begin:end]]
    row = np.repeat(np.arange(last - first) * FEATURES, np.diff(block.offsets[first:last + 1]))
    gram = np.zeros(len(codes), np.uint32)
    for n in range(3):
        if len(codes) <= n:
            break
        gram = (gram[:len(codes) - n] << np.uint32(8)) | codes[n:]
        inside = row[n:] == row[:len(row) - n]
        bucket = ((gram + np.uint32(n << 28)) * np.uint32(0x9E3779B1)) >> np.uint32(18)
        out[(row[n:] + bucket)[inside]] = 1
    return out.reshape(last - first, FEATURES).astype(np.float32)


def fit_language_model(texts: DataFrame, labels: DataFrame) -> LanguageModel:
    """Learn from (id, text) and (id, label): at most 300 texts of each language."""
    table = labelled_examples(texts, labels, EXAMPLES_PER_LANGUAGE)
    names = np.array(table.column("label").to_pylist(), dtype=object)
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    blocks = text_blocks(table.column("text").combine_chunks(), PASSAGE_BYTES * 256)
    grams = np.concatenate([presence(b, 0, len(b)).astype(bool) for b in blocks])
    keep = grams.any(axis=1)
    grams, names = grams[keep], names[keep]
    landmarks = np.concatenate([np.flatnonzero(names == n)[:LANDMARKS_PER_LANGUAGE] for n in languages])
    base = _unit(grams[landmarks])
    kernel = np.concatenate([_unit(grams[k:k + 128]) @ base.T for k in range(0, len(grams), 128)]).astype(float)
    targets = (names[:, None] == np.array(languages, dtype=object)[None, :]).astype(float)
    weight = 1.0 / targets.sum(axis=0)[targets.argmax(axis=1)]  # each language counts the same
    small = kernel[landmarks]
    left = kernel.T @ (kernel * weight[:, None]) + RIDGE / len(landmarks) * small + 1e-8 * np.eye(len(small))
    solved = np.linalg.solve(left, kernel.T @ (targets * weight[:, None]))
    return LanguageModel(languages, (base.T @ solved).astype(np.float32))


def _unit(grams: np.ndarray) -> np.ndarray:
    grams = grams.astype(np.float32)
    return grams / np.sqrt(np.maximum(grams.sum(axis=1, keepdims=True), 1))


def identify_language(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Language of every whole text: the id, ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                names, scores = shared.value.predict(block)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), pa.array(
                    names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    schema = f"id {dict(rows.dtypes)['id']}, lang_pred string, score double"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)
