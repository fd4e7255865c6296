"""Toxicity scores from a convolutional text classifier.

Words and their first letters are hashed to embeddings, so that inflected forms share one;
filters over one, two and three consecutive words slide over the whole text, and the strongest
response of each filter is weighed. The network is small, so each task trains a copy with numpy on
its share of the texts, and the copies are averaged. Decision thresholds are calibrated for each language, where
the language is itself predicted from the text, and scores are shifted so that every
language's threshold lies at the same score.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.bytetext import ALPHANUMERIC, Words, find_words, text_blocks
from sortiekit.llm.language_id import LanguageModel
from sortiekit.llm.storage import stored
from sortiekit.operators.joins import possible_matches

# Texts of about so many characters train one copy of the network.
PART_CHARS = 32_000_000
# Parameter changes are summed in units of 1 / CHANGE_UNITS, logits counted in steps of 1 / LOGIT_STEPS.
CHANGE_UNITS, LOGIT_STEPS = 1 << 24, 200
WORD_BITS = 17
# A word's vector is the sum of those of the word and of its first so many bytes.
PREFIXES = (None, 4, 6)
EMBEDDING = 16
FILTERS = 16
WIDTHS = (1, 2, 3)
# Every text is learnt from once at least, and up to three times where there are fewer than this.
EPOCHS, ENOUGH_TEXTS = 3, 12_000
BATCH = 32
LEARNING_RATE = 0.01
# Scores at or above this mean toxic, in every language.
THRESHOLD = 0.3
_LOGIT = float(np.log(THRESHOLD / (1 - THRESHOLD)))


@dataclass
class Corpus:
    """A row of embedding ids for each word; text d has the words first[d] to first[d + 1]."""

    words: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Corpus:
        parts, first = [np.zeros((0, len(PREFIXES)), np.int32)], [0]
        for block in text_blocks(texts):
            words = find_words(block, ALPHANUMERIC)
            parts.append(word_ids(words))
            first += (words.first[1:] + first[-1]).tolist()
        return cls(np.concatenate(parts), np.array(first))

    def take(self, texts: np.ndarray) -> Corpus:
        lengths = np.diff(self.first)[texts]
        first = np.append(0, np.cumsum(lengths))
        return Corpus(self.words[np.repeat(self.first[texts] - first[:-1], lengths) + np.arange(first[-1])], first)


def word_ids(words: Words) -> np.ndarray:
    """Embedding ids of each word: its own, and those of its prefixes."""
    ids = [(words.hashes(length) >> np.uint64(64 - WORD_BITS)).astype(np.int32) for length in PREFIXES]
    # A short word equals its prefix; other bits keep their embeddings apart.
    return np.stack([i ^ (k * 0x9E37) for k, i in enumerate(ids)], axis=1)


@dataclass
class ToxicityModel:
    """The network's parameters, and the logit threshold of each language."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    output_bias: np.ndarray
    languages: LanguageModel
    thresholds: dict[str, float]

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.output, self.output_bias, *self.filters.values(), *self.biases.values()]

    def rows(self) -> np.ndarray:
        """All parameters in rows as wide as an embedding."""
        flat = np.concatenate([p.ravel() for p in self.parameters()])
        return np.append(flat, np.zeros(-len(flat) % EMBEDDING, np.float32)).reshape(-1, EMBEDDING)

    def set_rows(self, rows: np.ndarray) -> None:
        flat, at = rows.ravel(), 0
        for p in self.parameters():
            p[...] = flat[at:at + p.size].reshape(p.shape)
            at += p.size

    def pooled(self, corpus: Corpus, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each text (0 at least), and if asked for the
        place of its first word, -1 where no response is above 0."""
        n, count = len(corpus.words), len(corpus.first) - 1
        best = np.zeros((count, len(WIDTHS) * FILTERS), np.float32)
        where = np.full(best.shape, -1)
        vectors = self.embedding[corpus.words].sum(axis=1)
        for slot, k in enumerate(WIDTHS):
            texts = np.flatnonzero(np.diff(corpus.first) >= k)
            if not len(texts):
                continue
            response = vectors[:n - k + 1] @ self.filters[k][0] + self.biases[k]
            for j in range(1, k):
                response += vectors[j:n - k + 1 + j] @ self.filters[k][j]
            for j in range(1, k):  # windows that reach into the next text
                ends = corpus.first[1:] - j
                response[ends[(ends >= 0) & (ends < len(response))]] = -np.inf
            top = np.maximum.reduceat(response, corpus.first[texts], axis=0)
            columns = slice(slot * FILTERS, (slot + 1) * FILTERS)
            best[texts, columns] = np.maximum(top, 0)
            if places:
                owner = np.repeat(np.arange(len(texts)), np.diff(np.append(corpus.first[texts], len(response))))
                row, column = np.nonzero(response == top[owner])
                place = np.full(top.shape, -1)
                place[owner[row], column] = row
                where[texts, columns] = np.where(top > 0, place, -1)
        return best, where

    def logits(self, corpus: Corpus) -> np.ndarray:
        return self.pooled(corpus)[0] @ self.output + self.output_bias[0]


def fit_toxicity_model(texts: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Learn from all texts of (id, text) that (id, label) labels 0 or 1.

    The texts are dealt into parts of bounded size. Each part trains the same starting network, and
    the changes are averaged. A fifth of the texts is kept from training to calibrate the thresholds.
    """
    known = labels.where("label in (0, 1)").select(
        F.col("id").try_cast(dict(texts.dtypes)["id"]).alias("id"), F.col("label").cast("int").alias("label"))
    # Texts meet their labels once. Those without one are not shuffled, and labels not sent to every task.
    found = possible_matches(texts.select("id", "text").where(F.col("text").isNotNull()), known, "id")
    examples = stored(found.join(known.hint("merge"), "id").select(
        "text", "label", F.xxhash64("id").alias("mix")), "toxicity-examples")
    held = F.pmod("mix", F.lit(5)) == 0
    training = examples.where(~held)
    n, toxic, chars = training.agg(F.count(F.lit(1)), F.sum("label"), F.sum(F.length("text"))).first()
    share = toxic / n if n else 0.5
    model = _start(training, share, languages)
    if toxic and toxic < n:
        _train_in_parts(model, training, share, -(-chars // PART_CHARS))
        model.thresholds = _calibrated(_held_scores(model, examples.where(held)))
    return model


def _start(training: DataFrame, share: float, languages: LanguageModel) -> ToxicityModel:
    """Random parameters, but for one embedding coordinate: how much more often than not a
    word stands in toxic texts."""
    rng = np.random.default_rng(2)
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    embedding = normal(0.1, 1 << WORD_BITS, EMBEDDING)
    found = training.select("text", "label").mapInArrow(_texts_with_word, "word int, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
    count = np.zeros((2, 1 << WORD_BITS))
    count[:, found["word"].to_numpy()] = found["toxic"].to_numpy(), found["clean"].to_numpy()
    share = float(np.clip(share, 0.01, 0.99))
    odds = np.log((count[0] + 2 * share) / (count[1] + 2 * (1 - share)) * (1 - share) / share)
    embedding[:, 0] = np.where(count[0] + count[1] >= 3, odds / len(PREFIXES), 0)
    return ToxicityModel(embedding, {k: normal(0.2, k, EMBEDDING, FILTERS) for k in WIDTHS},
                         {k: np.zeros(FILTERS, np.float32) for k in WIDTHS}, normal(0.1, len(WIDTHS) * FILTERS),
                         np.zeros(1, np.float32), languages, {"": 0.0})


def _texts_with_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each embedding id occurs."""
    count = np.zeros((2, 1 << WORD_BITS), np.int64)
    for batch in batches:
        label = batch.column(1).to_numpy()
        for block in text_blocks(batch.column(0), 1 << 19):
            words = find_words(block, ALPHANUMERIC)
            owner = np.repeat(np.arange(len(block)), np.diff(words.first))
            seen = np.unique(owner[:, None] * (1 << WORD_BITS) + word_ids(words))
            toxic = label[block.first_row + (seen >> WORD_BITS)] == 1
            for side, rows in enumerate((toxic, ~toxic)):
                count[side] += np.bincount(seen[rows] & ((1 << WORD_BITS) - 1), minlength=1 << WORD_BITS)
    word = np.flatnonzero(count.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int32)), *(pa.array(c[word]) for c in count)], ["word", "toxic", "clean"])


def _train_in_parts(model: ToxicityModel, training: DataFrame, share: float, parts: int) -> None:
    """Train the model on each part of the texts, and add the mean change of each parameter.

    A row of an embedding changes by the mean over the parts that hold its words. Changes are
    summed as whole numbers, so that the order of the parts does not matter.
    """
    shared = training.sparkSession.sparkContext.broadcast(model)
    columns = [f"c{k}" for k in range(EMBEDDING)]

    def change(table: pa.Table) -> pa.Table:
        table = table.sort_by([("mix", "ascending"), ("text", "ascending")])
        local = copy.deepcopy(shared.value)
        _train(local, Corpus.of(table["text"].combine_chunks()), table["label"].to_numpy().astype(np.float32), share)
        moved = np.rint((local.rows() - shared.value.rows()) * CHANGE_UNITS).astype(np.int32)
        row = np.flatnonzero(moved.any(axis=1))
        return pa.table([row.astype(np.int32), *moved[row].T], ["row", *columns])

    dealt = training.withColumn("part", F.pmod(F.floor(F.col("mix") / 5), F.lit(parts)).cast("int"))
    changes = dealt.groupBy("part").applyInArrow(change, ", ".join(["row int", *(f"{c} int" for c in columns)]))
    mean = changes.groupBy("row").agg(*((F.sum(c) / F.count(c) / CHANGE_UNITS).alias(c) for c in columns)).toArrow()
    rows = model.rows()
    rows[mean["row"].to_numpy()] += np.stack([mean[c].to_numpy() for c in columns], axis=1).astype(np.float32)
    model.set_rows(rows)


def _train(model: ToxicityModel, corpus: Corpus, target: np.ndarray, share: float) -> None:
    """Adam on the logistic loss, in which both labels weigh the same. Only the strongest windows
    have a gradient."""
    rng = np.random.default_rng(3)
    weight = np.where(target == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    parameters = model.parameters()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(min(EPOCHS, -(-ENOUGH_TEXTS // max(len(target), 1)))):
        order = rng.permutation(len(target))
        for at in range(0, len(order), BATCH):
            texts = order[at:at + BATCH]
            part = corpus.take(texts)
            words, local = np.unique(part.words, return_inverse=True)
            local = local.reshape(part.words.shape)
            best, where = model.pooled(part, places=True)
            logit = best @ model.output + model.output_bias[0]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target[texts]) * weight[texts] / len(texts)
            gradients = [np.zeros((len(words), EMBEDDING), np.float32), best.T @ error, error.sum(keepdims=True)]
            filters, biases = [], []
            for slot, k in enumerate(WIDTHS):
                columns = slice(slot * FILTERS, (slot + 1) * FILTERS)
                text, f = np.nonzero(where[:, columns] >= 0)
                back = error[text] * model.output[columns][f]
                place = where[:, columns][text, f]
                change = np.zeros_like(model.filters[k])
                for j in range(k):
                    vector = model.embedding[part.words[place + j]].sum(axis=1)
                    np.add.at(change[j].T, f, back[:, None] * vector)
                    np.add.at(gradients[0], local[place + j], (back[:, None] * model.filters[k][j].T[f])[:, None])
                filters.append(change)
                biases.append(np.bincount(f, back, FILTERS).astype(np.float32))
            step += 1
            rate = LEARNING_RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, (p, g, (m, v)) in enumerate(zip(parameters, gradients + filters + biases, moments)):
                at_rows = words if k == 0 else slice(None)
                m[at_rows] = 0.9 * m[at_rows] + 0.1 * g
                v[at_rows] = 0.999 * v[at_rows] + 0.001 * g * g
                p[at_rows] -= (rate * m[at_rows] / (np.sqrt(v[at_rows]) + 1e-8)).astype(np.float32)


def _held_scores(model: ToxicityModel, held: DataFrame) -> pa.Table:
    """How many toxic and other texts of each predicted language have about each logit."""
    shared = held.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), 1 << 19):
                words = find_words(block, ALPHANUMERIC)
                names, _ = shared.value.languages.predict(block)
                logit = shared.value.logits(Corpus(word_ids(words), words.first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(np.rint(np.clip(logit, -100, 100) * LOGIT_STEPS).astype(np.int32)),
                     batch.column(1).slice(block.first_row, len(block))], ["language", "step", "label"])

    found = held.select("text", "label").mapInArrow(score, "language string, step int, label int")
    return found.groupBy("language", "step").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("texts")).toArrow()


def _calibrated(scores: pa.Table) -> dict[str, float]:
    """For each language, the threshold with the best F1 score; the one over all languages (under
    the empty name) where texts of a label are few."""
    names = np.array(scores["language"].to_pylist(), dtype=object)
    step, toxic, texts = (scores[c].to_numpy() for c in ("step", "toxic", "texts"))

    def best(rows: np.ndarray) -> float:
        steps, place = np.unique(-step[rows], return_inverse=True)
        hits = np.cumsum(np.bincount(place, toxic[rows]))
        f1 = 2 * hits / (np.cumsum(np.bincount(place, texts[rows])) + hits[-1])
        k = int(f1.argmax())
        after = steps[k + 1] if k + 1 < len(steps) else steps[k] + LOGIT_STEPS
        return -float(steps[k] + after) / 2 / LOGIT_STEPS

    everyone = np.arange(len(step))
    out = {"": best(everyone) if toxic.any() else 0.0}
    for name in sorted(set(names)):
        rows = everyone[names == name]
        if min(toxic[rows].sum(), (texts - toxic)[rows].sum()) >= 20:
            out[name] = best(rows)
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: the id, ``score`` (0 to 1) and ``toxic`` (score >= 0.3).

    Null texts are scored as empty ones. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), 1 << 19):
                words = find_words(block, ALPHANUMERIC)
                names, _ = shared.value.languages.predict(block)
                limit = np.array([shared.value.thresholds.get(n, shared.value.thresholds[""]) for n in names])
                logit = shared.value.logits(Corpus(word_ids(words), words.first)) - limit + _LOGIT
                values = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), pa.array(
                    values, pa.float64())], ["id", "score"])

    found = rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double")
    return found.select(F.col("id").alias(id_col), "score", (F.col("score") >= THRESHOLD).alias("toxic"))
