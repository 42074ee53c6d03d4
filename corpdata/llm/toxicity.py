"""Toxicity scores from subword embeddings.

A passage is the bag of its words' character n-grams.  Their embeddings are
averaged and go through a linear softmax; both are trained together.  Misspelt
or inflected insults share most n-grams with known ones, and so their vectors.

A few words can make a long document toxic, so a document counts by its most
toxic passage, in training as in scoring.  Training takes turns: Spark finds the
most toxic passages of a bounded sample of labelled documents by the present
model, and the model learns from them on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpdata.llm.common import stored
from corpdata.llm.shingles import WHITE_OR_MARK
from corpdata.sources.tables import read_table

SAMPLE_ROWS = 8000
"""Labelled documents that a model learns from at most."""
FIRST_PASSAGES = 100_000
"""Passages, spread over all documents, in the first round of training; later rounds take each document's most toxic one."""
EPOCHS = (2, 5, 5, 5, 5)
"""Passes over the passages in each round."""
DIMENSIONS = 8
STEP = 0.3
PASSAGE_WORDS = 12
SIZES = (3, 4, 5, 6)
"""Lengths of n-grams in bytes, with the space before or after a word."""
BUCKET_BITS = 16
SLICE = 1 << 20
"""Bytes of a text worked on at a time; a passage ends with its slice."""

SPREAD = np.uint64(0x9E3779B97F4A7C15)
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[WHITE_OR_MARK] = 32


def passages(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text and the passage, numbered from 0, that each lies in.

    Words are cut at white space and ASCII punctuation; A-Z counts as a-z.
    """
    data = FOLDED[np.frombuffer((text or "").encode(), np.uint8)]
    grams, places, at, done = [], [], 0, 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data) and data[end] != 32:
            end += 1
        gram, place = _slice_passages(data[at:end])
        if len(gram):
            grams.append(gram)
            places.append(place + done)
            done = places[-1].max() + 1
        at = end
    if not grams:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(grams), np.concatenate(places)


def _slice_passages(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = np.concatenate([[32], data, [32]]).astype(np.uint8)
    data = data[np.append((data[1:] != 32) | (data[:-1] != 32), True)]  # one space between words
    n = len(data)
    spaces = np.cumsum(data == 32)
    passage = (spaces - 1) // PASSAGE_WORDS
    packed, found, where = data.astype(np.uint64), [], []
    for k in range(2, min(max(SIZES), n) + 1):
        packed = packed[:n - k + 1] | data[k - 1:].astype(np.uint64) << np.uint64(8 * (k - 1))
        if k in SIZES:
            inside = np.flatnonzero(spaces[k - 2:n - 1] == spaces[:n - k + 1])  # a space only at either end
            found.append((packed[inside] * SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            where.append(passage[inside])
    return (np.concatenate(found), np.concatenate(where)) if found else (np.zeros(0, np.int32), np.zeros(0, np.int64))


@dataclass
class Model:
    """Embeddings of the n-gram buckets, and the softmax' weights and biases for clean and toxic."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> Model:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32),
                   rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.array([1, -1], np.float32))

    def pull(self) -> tuple[np.ndarray, float]:
        """What each n-gram, and an empty bag, adds to the log-odds of toxic.

        Averaging and the linear layer can change places, so scoring takes one number for each n-gram.
        """
        w = self.weights[:, 1] - self.weights[:, 0]
        return self.embeddings @ w, float(self.biases[1] - self.biases[0])


def passage_odds(grams: np.ndarray, places: np.ndarray, pull: np.ndarray, bias: float) -> np.ndarray:
    """Each passage's log-odds of toxic."""
    size = np.bincount(places)
    return np.bincount(places, pull[grams]) / np.maximum(size, 1) + bias


def telling_passages(labelled: DataFrame, model: Model, count: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``count`` most toxic passages of each document in ``labelled`` (``text, label``) and their labels."""
    pull, bias = model.pull()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags, labels = [], []
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                grams, places = passages(text.as_py())
                if len(grams):
                    best = np.argsort(-passage_odds(grams, places, pull, bias), kind="stable")[:count]
                    bags += [grams[places == p] for p in best]
                    labels += [label] * len(best)
            yield pa.record_batch([pa.array(bags, pa.list_(pa.int32())), pa.array(labels, pa.int32())], ["grams", "label"])

    found = labelled.select("text", "label").mapInArrow(pick, "grams array<int>, label int").toArrow()
    grams = found["grams"].combine_chunks()
    ends = np.cumsum(grams.value_lengths().to_numpy(zero_copy_only=False)).astype(int)
    bags = np.split(grams.flatten().to_numpy(), ends)[:-1]
    return bags, found["label"].to_numpy()


class Trainer:
    """Gradient descent with a step size for each embedding that shrinks with use."""

    def __init__(self, model: Model, seed: int = 0):
        self.model = model
        self.rng = np.random.default_rng(seed)
        self.used = [np.full((1 << BUCKET_BITS, 1), 1e-3), 1e-3, 1e-3]

    def learn(self, bags: list[np.ndarray], labels: np.ndarray, batch: int = 256) -> None:
        """One pass over all bags in random order."""
        order = self.rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            self._step([bags[i] for i in some], labels[some])

    def _step(self, bags: list[np.ndarray], labels: np.ndarray) -> None:
        m = self.model
        size = np.array([len(b) for b in bags])
        grams = np.concatenate(bags)
        mean = np.add.reduceat(m.embeddings[grams], np.cumsum(size) - size) / size[:, None]
        odds = mean @ m.weights + m.biases
        share = np.exp(odds - odds.max(axis=1, keepdims=True))
        error = share / share.sum(axis=1, keepdims=True) - np.eye(2)[labels]
        to_mean = error @ m.weights.T / size[:, None]
        touched, place = np.unique(grams, return_inverse=True)
        owner = np.repeat(np.arange(len(bags)), size)
        change = np.stack([np.bincount(place, column[owner]) for column in to_mean.T], axis=1)
        for k, (part, rows, slope) in enumerate([(m.embeddings, touched, change), (m.weights, slice(None), mean.T @ error),
                                                 (m.biases, slice(None), error.sum(axis=0))]):
            if k == 0:
                self.used[0][rows] += (slope ** 2).mean(axis=1, keepdims=True)
                part[rows] -= STEP * slope / np.sqrt(self.used[0][rows])
            else:
                self.used[k] += (slope ** 2).mean()
                part[rows] -= STEP / 5 * slope / np.sqrt(self.used[k])


def fit(labelled: DataFrame) -> Model:
    """Learn from ``labelled`` (``text, label``: 0 clean, 1 toxic), which must be a bounded sample.

    Texts without words teach nothing.  Without any rows all texts count as clean.
    """
    model = Model.new()
    trainer = Trainer(model)
    clean: dict[bytes, np.ndarray] = {}
    each = -(-FIRST_PASSAGES // max(1, labelled.count()))
    for round_, epochs in enumerate(EPOCHS):
        bags, labels = telling_passages(labelled, model, 1 if round_ else each)
        if not bags:
            break
        if round_:  # clean passages that once looked toxic stay in training
            clean |= {b.tobytes(): b for b, toxic in zip(bags, labels) if not toxic}
            toxic = [b for b, label in zip(bags, labels) if label]
            bags, labels = toxic + list(clean.values()), np.repeat([1, 0], [len(toxic), len(clean)])
        for _ in range(epochs):
            trainer.learn(bags, labels)
    return model


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` and ``score``: how likely its most toxic passage is toxic; without words, an empty one."""
    pull, bias = model.pull()

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [passage_odds(*passages(text.as_py()), pull, bias).max(initial=-np.inf) for text in batch.column(1)]
            odds = np.where(np.isinf(odds), bias, odds)
            yield pa.record_batch([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(scores, f"`{id_col}` {kind}, score double")


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score all documents with a model learnt from those labelled ones that aren't held out.

    ``doc_id, held_out, score, predicted`` (1 from a score of a half).
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = (read_table(spark, data_dir, "labels").where(F.col("toxic").isin(0, 1) & ~held_out())
              .select("doc_id", F.col("toxic").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))
    labelled = stored(docs.join(F.broadcast(sample), "doc_id").select("text", "label"), "labelled-documents")
    return score(docs, fit(labelled)).select("doc_id", held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.5).cast("int").alias("predicted"))
