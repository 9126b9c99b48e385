"""Toxicity scores from subword-bag embeddings.

A word's vector is the mean of the embeddings of its byte n-grams, a document's
vector the mean of its words' vectors, and a linear softmax on it gives the
probability. Embeddings and softmax are trained together, so a misspelling that was
never seen shares most of its n-grams with the word it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrapewatch.llm.memory import returns_memory
from scrapewatch.llm.shingles import hash_spans, mix, text_chunks, word_spans

#: Most labelled documents of each class that a model is fitted on.
MAX_TRAIN_PER_CLASS = 1500
BUCKETS = 1 << 20
GRAM_BYTES = (3, 4, 5, 6)
#: Bytes of text scored at a time, and documents filtered at a time, so that memory does not follow the batch size.
PREDICT_BYTES, FILTER_ROWS = 1 << 20, 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Each n-gram bucket's share in the log-odds of label 1, and their constant part."""

    gram_scores: np.ndarray
    bias: float


def _unique_words(data: np.ndarray, offsets: np.ndarray):
    """Index of each word among the distinct ones, words per row, and the distinct words' spans."""
    starts, ends = word_spans(data, offsets)
    _, first, index = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    return index, np.diff(np.searchsorted(starts, offsets)), starts[first], ends[first]


def _word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams between boundary marks, and the number of each one's word."""
    length = ends - starts + 2
    begin = np.concatenate([[0], np.cumsum(length)])
    marked = np.zeros(begin[-1] + 8, np.uint8)
    inner = np.repeat(starts - begin[:-1] - 1, length) + np.arange(begin[-1])
    marked[: begin[-1]] = data[np.clip(inner, 0, max(len(data) - 1, 0))] if len(data) else 0
    marked[begin[:-1]], marked[begin[1:] - 1] = ord("<"), ord(">")
    eight = np.ndarray((begin[-1] + 1,), "<u8", marked, strides=(1,))
    word = np.repeat(np.arange(len(length), dtype=np.int32), length)
    left = begin[1:][word] - np.arange(begin[-1])
    grams, owners = [], []
    for n in GRAM_BYTES:
        at = np.flatnonzero(left >= n)
        grams.append(mix(eight[at] & np.uint64((1 << 8 * n) - 1) ^ np.uint64(n << 56)).astype(np.uint32) % np.uint32(BUCKETS))
        owners.append(word[at])
    return np.concatenate(grams), np.concatenate(owners)


def _means(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Mean of the values of each owner; 0 for one without values."""
    return np.bincount(owner, values, size) / np.maximum(np.bincount(owner, minlength=size), 1)


def fit(texts: list[str], toxic: list[int], dim: int = 2, steps: int = 40, rate: float = 0.4, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly by gradient descent; one class alone gives its constant score."""
    labels = np.asarray(toxic, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if len(labels) == 0 or labels.min() == labels.max():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    (_, data, offsets), = text_chunks(pa.array(texts, pa.large_string()), 1 << 62)
    index, words_in, starts, ends = _unique_words(data, offsets)
    grams, owner = _word_grams(data, starts, ends)
    present = np.zeros(BUCKETS, bool)
    present[grams] = True
    used = np.flatnonzero(present)
    grams = (np.cumsum(present, dtype=np.int32) - 1)[grams]
    in_word = 1 / np.maximum(np.bincount(owner, minlength=len(starts)), 1)

    row = np.repeat(np.arange(len(labels)), words_in)
    pair, times = np.unique(row * len(starts) + index, return_counts=True)
    row, word = pair // len(starts), pair % len(starts)
    in_row = (times / np.maximum(words_in, 1)[row]).astype(np.float32)

    rng = np.random.default_rng(seed)
    table, out, bias = rng.normal(0, 0.01, (dim, len(used))), np.ones(dim), np.zeros(1)
    speed = [np.zeros_like(p) for p in (table, out, bias)]
    # Losing a clean document counts twice as much as keeping a toxic one.
    weight = np.where(labels == 1, 1 / 3 / labels.mean(), 2 / 3 / (1 - labels.mean())) / len(labels)
    # An n-gram moves by its evidence against chance: its gradient over the root of its mass.
    mass = np.bincount(word, in_row**2 * weight[row] ** 2, len(starts)) * in_word**2
    scale = 1 / (np.sqrt(np.bincount(grams, mass[owner], len(used))) + 1e-9)
    for _ in range(steps):
        docs = np.zeros((dim, len(labels)))
        for k in range(dim):
            words = np.bincount(owner, table[k][grams], len(starts)) * in_word
            docs[k] = np.bincount(row, words[word] * in_row, len(labels))
        error = (1 / (1 + np.exp(-np.clip(out @ docs + bias, -30, 30))) - labels) * weight
        to_words = np.bincount(word, error[row] * in_row, len(starts)) * in_word
        to_grams = np.bincount(grams, to_words[owner], len(used)) * scale
        steps_now = rate * out[:, None] * to_grams, 0.01 * docs @ error, error.sum(keepdims=True)
        for k, (param, step) in enumerate(zip((table, out, bias), steps_now, strict=True)):
            speed[k] = 0.8 * speed[k] - step
            param += speed[k]
    scores = np.zeros(BUCKETS, np.float32)
    scores[used] = out @ table
    return ToxicityModel(scores, float(bias[0]))


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each whole text."""
    out = np.empty(len(texts))
    for row, data, offsets in text_chunks(texts, PREDICT_BYTES):
        index, words_in, starts, ends = _unique_words(data, offsets)
        grams, owner = _word_grams(data, starts, ends)
        words = _means(owner, model.gram_scores[grams], len(starts))
        rows = np.repeat(np.arange(len(words_in)), words_in)
        out[row : row + len(words_in)] = _means(rows, words[index], len(words_in)) + model.bias
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train(documents: DataFrame, labels: DataFrame, max_per_class: int = MAX_TRAIN_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``max_per_class`` labelled documents of each class, chosen by the hash of their id."""
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for k in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sorted(sample.select("doc_id", "text", "toxic").collect(), key=lambda r: (r.doc_id, r.toxic, r.text or ""))
    return fit([r.text or "" for r in rows], [r.toxic for r in rows])


def score(spark: SparkSession, documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, text and toxicity of every document. Null texts count as empty; repeated rows stay."""
    shared = spark.sparkContext.broadcast(model)

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(predict(shared.value, batch.column(1)))], ["doc_id", "toxicity"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, toxicity double")


def document_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model trained on ``labels``.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on). Empty and
    null texts get the score of the model's constant part, an empty table gives no rows.
    """
    scored = score(spark, documents, train(documents, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def remove_toxic(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with their columns unchanged."""
    shared = spark.sparkContext.broadcast(train(documents, labels))
    at = documents.columns.index("text")

    @returns_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, FILTER_ROWS):
                rows = batch.slice(first, FILTER_ROWS)
                yield rows.filter(pa.array(predict(shared.value, rows.column(at)) < 0.5))

    return documents.mapInArrow(keep, documents.schema)
