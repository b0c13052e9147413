"""Language identification by averaged hashed subword embeddings.

A text's features are its runs of two to four bytes, with A-Z folded, hashed to
a fixed number of buckets. Their embeddings are averaged and a linear softmax
scores the languages. Both layers are trained together by stochastic gradient
descent in numpy, in one task, on a bounded sample of labelled texts. Because
average and output layer are linear, prediction needs one small table of scores
per bucket, so a whole text costs one lookup per feature.

A softmax only weighs the known languages against each other, so it may be sure
of a text in none of them. Rejection therefore asks how familiar the text's
features are in the language found: the mean logarithm of their frequency there.

A fifth of the sample takes no part in training. On it the scores are calibrated
by a temperature. The least familiarity that is accepted is set there, too: each
text is judged once as it is and once as if its own language were unknown, and the
limit is where the first pass and the second fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.llm.sampling import hash_sample
from cellscope.llm.wordscan import text_blocks
from cellscope.sources.storage import ship_library
from cellscope.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 13
DIMENSIONS = 16
SAMPLE_TEXTS = 2000
EPOCHS, BATCH, RATE = 12, 32, 0.5
#: A known text rejected weighs as much as so many foreign ones accepted.
LOSS_WEIGHT = 100
#: How often a text counts one feature at most, and what is added to every count.
MOST_COUNTED, SMOOTHING = 20, 0.1
GRAM_BYTES = (2, 3, 4)

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


class LanguageModel(NamedTuple):
    """Languages, a table of each bucket's calibrated scores followed by its log
    frequencies (the last bucket is void), the scores' bias, and the least
    familiarity that is accepted."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least: float


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket of the run of bytes from every byte, for each run length; runs that
    would leave their text get the void bucket."""
    codes = _FOLD[data]
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    value = codes
    for size in range(2, max(GRAM_BYTES) + 1):
        value = value * np.uint32(0x01000193)
        whole = max(len(data) - size + 1, 0)
        value[:whole] ^= codes[size - 1 :][:whole]
        if size in GRAM_BYTES:
            mixed = value * np.uint32(0x9E3779B1)
            bucket = (mixed >> np.uint32(32 - 13)).astype(np.int64) % BUCKETS
            yield np.where(left >= size, bucket, BUCKETS)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lower = data | 32
    ascii_letters = np.append(0, np.cumsum((lower >= 97) & (lower <= 122)))[offsets]
    found = np.diff(ascii_letters) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in bytes(data[offsets[i] : offsets[i + 1]]).decode())
    return found


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _least_familiar(known: np.ndarray, foreign: np.ndarray) -> float:
    """The limit that parts known texts from foreign ones best. It lies below the known
    texts by a quarter of the gap to the foreign ones, or of their own spread if there
    are none: languages that were not judged may be closer than those that were."""
    if not len(known):
        return -np.inf
    if not len(foreign):
        return float(known.min() - (known.max() - known.min()) / 4)
    values = np.unique(np.concatenate([known, foreign]))
    lost = np.searchsorted(np.sort(known), values) / len(known)
    passed = 1 - np.searchsorted(np.sort(foreign), values) / len(foreign)
    best = int(np.argmin(LOSS_WEIGHT * lost + passed))
    return float(values[best] - (values[best] - values[max(best - 1, 0)]) / 4)


def fit(texts: pa.Array, labels: list[str], seed: int = 1) -> LanguageModel | None:
    """Train and calibrate on labelled texts; None if there are none with letters."""
    shares, bounded, lettered = [], [], []
    for _, data, offsets in text_blocks(texts):
        counts = np.zeros((len(offsets) - 1, BUCKETS + 1), np.float32)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for bucket in _grams(data, offsets):
            counts += np.bincount(text * (BUCKETS + 1) + bucket, minlength=counts.size).reshape(counts.shape)
        counts = counts[:, :BUCKETS]
        bounded.append(np.minimum(counts, MOST_COUNTED).astype(np.uint8))
        shares.append(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        lettered.append(_has_letter(data, offsets))
    if not shares or not np.concatenate(lettered).any():
        return None
    use = np.flatnonzero(np.concatenate(lettered))
    x = np.concatenate(shares)[use]
    languages = sorted({labels[i] for i in use})
    y = np.searchsorted(languages, [labels[i] for i in use])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(use))
    apart = len(use) // 5
    check, train = order[:apart], order[apart:]
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    # Averages over thousands of runs are small; the scale keeps their gradients alive.
    scale = np.float32(30)
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        order = rng.permutation(train)
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            mean = scale * (x[rows] @ embedding)
            error = _softmax(mean @ output + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = error @ output.T
            output -= rate * (mean.T @ error)
            bias -= rate * error.sum(axis=0)
            embedding -= rate * scale * (x[rows].T @ back)
    scores = scale * (embedding @ output)
    judged = check if apart else train
    raw = x[judged] @ scores + bias
    heats = np.geomspace(0.05, 4, 40)
    losses = [-np.log(_softmax(raw * t)[np.arange(len(judged)), y[judged]] + 1e-9).mean() for t in heats]
    heat = heats[int(np.argmin(losses))]
    bounded = np.concatenate(bounded)[use]
    seen = np.stack([bounded[train[y[train] == k]].sum(axis=0, dtype=np.float64) for k in range(len(languages))], axis=1)
    familiar = np.log((seen + SMOOTHING) / (seen + SMOOTHING).sum(axis=0))
    found, rows = x[judged] @ familiar, np.arange(len(judged))
    right = raw.argmax(axis=1) == y[judged]
    others = np.where(np.arange(len(languages)) == y[judged][:, None], -np.inf, raw)
    foreign = found[rows, others.argmax(axis=1)] if len(languages) > 1 else found[:0, 0]
    least = _least_familiar(found[rows, y[judged]][right], foreign)
    table = np.concatenate([scores * heat, familiar], axis=1)
    table = np.concatenate([table, np.zeros((1, table.shape[1]))]).astype(np.float32)
    return LanguageModel(languages, table, (bias * heat).astype(np.float32), least)


def predict(
    model: LanguageModel | None, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language number (-1: no letter) and confidence of each text of a block, and
    whether it is accepted."""
    n = len(offsets) - 1
    if model is None:
        return np.full(n, -1), np.zeros(n), np.zeros(n, dtype=bool)
    total, grams = np.zeros((n, model.table.shape[1])), np.zeros(n)
    filled = np.flatnonzero(np.diff(offsets) > 0)
    if len(filled):
        for bucket in _grams(data, offsets):
            total[filled] += np.add.reduceat(model.table[bucket], offsets[filled], axis=0)
            grams[filled] += np.add.reduceat((bucket < BUCKETS).astype(np.int64), offsets[filled])
    mean = total / np.maximum(grams, 1)[:, None]
    sure = _softmax(mean[:, : len(model.languages)] + model.bias)
    best = np.where(_has_letter(data, offsets), sure.argmax(axis=1), -1)
    familiar = mean[np.arange(n), len(model.languages) + best]
    return best, np.where(best >= 0, sure.max(axis=1), 0.0), (best >= 0) & (familiar >= model.least)


def train_language_model(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit on at most ``sample`` rows of ``doc_id, text, lang``, chosen by a hash of
    ``doc_id``; rows without text or language are left out."""
    ship_library(labelled.sparkSession)
    usable = labelled.where("text is not null and lang is not null")
    chosen = hash_sample(usable, sample, "doc_id").select("text", F.col("lang").cast("string").alias("lang"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = [b for b in batches if b.num_rows]
        texts = pa.Table.from_batches(whole) if whole else None
        model = fit(texts.column(0), texts.column(1).to_pylist()) if texts else None
        if model:
            row = [[model.languages], [model.table.tobytes()], [model.bias.tobytes()], [model.least]]
            yield pa.record_batch([pa.array(v) for v in row], names=["languages", "table", "bias", "least"])

    schema = "languages array<string>, table binary, bias binary, least double"
    rows = chosen.coalesce(1).mapInArrow(train, schema).collect()
    if not rows:
        return None
    languages, table, bias, least = rows[0]
    return LanguageModel(
        list(languages),
        np.frombuffer(bytes(table), np.float32).reshape(-1, 2 * len(languages)),
        np.frombuffer(bytes(bias), np.float32),
        least,
    )


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (calibrated, 0 to 1) and ``accepted`` to ``docs``.

    ``score`` weighs the known languages against each other; texts that look like
    none of them are not accepted, whatever their score. Texts that are null or hold
    no letter get ``und``, a score of 0 and are not accepted; so does every text if
    there is no model. Older columns with these
    names are replaced."""
    ship_library(docs.sparkSession)
    base = docs.drop("lang_pred", "score", "accepted")
    schema = T.StructType(list(base.schema.fields))
    schema = schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.languages if model else []), UNKNOWN], dtype=object)
        for batch in batches:
            parts = [predict(model, data, offsets) for _, data, offsets in text_blocks(batch.column("text"))]
            parts = parts or [predict(None, np.zeros(0, np.uint8), np.zeros(1, np.int64))]
            best, sure, accepted = (np.concatenate(column) for column in zip(*parts, strict=True))
            added = [pa.array(names[best], pa.string()), pa.array(sure), pa.array(accepted)]
            yield pa.record_batch([*batch.columns, *added], names=schema.names)

    return base.mapInArrow(scan, schema)


def held_out(doc_id) -> F.Column:
    """The quarter of documents that never trains a model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled
    documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out("doc_id")))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "accepted")
