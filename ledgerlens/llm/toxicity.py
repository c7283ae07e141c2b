"""A convolutional text classifier for toxic documents, trained in NumPy and applied to whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.words import Words, small_batches, split_words, word_hashes
from ledgerlens.sources.tables import read_table

WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 8
TRAIN_DOCUMENTS = 3000   # at most so many of each label
TRAIN_CHARACTERS = 20_000  # longer texts are not trained on, but set thresholds and are scored like all others
LEAST_TOXIC = 20         # toxic documents, not trained on, that a language needs for a threshold of its own
BINS = 50                # score classes in each unit of log-odds
LEAST_DOCUMENTS = 3      # training documents that a word needs for an embedding of its own
EPOCHS = 6
BLOCK_WORDS = 1 << 17


@dataclass
class Classifier:
    """Embeddings of hashed words, filters over 1 to 3 neighbouring words, and a logistic output."""

    vocabulary: np.ndarray              # word hashes, ascending; row 0 of the embeddings is for all other words
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]      # by width: (width, dimensions, filters)
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def words_of(self, words: Words) -> np.ndarray:
        hashes = word_hashes(words)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0) if len(self.vocabulary) else np.zeros(len(hashes), int)

    def features(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each text and filter, the largest response anywhere in the text, or 0 if none is positive."""
        found = np.zeros((len(bounds) - 1, len(self.output)), dtype=np.float32)
        for column, (width, filters) in enumerate(self.filters.items()):
            part = found[:, column * FILTERS:(column + 1) * FILTERS]
            responses = [self.embeddings @ f for f in filters]  # of every word at every place in the filter
            texts = np.flatnonzero(np.diff(bounds) >= width)
            for low in range(0, len(ids) - width + 1, BLOCK_WORDS):
                high = min(low + BLOCK_WORDS, len(ids) - width + 1)
                total = responses[0][ids[low:high]]
                for k in range(1, width):
                    total = total + responses[k][ids[low + k:high + k]]
                inside = texts[(bounds[texts] < high) & (bounds[texts + 1] - width + 1 > low)]
                if len(inside):
                    # Every second range covers what runs over a text's end and is dropped.
                    edges = np.stack([np.maximum(bounds[inside], low), np.minimum(
                        bounds[inside + 1] - width + 1, high)], axis=1).ravel() - low
                    edges = edges[:-1] if edges[-1] == high - low else edges
                    best = np.maximum.reduceat(total, edges, axis=0)[::2]
                    part[inside] = np.maximum(part[inside], best + self.biases[width])
        return found

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic label for each text; a text without words has that of no response."""
        words = split_words(texts, lower=True)
        logits = self.features(self.words_of(words), words.bounds) @ self.output + self.offset
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -40, 40)))


def _untrained(hashes: np.ndarray, bounds: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> Classifier:
    """Start values: one dimension of a word's embedding is its log-odds between the labels, the rest is noise."""
    owner = np.repeat(np.arange(len(labels)), np.diff(bounds))
    pairs = np.unique(np.rec.fromarrays([hashes, owner], names="word,text"))
    vocabulary, word = np.unique(pairs.word, return_inverse=True)
    toxic = np.bincount(word, weights=labels[pairs.text], minlength=len(vocabulary))
    clean = np.bincount(word, minlength=len(vocabulary)) - toxic
    used = toxic + clean >= LEAST_DOCUMENTS
    odds = np.log((toxic + 0.5) / (labels.sum() + 1)) - np.log((clean + 0.5) / ((1 - labels).sum() + 1))
    embeddings = random.normal(0, 0.05, (int(used.sum()) + 1, DIMENSIONS)).astype(np.float32)
    embeddings[0] = 0
    embeddings[1:, 0] = odds[used]
    filters = {w: random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for w in WIDTHS:
        filters[w][:, 0] = np.abs(filters[w][:, 0]) + 0.3 / w
    return Classifier(vocabulary[used], embeddings, filters, {w: np.full(FILTERS, -0.5, np.float32) for w in WIDTHS},
                      np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), -2.0)


def _learn(model: Classifier, ids: np.ndarray, bounds: np.ndarray, labels: np.ndarray, rate: float) -> None:
    """One step of gradient descent; through max pooling, only the strongest place of each filter learns."""
    table = model.embeddings
    used, ids = np.unique(ids, return_inverse=True)
    model.embeddings = table[used]
    features = model.features(ids, bounds)
    error = 1 / (1 + np.exp(-(features @ model.output + model.offset))) - labels
    back = np.outer(error, model.output) * (features > 0) / len(labels)
    model.output -= rate * (features.T @ error / len(labels))
    model.offset -= rate * float(error.mean())
    for column, width in enumerate(model.filters):
        filters, change = model.filters[width], np.zeros_like(model.filters[width])
        moved = np.zeros_like(model.embeddings)
        total = sum((model.embeddings @ filters[k])[ids[k:len(ids) - width + 1 + k]] for k in range(width))
        for text, f in zip(*np.nonzero(back[:, column * FILTERS:(column + 1) * FILTERS])):
            at = bounds[text] + int(total[bounds[text]:bounds[text + 1] - width + 1, f].argmax())
            step = back[text, column * FILTERS + f]
            for k in range(width):
                change[k, :, f] += step * model.embeddings[ids[at + k]]
                moved[ids[at + k]] += step * filters[k, :, f]
        model.biases[width] -= rate * back[:, column * FILTERS:(column + 1) * FILTERS].sum(axis=0)
        moved[used == 0] = 0
        filters -= rate * change
        model.embeddings -= rate * moved
    table[used] = model.embeddings
    model.embeddings = table


def best_threshold(counts: pd.DataFrame) -> float:
    """The log-odds with the best F1 as threshold; in the middle of the gap between the scores around it.

    ``counts`` has the documents of each ``bin`` of scores and label ``toxic``:
    ``n`` in all, ``free`` without those trained on. Only the free ones tell how
    scores spread; they are weighted so that each label has its share of all.
    """
    sums = counts.groupby("toxic")[["n", "free"]].sum()
    weight = counts["free"] * counts["toxic"].map(sums["n"] / sums["free"].clip(lower=1))
    found = weight.groupby([counts["bin"], counts["toxic"]]).sum().unstack(fill_value=0).reindex(columns=[0, 1], fill_value=0)
    found = found[found.sum(axis=1) > 0].sort_index(ascending=False)
    f1 = 2 * found[1].cumsum() / (found.sum(axis=1).cumsum() + found[1].sum())
    at = int(f1.to_numpy().argmax())
    below = found.index[at + 1] if at + 1 < len(found) else found.index[at] - 2
    return float(found.index[at] + below + 1) / 2 / BINS


def train(examples: pd.DataFrame, seed: int = 7) -> Classifier:
    """Fit to rows of ``text`` and ``toxic`` (0 or 1); :func:`set_thresholds` then finds the thresholds.

    With rows of one label only, every text scores that label's share.
    """
    labels = examples["toxic"].to_numpy(dtype=np.float64)
    words = split_words(pa.array(examples["text"], pa.string()), lower=True)
    hashes = word_hashes(words)
    if not 0 < labels.sum() < len(labels):
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Classifier(np.empty(0, np.uint64), np.zeros((1, DIMENSIONS), np.float32),
                          {w: np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS},
                          {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
                          np.zeros(len(WIDTHS) * FILTERS, np.float32), float(np.log(share / (1 - share))))

    def part(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(words.bounds)[rows]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return values[np.repeat(words.bounds[rows], sizes) + inner], np.concatenate([[0], np.cumsum(sizes)])

    random = np.random.default_rng(seed)
    rows = np.arange(len(labels))
    model = _untrained(*part(rows, hashes), labels[rows], random)
    ids = model.words_of(words)
    for epoch in range(EPOCHS):
        random.shuffle(rows)
        for batch in np.array_split(rows, max(1, len(rows) // 64)):
            _learn(model, *part(batch, ids), labels[batch], 0.5 / (1 + epoch))
    return model


def _order(key: str) -> Column:
    return F.xxhash64(F.col(key).cast("string"), F.lit("train"))


def _trainable(key: str) -> Column:
    """Short texts, without a fifth of all keys that is kept for the thresholds."""
    kept = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("thresholds")), F.lit(5)) == 0
    return F.coalesce((F.length("text") <= TRAIN_CHARACTERS) & ~kept, F.lit(False))


def _known(labels: DataFrame, key: str) -> DataFrame:
    return labels.where("toxic in (0, 1)").groupBy(F.col(key).alias("_key")).agg(F.max("toxic").alias("toxic"))


def training_rows(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> pd.DataFrame:
    """At most ``TRAIN_DOCUMENTS`` labelled documents of each label, the ones with the smallest hash of their key.

    They are chosen by key and length alone; only the texts of chosen ones move.
    """
    usable = docs.where(_trainable(key)).select(F.col(key).alias("_key")).distinct().join(
        _known(labels, key), "_key").withColumn("order", _order("_key"))
    chosen = reduce(DataFrame.unionByName, [
        usable.where(F.col("toxic") == label).orderBy("order", "_key").limit(TRAIN_DOCUMENTS) for label in (0, 1)])
    rows = docs.where(_trainable(key)).join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("order", "text", "lang", "toxic")
    return rows.toPandas().sort_values(["order", "text"], ignore_index=True)


def set_thresholds(model: Classifier, docs: DataFrame, labels: DataFrame, rows: pd.DataFrame, key: str = "doc_id") -> None:
    """Set the thresholds from all labelled documents that ``model`` was not trained on (``rows`` are the others).

    The output is shifted so that 0.5 is the best threshold over all languages.
    A language with ``LEAST_TOXIC`` toxic documents gets a threshold of its own.
    Texts are scored where they lie; only counts by language, label and score
    reach the driver.
    """
    if not len(model.vocabulary):
        return
    last = {int(label): int(order) for label, order in rows.groupby("toxic")["order"].max().items()}
    scored = _with_scores(docs.select(F.col(key).alias("_key"), "text", "lang", _trainable(key).alias("trainable")),
                          model, "text", ["_key", "lang", "trainable"])
    odds = F.log(F.greatest("toxicity", F.lit(1e-18))) - F.log(F.greatest(1 - F.col("toxicity"), F.lit(1e-18)))
    trained = F.col("trainable") & (_order("_key") <= F.when(F.col("toxic") == 1, last[1]).otherwise(last[0]))
    counts = scored.join(_known(labels, key), "_key").groupBy(
        "lang", F.col("toxic").cast("int").alias("toxic"), F.floor(odds * BINS).alias("bin")).agg(
        F.count("*").alias("n"), F.count_if(~trained).alias("free")).toPandas()
    toxic = counts[counts["toxic"] == 1]
    if not toxic["free"].sum():
        return
    middle = best_threshold(counts)
    model.offset -= middle
    enough = toxic.groupby("lang")["free"].sum() >= LEAST_TOXIC
    model.thresholds = {lang: float(1 / (1 + np.exp(middle - best_threshold(counts[counts["lang"] == lang]))))
                        for lang in enough.index[enough]}


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> Classifier:
    """A classifier trained on a bounded sample of the labelled documents, with thresholds from all others."""
    docs = docs.select(key, "text", "lang")
    rows = training_rows(docs, labels, key)
    model = train(rows)
    set_thresholds(model, docs, labels, rows, key)
    return model


def _with_scores(docs: DataFrame, model: Classifier, text: str, kept: list[str]) -> DataFrame:
    """The columns ``kept`` and ``toxicity``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.record_batch([*batch.select(kept).columns, pa.array(shared.value.scores(batch[text]))],
                                  names=[*kept, "toxicity"])

    return docs.mapInArrow(work, T.StructType([*(docs.schema[k] for k in kept), T.StructField("toxicity", T.DoubleType())]))


def score_toxicity(docs: DataFrame, model: Classifier, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``toxicity`` (0 to 1, from the text alone) and ``is_toxic`` (at the threshold of the document's language).

    Null texts count as empty. A null or unknown language uses the threshold
    0.5. Columns with the names of the added ones are replaced.
    """
    docs = docs.drop("toxicity", "is_toxic")
    scored = _with_scores(docs, model, text, docs.columns)
    threshold = F.lit(0.5)
    for name, value in model.thresholds.items():
        threshold = F.when(F.col(lang) == name, F.lit(value)).otherwise(threshold)
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document by a classifier that never saw the labels of every fifth one."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "is_toxic")
