"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other. Each category's model sees which telling words and word beginnings a
text holds, and the probabilities of the categories before it. While training, those probabilities come from models
fitted without the text in question (out of fold), so that later models learn how far earlier predictions can be
trusted.

The models are fitted on the driver, on a sample of labelled texts whose size is bounded; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventtally.llm.text_hashing import NO_LETTERS, hash_words, text_slices

CATEGORIES = ("low_quality", "toxic")
# Labelled texts that the models are fitted on, at most.
SAMPLE_ROWS = 4000
# Words and word beginnings that each model may weigh, at most.
MODEL_TERMS = 128
# Bytes of a word's beginning, which words that differ in their endings share.
STEM_BYTES = 5
FOLDS = 5
# How far, in standard deviations, a term must stray from chance to be weighed at all.
LEAST_SCORE = 3
# Texts are rejected from this probability of being toxic.
REJECTED = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 10) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton's method with a ridge penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of the text and hash of each word, then of each word's beginning."""
    words, stems = hash_words(texts, NO_LETTERS), hash_words(texts, NO_LETTERS, STEM_BYTES)
    owners = words.owners()
    return np.concatenate([owners, owners]), np.concatenate([words.hashes, ~stems.hashes])


@dataclass(frozen=True)
class Chain:
    """Fitted models: ``weights[k]`` holds one weight per term, per earlier category, and the intercept."""

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: tuple[np.ndarray, ...]

    def held(self, texts: pa.Array) -> np.ndarray:
        """Which of the model's terms each text holds, as a matrix of 0 and 1."""
        owners, terms = text_terms(texts)
        x = np.zeros((len(texts), len(self.terms)), np.float32)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            hit = self.terms[at] == terms
            x[owners[hit], at[hit]] = 1
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per category for rows of :meth:`held`."""
        for weights in self.weights:
            x = np.hstack([x, _sigmoid(x @ weights[:-1] + weights[-1])[:, None]])
        return x[:, len(self.terms) :]


def telling_terms(texts: Sequence[str], labels: np.ndarray, most: int) -> np.ndarray:
    """The terms whose presence says most about the label columns, as many for each.

    Terms are counted part by part, so that only the distinct ones of each part are in memory.
    """
    parts = []
    for low in range(0, len(texts), 250):
        owners, terms = text_terms(pa.array(texts[low : low + 250], pa.string()))
        order = np.lexsort([owners, terms])
        owners, terms = owners[order], terms[order]
        new = np.append(True, (np.diff(owners) != 0) | (terms[1:] != terms[:-1]))[: len(terms)]
        owners, terms = owners[new] + low, terms[new]
        begins = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
        if len(begins):
            sums = np.add.reduceat(np.hstack([np.ones((len(owners), 1)), labels[owners]]), begins)
            parts.append((terms[begins], sums.astype(np.float32)))
    if not parts:
        return np.zeros(0, np.uint64)
    terms, sums = (np.concatenate(one) for one in zip(*parts))
    order = np.argsort(terms)
    terms, sums = terms[order], sums[order]
    begins = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    terms, (seen, *hits) = terms[begins], np.add.reduceat(sums, begins).T
    expected = np.outer(labels.mean(0), seen)
    score = np.where(seen < 5, 0, np.abs(hits - expected) / np.sqrt(expected + 1))
    best = np.argsort(-score, axis=1, kind="stable")[:, : most // len(score)]
    return np.unique(terms[best[np.take_along_axis(score, best, 1) > LEAST_SCORE]])


def fit_chain(texts: Sequence[str], labels: np.ndarray, categories: Sequence[str] = CATEGORIES) -> Chain:
    """Fit one model per column of ``labels`` (0 or 1), in that order. Without texts, every probability is near 0."""
    if not len(texts):
        unlikely = tuple(np.append(np.zeros(k), -9.0) for k in range(len(categories)))
        return Chain(tuple(categories), np.zeros(0, np.uint64), unlikely)
    labels = np.asarray(labels, float)
    terms = telling_terms(texts, labels, MODEL_TERMS)
    chain = Chain(tuple(categories), terms, ())
    x = np.vstack([chain.held(pa.array(texts[i : i + 1000], pa.string())) for i in range(0, len(texts), 1000)])
    fold, weights = np.arange(len(texts)) % FOLDS, []
    for y in labels.T:
        weights.append(fit_logistic(x, y))
        unseen = np.zeros(len(texts))
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                part = fit_logistic(x[fold != k], y[fold != k])
                unseen[fold == k] = _sigmoid(x[fold == k] @ part[:-1] + part[-1])
        x = np.hstack([x, unseen[:, None]])
    return Chain(tuple(categories), terms, tuple(weights))


def labelled_sample(texts: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """At most ``most`` texts with a ``toxic`` label (0 or 1), chosen by a hash of their ids, and their categories.

    A text is of low quality if its ``quality`` label is 0; a missing one says nothing against it.
    """
    poor = F.coalesce((F.col("quality") == 0).cast("int"), F.lit(0))
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", poor.alias("low_quality"), "toxic").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "low_quality", "toxic").limit(most)
    rows = texts.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # of bounded size
    # One text of many megabytes must not fill the driver: its words tell as much as the text does.
    kept = F.array_join(F.array_distinct(F.split(F.coalesce("text", F.lit("")), r"\s+")), " ")
    found = rows.select("doc_id", kept.alias("text"), *CATEGORIES).toPandas()
    found = found.sort_values(["doc_id", "text"]).drop(columns="doc_id")
    return found["text"].tolist(), found[list(CATEGORIES)].to_numpy()


def score_texts(texts: DataFrame, chain: Chain, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, <category>...)``: each category's probability for every row; null texts count as empty."""
    kind = texts.schema[id_column].dataType.simpleString()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = chain.probabilities(chain.held(batch.column("text"))).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.T)], ["id", *chain.categories])

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = ", ".join(f"{category} double" for category in chain.categories)
    return rows.mapInArrow(scored, f"id {kind}, {columns}").withColumnRenamed("id", id_column)


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = REJECTED) -> DataFrame:
    """``documents`` without those whose probability of being toxic is ``threshold`` or more; columns stay as they are."""
    chain = fit_chain(*labelled_sample(documents, labels))
    last = chain.categories.index("toxic")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(chain.probabilities(chain.held(batch.column("text")))[:, last] < threshold))

    return documents.mapInArrow(clean, documents.schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether the document is rejected as toxic."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    chain = fit_chain(*labelled_sample(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return score_texts(documents, chain).withColumn("rejected", F.col("toxic") >= REJECTED)
