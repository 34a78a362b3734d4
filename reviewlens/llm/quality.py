"""A text quality classifier on random-indexing word vectors.

Every word has a sparse random index vector. A word's own vector is the sum of
the index vectors of its neighbours over the whole corpus, so words used alike
get similar vectors. A document is the mean of its words' vectors, and a small
two-layer network turns that into a probability, whose temperature is fitted
on examples that the network has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .byte_words import IS_SPACE, blocks, span_hashes
from .sketches import summed_counts

#: Words share this many vectors by hash, so the table of vectors has a fixed size.
WORDS = 1 << 14
DIMENSIONS = 32
NONZERO = 2
NEIGHBOURS = 2

_KIND = np.full(256, 2, np.uint8)  # 0 white space, 1 letters, 2 anything else
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[IS_SPACE] = 0


def word_numbers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of a block (runs of letters or of other characters), and where each text's words begin."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    bounds = np.flatnonzero(change)
    solid = kind[bounds[:-1]] > 0
    starts, ends = bounds[:-1][solid], bounds[1:][solid]
    return (span_hashes(data, starts, ends) % np.uint64(WORDS)).astype(np.int64), np.searchsorted(starts, offsets)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero elements of every word's index vector."""
    random = np.random.default_rng(7)
    return random.integers(0, DIMENSIONS, (WORDS, NONZERO)), random.choice([-1, 1], (WORDS, NONZERO))


def _neighbour_sums(batches) -> np.ndarray:
    places, signs = _index_vectors()
    total = np.zeros(WORDS * DIMENSIONS)
    for batch in batches:
        for _, data, offsets in blocks(batch.column(0)):
            words, first = word_numbers(data, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            keys, weights = [], []
            for gap in range(1, NEIGHBOURS + 1):
                near = np.flatnonzero(text[gap:] == text[:-gap])
                for a, b in ((words[near], words[near + gap]), (words[near + gap], words[near])):
                    for i in range(NONZERO):
                        keys.append(a * DIMENSIONS + places[b, i])
                        weights.append(signs[b, i])
            total += np.bincount(np.concatenate(keys), np.concatenate(weights), WORDS * DIMENSIONS)
    return total


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit-length vectors of all hashed words, from the neighbours of every word of every text."""
    sums = summed_counts(docs.select(text_col), WORDS * DIMENSIONS, _neighbour_sums).reshape(WORDS, DIMENSIONS).astype(float)
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return (sums / np.maximum(length, 1)).astype(np.float32)


def pooled(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """The mean word vector of every text; zero for texts without words."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for row, data, offsets in blocks(texts):
        words, first = word_numbers(data, offsets)
        size = np.diff(first)
        filled = np.flatnonzero(size)
        if len(filled):
            out[row + filled] = np.add.reduceat(vectors[words], first[filled], axis=0) / size[filled, None]
    return out


@dataclass(frozen=True)
class Network:
    """Two layers on standardised inputs; the logit is divided by a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.centre) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500, seed: int = 1) -> Network:
    """Train on four fifths of the examples (Adam, full batch) and fit the temperature on the others."""
    if not len(x):
        return Network(np.zeros(DIMENSIONS), np.ones(DIMENSIONS), np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), 0.0)
    random = np.random.default_rng(seed)
    aside = np.arange(len(x)) % 5 == 4
    centre, scale = x.mean(0), x.std(0) + 1e-6
    z, t = (x[~aside] - centre) / scale, y[~aside].astype(float)
    parameters = [random.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = parameters
        h = np.tanh(z @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -50, 50))) - t) / len(t)
        back = np.outer(error, w2) * (1 - h ** 2)
        slopes = [z.T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            parameters[i] = parameters[i] - 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    w1, b1, w2, b2 = parameters
    network = Network(centre, scale, w1, b1, w2, float(b2[0]))
    if not aside.any():
        return network
    logits, truth = network.logits(x[aside]), y[aside]
    loss = lambda t: np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean()
    return Network(centre, scale, w1, b1, w2, float(b2[0]), float(min(np.geomspace(0.25, 8, 60), key=loss)))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_score(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Column:
    """Fit the classifier and return the score of column ``text`` (0 to 1, higher is better).

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; other values are ignored). Word vectors come from all
    texts; the network learns from at most ``max_examples`` labelled documents
    outside the held-out fifth, chosen by a hash of the id. Scores depend on the
    text alone, so repeated rows score alike. NULL and empty texts have
    a score too. Without labels every score is 0.5.
    """
    vectors = word_vectors(docs)
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    @F.arrow_udf("array<float>")
    def features(text: pa.Array) -> pa.Array:
        return pa.array(list(pooled(vectors, text)), pa.list_(pa.float32()))

    examples = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .select("doc_id", "quality", features("text").alias("x")).toPandas().sort_values("doc_id", kind="stable"))
    x = np.array(examples["x"].tolist(), float).reshape(-1, DIMENSIONS)
    order = np.random.default_rng(0).permutation(len(x))
    network = fit_network(x[order], examples["quality"].to_numpy()[order])

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(network.probability(pooled(vectors, text)), pa.float64())

    return score(F.col("text"))
