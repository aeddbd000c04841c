"""Language identification by sparse multinomial logistic regression.

A text becomes the TF-IDF weights of its hashed character 1-, 2- and 3-grams.
The weights of the regression are learned online with follow-the-regularised-
leader and an elastic-net penalty, which leaves most of them exactly zero; a
temperature fitted on held-back examples then turns the scores into calibrated
probabilities.  Whole texts are read, whatever their length.

Learning gathers two things: the document frequency of every feature over all
training texts (summed on the executors, at most ``FEATURES`` numbers reach
the driver), and a bounded sample of about ``examples`` labelled texts, spread
evenly over the languages, as feature vectors.  One executor learns from the
sample; only the weights reach the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
UNKNOWN = "und"
LEAST_SCORE = 0.7  # random letters stay below it, clean texts above
_BLOCK = 1 << 20  # characters hashed at a time, so that a huge text needs little memory
_SHIFT = np.uint32(17)  # leaves the upper 15 bits of a 32-bit hash


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of the hashed 1- to 3-grams of the lower-cased text."""
    counts = np.zeros(FEATURES, dtype=np.int64)
    text = text.lower()
    for start in range(0, len(text), _BLOCK):
        c = np.frombuffer(text[start : start + _BLOCK].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        one = c * np.uint32(2654435761)
        two = (one[:-1] ^ np.uint32(0x9E3779B9)) * np.uint32(2246822519) + one[1:]
        three = (two[:-1] ^ np.uint32(0x85EBCA6B)) * np.uint32(3266489917) + one[2:]
        grams = np.concatenate((one, two, three))
        grams ^= grams >> np.uint32(15)
        grams *= np.uint32(739982445)
        grams >>= _SHIFT
        counts += np.bincount(grams.astype(np.int64), minlength=FEATURES)
    ids = np.flatnonzero(counts)
    return ids, counts[ids]


@dataclass
class LanguageModel:
    """Learned weights; ``predict`` works on one text, ``column`` on a column of texts."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 0), dtype=np.float32))
    temperature: float = 1.0
    least_score: float = 0.0  # below it a text is in none of the languages

    def vector(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1.0 + np.log(counts)) * self.idf[ids]
        return x / max(np.sqrt(x @ x), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        ids, counts = ngram_features(text)
        p = softmax(self.vector(ids, counts) @ self.weights[ids] / self.temperature)
        best = int(np.argmax(p))
        return self.languages[best], float(p[best])

    def accepts(self, text: str | None) -> bool:
        """Whether the text is in a learned language; without any, whether it has a letter."""
        return has_letter(text) and (not self.languages or self.predict(text)[1] >= self.least_score)

    def accepted(self, text: Column) -> Column:
        """``accepts`` on a column of texts."""

        @F.pandas_udf("boolean")
        def accept(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.accepts(t) for t in texts], dtype=bool)

        return accept(text)

    def column(self, text: Column) -> Column:
        """struct(lang, score): the likeliest language and its probability."""

        @F.pandas_udf("lang string, score double")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame([self.predict(t) for t in texts], columns=["lang", "score"])

        return predict(text)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """Smoothed IDF of every feature over all rows of the one-column frame."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, documents = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                seen[ngram_features(text)[0]] += 1
                documents += 1
        ids = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": np.append(ids, -1), "df": np.append(seen[ids], documents)})

    totals = texts.mapInPandas(count, "feature int, df long").groupBy("feature").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(FEATURES + 1)
    df[totals["feature"].to_numpy()] = totals["df"].to_numpy()  # the number of documents stands last, at -1
    return np.log((1 + df[-1]) / (1 + df[:-1])) + 1.0


def sample_examples(labelled: DataFrame, examples: int) -> DataFrame | None:
    """About ``examples`` distinct (text, lang) rows as features, the same number
    of each language where there are enough; which ones depends on a hash only.
    None without any row."""
    distinct = labelled.select("lang", F.xxhash64("text")).distinct()  # copies are picked together, as one
    sizes = distinct.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(examples).collect()
    if not sizes:
        return None
    share = examples / len(sizes)
    rates = F.create_map(*[F.lit(v) for r in sizes for v in (r["lang"], min(1.0, share / r["count"]))])
    pick = F.xxhash64("text", "lang")

    @F.pandas_udf("ids array<int>, counts array<int>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_features(t) for t in texts], columns=["ids", "counts"])

    # 53 bits of the hash are exact as a double, so however small a rate is, the sample keeps its size.
    picked = labelled.where(F.shiftrightunsigned(pick, 11) < rates[F.col("lang")] * float(1 << 53))
    vectors = picked.select(pick.alias("pick"), "lang", features("text").alias("f"))
    return vectors.select("pick", "lang", "f.*").dropDuplicates(["pick"])


def list_items(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of an Arrow column as views of its memory."""
    return [chunk.values.to_numpy()[a:b] for chunk in column.chunks for a, b in pairwise(chunk.offsets.to_numpy())]


def train(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    examples: int = 4000,
    epochs: int = 4,
    alpha: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.001,
) -> LanguageModel:
    """Learn from all rows with a text and a language; others are left out.

    No such row gives a model that answers ``und`` for every text.  Repeated
    rows count once among the examples.  ``alpha`` is the learning rate, ``l1``
    and ``l2`` weigh the elastic-net penalty.
    """
    labelled = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sample = sample_examples(labelled, examples)
    if sample is None:
        return LanguageModel([], np.ones(FEATURES))
    idf = inverse_document_frequency(labelled.select("text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            # They stay in Arrow's memory: as Python lists they would take ten times as much.
            model = fit(pa.Table.from_batches(batches).sort_by("pick"), idf, epochs, alpha, l1, l2)
            rows = [(name, w.tobytes(), model.temperature, model.least_score) for name, w in zip(model.languages, model.weights.T, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["lang", "weights", "temperature", "least_score"])

    learned = sample.coalesce(1).mapInArrow(learn, "lang string, weights binary, temperature double, least_score double").collect()
    if not learned:
        return LanguageModel([], np.ones(FEATURES))
    weights = np.stack([np.frombuffer(r["weights"], dtype=np.float32) for r in learned], axis=1)
    return LanguageModel([r["lang"] for r in learned], idf, weights, learned[0]["temperature"], learned[0]["least_score"])


def fit(rows: pa.Table, idf: np.ndarray, epochs: int, alpha: float, l1: float, l2: float) -> LanguageModel:
    """Learn from examples (lang, ids, counts) in the order of their rows."""
    model = LanguageModel(sorted(set(rows["lang"].to_pylist())), idf)
    ids = list_items(rows["ids"])
    vectors = [model.vector(i, c).astype(np.float32) for i, c in zip(ids, list_items(rows["counts"]), strict=True)]
    labels = [model.languages.index(x) for x in rows["lang"].to_pylist()]
    order = np.random.default_rng(0).permutation(len(ids))
    kept_back = order[: len(order) // 5]

    z, n = np.zeros((2, FEATURES, len(model.languages)))

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((1.0 + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for k in order[len(kept_back) :]:
            i, x = ids[k], vectors[k]
            w = weights(i)
            error = softmax(x @ w)
            error[labels[k]] -= 1.0
            g = np.outer(x, error)
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    model.weights = weights(slice(None)).astype(np.float32)
    if len(kept_back):
        scores = [vectors[k] @ model.weights[ids[k]] for k in kept_back]

        def loss(t):
            return -sum(np.log(softmax(s / t)[labels[k]] + 1e-12) for s, k in zip(scores, kept_back, strict=True))

        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
        # No text is rejected that scores as high as a clean one held back from learning.
        model.least_score = min(LEAST_SCORE, *(float(softmax(x / model.temperature).max()) for x in scores))
    return model
