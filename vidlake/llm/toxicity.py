"""Toxicity scores by the nearest labelled examples.

A text is compared with a bounded set of labelled examples by exact cosine
similarity of TF-IDF vectors.  Its terms are all words and five-letter word
beginnings of the examples, so a copy of an example always finds it; document
frequencies are taken over all documents.  Terms weigh more the better they tell
the two labels apart (chi-square test).  The nearest examples vote, each with a
weight that falls with its distance; a logistic curve fitted on the examples'
own votes, each without itself and its copies, turns the vote into a calibrated
probability.

The examples lie in an inverted index by blocks of similar ones.  For every term
and block it holds the highest weight, which bounds the similarity of a whole
block; blocks that can't hold a neighbour are skipped.  Terms that many examples
share have their weights in a matrix, so texts are compared many at a time.
"""

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.stored import stored
from vidlake.llm.words import in_groups, ranges, split_words

PREFIX = 5
BLOCK = 64  # examples
TOGETHER = 256  # similar texts that are compared with the same blocks
FEW = 8  # texts whose rare terms are added up together, as the postings of more would fill the memory
SHARED = 250  # examples from which on a term's weights lie in the matrix
DIGITS = 5  # of cosines that count
LEAST_WEIGHT = 0.05  # of a term that says nothing about the label, against the most telling ones
GROUP_BYTES = 2 << 20  # of text whose terms are counted together
PART_BYTES = 1 << 20  # of a packed model, on its way to the driver
OTHERS = r"[^\pL\pN_]+"  # what parts words


def distinct_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-cased words, the word number of each occurrence, and its text."""
    words, counts = split_words(pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), OTHERS, " "))
    words = words.dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.repeat(np.arange(len(texts)), counts)


def beginnings(words: pa.Array) -> pa.Array:
    """The first letters of longer words marked by ``*``, else null."""
    marked = pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, PREFIX), "*", "")
    return pc.if_else(pc.greater(pc.utf8_length(words), PREFIX), marked, None)


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of the vocabulary's terms, in order of text and term."""
    words, occurrences, owners = distinct_terms(texts)
    keys = []
    for terms in (words, beginnings(words)):
        number = pc.index_in(terms, value_set=vocabulary, skip_nulls=True).fill_null(-1).to_numpy()[occurrences]
        keys.append(owners[number >= 0] * max(len(vocabulary), 1) + number[number >= 0])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys // max(len(vocabulary), 1), keys % max(len(vocabulary), 1), counts


@dataclass
class ToxicityModel:
    """Indexed examples; ``score`` works on an array of texts."""

    base_rate: float = 0.0
    neighbours: int = 15
    curve: tuple[float, float] = (1.0, 0.0)
    vocabulary: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    idf: np.ndarray = field(default_factory=lambda: np.zeros(0))
    # By example, similar ones together:
    example_ids: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    toxic: np.ndarray = field(default_factory=lambda: np.zeros(0))
    copies: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    stands_for: np.ndarray = field(default_factory=lambda: np.zeros(0))  # labelled documents behind an example
    # The index: weights of terms that many examples share, their block maxima, and the postings of the others.
    column_of: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int32))
    matrix: np.ndarray = field(default_factory=lambda: np.zeros((0, 0, 0), dtype=np.float32))
    peaks: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), dtype=np.float32))
    postings_of: np.ndarray = field(default_factory=lambda: np.zeros(1, dtype=np.int64))
    holders: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int32))
    values: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.float32))

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, weight) of the known terms; each text's TF-IDF weights have unit length."""
        owners, terms, counts = count_terms(texts, self.vocabulary)
        weights = (1.0 + np.log(counts)) * self.idf[terms]
        lengths = np.sqrt(np.bincount(owners, weights=weights**2, minlength=len(texts)))
        return owners, terms, weights / lengths[owners]

    def index(self, holders: np.ndarray, terms: np.ndarray, values: np.ndarray) -> None:
        """Build the index from postings (example, term, weight)."""
        shared = np.bincount(terms, minlength=len(self.vocabulary)) >= SHARED
        self.column_of = np.where(shared, np.cumsum(shared) - 1, -1).astype(np.int32)
        blocks, dense = -(-len(self.toxic) // BLOCK), shared[terms]
        self.matrix = np.zeros((int(shared.sum()), blocks, BLOCK), dtype=np.float32)
        self.matrix[self.column_of[terms[dense]], holders[dense] // BLOCK, holders[dense] % BLOCK] = values[dense]
        self.peaks = self.matrix.max(axis=2)
        order = np.flatnonzero(~dense)[np.argsort(terms[~dense], kind="stable")]
        self.holders, self.values = holders[order].astype(np.int32), values[order].astype(np.float32)
        self.postings_of = np.searchsorted(terms[order], np.arange(len(self.vocabulary) + 1))

    def cosines(self, owners: np.ndarray, terms: np.ndarray, weights: np.ndarray, count: int, left_out: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """For each of ``count`` texts its number and its cosines with all examples, 0 in skipped blocks.

        ``left_out`` names for every text the copies that it isn't compared with.
        """
        width, blocks, block = self.matrix.shape
        size = blocks * block
        column = self.column_of[terms]
        texts = np.zeros((count, width), dtype=np.float32)
        texts[owners[column >= 0], column[column >= 0]] = weights[column >= 0]
        bounds = texts @ self.peaks
        owners, terms, weights = owners[column < 0], terms[column < 0], weights[column < 0]
        order = np.argsort(bounds.argmax(axis=1), kind="stable")
        cuts = np.searchsorted(owners, np.arange(count + 1))
        for part in np.split(order, range(TOGETHER, count, TOGETHER)):
            rare = np.zeros((len(part), size))
            for first in range(0, len(part), FEW):
                few = part[first : first + FEW]
                entries = ranges(cuts[few], cuts[few + 1])
                row = np.repeat(np.arange(len(few)), cuts[few + 1] - cuts[few])
                a, b = self.postings_of[terms[entries]], self.postings_of[terms[entries] + 1]
                postings = ranges(a, b)
                places = np.repeat(row, b - a) * size + self.holders[postings]
                found = np.bincount(places, weights=self.values[postings] * np.repeat(weights[entries], b - a), minlength=len(few) * size)
                rare[first : first + FEW] = found.reshape(len(few), size)
            rare = rare.reshape(len(part), blocks, block)
            bound = bounds[part] + rare.max(axis=2)
            cosines, least = np.zeros_like(rare), np.zeros(len(part))
            promising = np.zeros(blocks, dtype=bool)
            promising[np.argsort(-bound.mean(axis=0))[: blocks // 8 + 1]] = True
            for chosen in (promising, ~promising):
                chosen = np.flatnonzero(chosen & ((bound > 0) & (bound >= least[:, None] - 10.0**-DIGITS)).any(axis=0))
                shared = texts[part] @ self.matrix[:, chosen].reshape(width, len(chosen) * block)
                cosines[:, chosen] = rare[:, chosen] + shared.reshape(len(part), len(chosen), block)
                flat = cosines.reshape(len(part), size)
                if left_out is not None:
                    flat[:, : len(self.copies)][left_out[part][:, None] == self.copies] = 0.0
                if size > self.neighbours:
                    least = np.partition(flat, -self.neighbours, axis=1)[:, -self.neighbours]
            yield from zip(part.tolist(), flat.round(DIGITS), strict=True)

    def nearest(self, cosines: np.ndarray) -> np.ndarray:
        """The nearest examples that share a term; ties go to the smaller id."""
        least = np.partition(cosines, -self.neighbours)[-self.neighbours] if len(cosines) > self.neighbours else 0.0
        found = np.flatnonzero((cosines >= least) & (cosines > 0))
        return found[np.lexsort((self.example_ids[found], -cosines[found]))][: self.neighbours]

    def votes(self, texts: pa.Array, left_out: np.ndarray | None = None) -> list[tuple[float, np.ndarray] | None]:
        """For each text the share of toxic examples among the nearest by weight, the
        base rate counting as half a vote, and these examples; None without a known term."""
        votes: list = [None] * len(texts)
        owners, terms, weights = self.vectors(texts)
        known = np.bincount(owners, minlength=len(texts)) > 0
        for text, cosines in self.cosines(owners, terms, weights, len(texts), left_out) if len(terms) else ():
            if known[text]:
                found = self.nearest(cosines)
                near = self.stands_for[found] / (1.1 - np.minimum(cosines[found], 1.0))
                votes[text] = float((near @ self.toxic[found] + 0.5 * self.base_rate) / (near.sum() + 0.5)), found
        return votes

    def score(self, texts: pa.Array) -> pa.Array:
        """struct(score, evidence) of each text: how probably it is toxic, and the examples that speak for it."""
        scores, evidence = [], []
        slope, shift = self.curve
        for vote in self.votes(texts):
            scores.append(float(1.0 / (1.0 + np.exp(-(slope * _logit(vote[0]) + shift)))) if vote else self.base_rate)
            evidence.append(self.example_ids[vote[1]] if vote else np.zeros(0, dtype=np.int64))
        borders = np.append(0, np.cumsum([len(e) for e in evidence])).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(borders), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *evidence])))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), listed], ["score", "evidence"])


@dataclass
class TrainedModel:
    """A model as the driver holds it: shared as the executor that built it packed it, and its calibration."""

    packed: Broadcast
    curve: tuple[float, float] = (1.0, 0.0)

    def load(self) -> ToxicityModel:
        return replace(pickle.loads(zlib.decompress(self.packed.value)), curve=self.curve)

    def column(self, text: Column) -> Column:
        """struct(score, evidence) of a column of texts.  Texts without a known term get the base rate."""

        @F.arrow_udf("score double, evidence array<long>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = self.load()
            for texts in batches:
                yield pa.concat_arrays([model.score(group) for group in in_groups(texts, GROUP_BYTES, 1024)] or [model.score(texts)])

        return score(text)


def _context():
    from pyspark import SparkContext

    return SparkContext.getOrCreate()


def _logit(p):
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def sample_labels(labels: DataFrame, per_label: int) -> DataFrame:
    """At most ``per_label`` documents of each label, chosen by a hash of their ids."""
    one_each = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    return one_each.where("toxic = 0").orderBy(*order).limit(per_label).union(one_each.where("toxic = 1").orderBy(*order).limit(per_label))


def with_copies_marked(examples: DataFrame) -> DataFrame:
    """The examples with ``copy``, the same number for copies of one text: those
    whose smallest hash of their five-word sequences is the same."""

    @F.pandas_udf("long")
    def smallest_hash(texts: pd.Series) -> pd.Series:
        def smallest(text):
            words = text.lower().split()
            return min(zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4)))

        return texts.map(smallest).astype("int64")

    return examples.withColumn("copy", smallest_hash("text"))


def terms_of_examples(examples: DataFrame) -> DataFrame:
    """One row: the sorted terms of all examples, and who holds which how often.

    One task counts them, as the examples are few.  They are numbered in the
    order of their rows, which the other columns (doc_id, toxic, copy) keep.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending"), ("copy", "ascending"), ("text", "ascending")])
        texts = rows["text"].combine_chunks()
        words = distinct_terms(texts)[0]
        vocabulary = pc.unique(pa.concat_arrays([words, beginnings(words)])).drop_null()
        vocabulary = vocabulary.take(pc.sort_indices(vocabulary))
        found = count_terms(texts, vocabulary)
        numbers = [*found, *(rows[c].to_numpy() for c in ("doc_id", "toxic", "copy"))]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), pa.array(n.astype(np.int64))) for n in numbers]
        terms = pa.ListArray.from_arrays(pa.array([0, len(vocabulary)], pa.int32()), vocabulary)
        yield pa.RecordBatch.from_arrays([terms, *lists], ["terms", "holders", "numbers", "counts", "doc_id", "toxic", "copy"])

    schema = "terms array<string>, holders array<long>, numbers array<long>, counts array<long>, doc_id array<long>, toxic array<long>, copy array<long>"
    typed = examples.select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"), "copy", "text")
    return stored(typed.coalesce(1).mapInArrow(count, schema), "toxicity-terms")


def telling_weights(holders: np.ndarray, numbers: np.ndarray, toxic: np.ndarray, copies: np.ndarray, size: int) -> np.ndarray:
    """How well each term tells the labels apart, from ``LEAST_WEIGHT`` on.

    Copies share their words by descent, which would make any of those words look
    telling, so only one of each group is counted.  The weight is half of the
    greatest where the difference is just beyond chance (Bonferroni correction).
    """
    first = np.zeros(len(toxic), dtype=bool)
    first[np.unique(np.stack([copies, toxic]), axis=1, return_index=True)[1]] = True
    a, b = (np.bincount(numbers[(first & (toxic == label))[holders]], minlength=size).astype(float) for label in (1, 0))
    n1, n0 = int((first & (toxic == 1)).sum()), int((first & (toxic == 0)).sum())
    total = n1 + n0
    difference = np.maximum(np.abs(a * (n0 - b) - b * (n1 - a)) - total / 2, 0.0)
    chi_square = total * difference**2 / np.maximum(n1 * n0 * (a + b) * (total - a - b), 1.0)
    chance = NormalDist().inv_cdf(1 - 0.025 / max(1, int((a + b >= 4).sum()))) ** 2
    return LEAST_WEIGHT + chi_square / (chi_square + chance)


def document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> tuple[np.ndarray, int]:
    """In how many of all texts each term of the vocabulary occurs, and how many texts there are."""
    shared = _context().broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(len(shared.value), dtype=np.int64), 0
        for batch in batches:
            for group in in_groups(batch.column(0), GROUP_BYTES):
                seen += np.bincount(count_terms(group, shared.value)[1], minlength=len(seen))
            documents += batch.num_rows
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms, -1).astype(np.int32)), pa.array(np.append(seen[terms], documents))], ["term", "df"])

    rows = texts.mapInArrow(count, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(vocabulary) + 1)
    df[rows["term"].to_numpy()] = rows["df"].to_numpy()  # the number of documents stands last, at -1
    return df[:-1], int(df[-1])


def in_similar_order(holders: np.ndarray, numbers: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Examples sorted by their three heaviest terms, heaviest first."""
    order = np.lexsort((numbers, -values, holders))
    starts = np.searchsorted(holders[order], np.arange(size + 1))
    heaviest = [np.where(starts[:-1] + i < starts[1:], np.append(numbers[order], [0] * 3)[starts[:-1] + i], -1) for i in range(3)]
    return np.lexsort(heaviest[::-1])


def train(documents: DataFrame, labels: DataFrame, per_label: int = 2500, neighbours: int = 15) -> TrainedModel:
    """Index at most ``per_label`` documents (doc_id, text) of each label (doc_id, toxic).

    Only rows of ``labels`` are learned from.  A document labelled more than
    once counts as toxic if any of its labels says so; null labels and ids and
    labels without a document are left out.  Without examples of both labels the model gives
    every text the share of toxic labels (0 without any).

    One executor builds the index; the driver only passes it on.
    """
    known = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect()}
    model = ToxicityModel(known[1] / max(1, known[0] + known[1]), neighbours)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample_labels(labels, per_label)), "doc_id").where("text IS NOT NULL")
    texts = stored(with_copies_marked(texts), "toxicity-examples")
    sizes = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not all(sizes.values()):
        return TrainedModel(_context().broadcast(packed(model)))
    standing = np.array([known[0] / sizes[0], known[1] / sizes[1]])  # labelled documents behind an example, by label
    terms = terms_of_examples(texts)
    df, documents_seen = document_frequencies(documents.select("text"), terms.select("terms").toArrow()["terms"].combine_chunks().values)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                index_examples(model, batch, df, documents_seen, standing)
                whole = packed(model)
                parts = [whole[i : i + PART_BYTES] for i in range(0, len(whole), PART_BYTES)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "packed"])

    # In small parts, as the driver's JVM would copy one large value several times.
    parts = terms.mapInArrow(build, "part int, packed binary").toArrow().sort_by("part")
    trained = TrainedModel(_context().broadcast(b"".join(parts["packed"].to_pylist())))
    votes = votes_of_examples(texts, trained)
    toxic = votes["toxic"].to_numpy(dtype=int)
    weight = standing[toxic] / votes.groupby("copy")["copy"].transform("size").to_numpy()
    return replace(trained, curve=fit_curve(_logit(votes["vote"].to_numpy()), toxic.astype(float), weight))


def packed(model: ToxicityModel) -> bytes:
    return zlib.compress(pickle.dumps(model, protocol=5), level=1)


def index_examples(model: ToxicityModel, row: pa.RecordBatch, df: np.ndarray, documents_seen: int, standing: np.ndarray) -> None:
    """Fill the model from the row of ``terms_of_examples`` and the document frequencies of its terms."""
    holders, numbers, counts, ids, toxic, copies = (row.column(c).values.to_numpy() for c in ("holders", "numbers", "counts", "doc_id", "toxic", "copy"))
    model.vocabulary = row.column("terms").values
    model.idf = (np.log((1 + documents_seen) / (1 + df)) + 1.0) * telling_weights(holders, numbers, toxic, copies, len(df))
    values = (1.0 + np.log(counts)) * model.idf[numbers]
    lengths = np.sqrt(np.bincount(holders, weights=values**2, minlength=len(ids)))
    order = in_similar_order(holders, numbers, values, len(ids))
    model.example_ids, model.toxic, model.copies = ids[order], toxic[order].astype(float), copies[order]
    model.stands_for = standing[toxic[order]]
    model.index(np.argsort(order)[holders], numbers, values / lengths[holders])


def votes_of_examples(examples: DataFrame, model: TrainedModel) -> pd.DataFrame:
    """(toxic, copy, vote) of every example with a term, by the others that aren't its copies."""

    @F.arrow_udf("double")
    def vote(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = model.load()
        for texts, copies in batches:
            yield pa.array([v and v[0] for v in index.votes(texts, copies.to_numpy())], pa.float64())

    parts = examples.repartition(examples.sparkSession.sparkContext.defaultParallelism)
    return parts.select("toxic", "copy", vote("text", "copy").alias("vote")).where("vote IS NOT NULL").orderBy("copy", "toxic", "vote").toPandas()


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve by damped Newton steps, with a weak pull to (1, 0)."""
    w = np.array([1.0, 0.0])
    design = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + (w - [1.0, 0.0])
        step = np.linalg.solve(design.T @ (design * (weight * p * (1 - p))[:, None]) + np.eye(2), gradient)
        w = w - np.clip(step, -1.0, 1.0)
    return max(float(w[0]), 0.0), float(w[1])
