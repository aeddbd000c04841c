"""Near-duplicate documents by MinHash sketches, banding and an exact check.

A document is the set of its distinct word sequences (shingles).  Its sketch
has ``BINS`` coordinates, filled by rounds: each round throws every shingle
into one bin with a fresh hash, and a bin keeps the smallest hash of the first
round that reached it.  After ``BINS`` random rounds, one more round for each
bin throws all shingles there, so that even a single shingle fills the whole
sketch.  Two sketches agree in a coordinate with the probability that their
sets' intersection has to their union.

Documents with the same set are one node.  Nodes whose sketches agree in all
coordinates of a band share a bucket; each is compared on the full sets with
the bucket's first and last node.  Members of a bucket that this leaves outside
its largest component are then compared with a few other members, and where
that finds no link, with all members of other components.  So a large group of copies costs a few comparisons for each member, and no pair
that shares a bucket is left open.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.components import connected_components
from vidlake.llm.stored import stored

BINS = 128
BAND = 4  # coordinates to a band: a pair at a similarity of 0.8 shares none of the 32 bands once in 20 million
BLOCK = 512  # members of a large bucket that are compared at a time
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct sequences of ``words`` words.

    A-Z is lower-cased and words end at ASCII white space.  A shorter text is
    one sequence; null and blank texts have none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    h = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, found)), dtype=">u8").astype(np.uint64)
    length = min(words, len(h))
    total = h[: len(h) - length + 1]
    for k in range(1, length):
        total = _mixed(total) + h[k : len(h) - length + 1 + k]
    return np.unique(_mixed(total))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """``BINS`` coordinates of a set of at least one hash."""
    bin_bits, round_bits = np.uint64(BINS.bit_length() - 1), np.uint64((2 * BINS).bit_length())
    cuts = np.arange(BINS, dtype=np.uint64) << (np.uint64(64) - bin_bits)
    result, empty, start = np.zeros(BINS, dtype=np.uint64), np.ones(BINS, dtype=bool), 0
    while empty.any():
        # As many rounds at a time as usually fill every bin.
        rounds = np.arange(start, min(2 * BINS, start + max(1, 8 * BINS // len(hashes))), dtype=np.uint64)
        thrown = _mixed(hashes[None, :] + (rounds[:, None] + np.uint64(1)) * _ODD)
        bins = thrown >> (np.uint64(64) - bin_bits)
        bins = np.where(rounds[:, None] < BINS, bins, rounds[:, None] - np.uint64(BINS))
        # bin, round and hash in one number: the least of each bin is what the bin keeps.
        keys = np.sort(((bins << round_bits | rounds[:, None]) << (np.uint64(64) - bin_bits - round_bits) | thrown << bin_bits >> (bin_bits + round_bits)).ravel())
        at = np.minimum(np.searchsorted(keys, cuts), len(keys) - 1)
        hit = empty & (keys[at] >> (np.uint64(64) - bin_bits) == np.arange(BINS, dtype=np.uint64))
        result[hit] = keys[at][hit]
        empty &= ~hit
        start += len(rounds)
    return result


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One key for each band, which also tells bands apart."""
    rows = coordinates.reshape(-1, BAND)
    total = np.arange(len(rows), dtype=np.uint64)
    for k in range(BAND):
        total = _mixed(total) + rows[:, k]
    return _mixed(total)


def near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document: its id, n_shingles and component_id.

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    shingle sets; component_id is the smallest id in the connected component.
    Documents without words are linked with nothing and keep their own id.
    Ids can be of any type with an order.  Rows may repeat an id: each row's own
    text counts.  A component is named by a null id only if it has no other.  An
    empty table gives an empty result.
    """
    documents = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    @F.pandas_udf("n_shingles long, set_key binary, bands array<long>")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def one(value):
            hashes = shingles(value, words)
            bands = band_keys(sketch(hashes)).view(np.int64) if len(hashes) else None
            return len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), bands

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["n_shingles", "set_key", "bands"])

    rows = stored(documents.select("doc_id", F.md5("text").alias("text_key"), sketched("text").alias("s")).select("doc_id", "text_key", "s.*"), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(first, F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    nodes = stored(sets.select(F.monotonically_increasing_id().alias("node"), "set_key", "first.doc_id", "first.text_key", "n", "bands"), "nodes")

    buckets = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    ends = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(buckets.join(ends, "bucket"), "buckets")
    pairs = members.select("node", F.explode(F.array("low", "high")).alias("other")).where("node <> other")
    links = linked(documents, nodes, pairs, words, percent)
    components = connected_components(links)
    for every_pair in (False, True):
        placed = members.join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
        parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        largest = parts.groupBy("bucket").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts"))
        open_buckets = largest.where("parts > 1").select("bucket", "main")
        outside = stored(placed.join(open_buckets, "bucket").where("component <> main"), "outside")
        if every_pair:
            left = remaining_pairs(documents, nodes, placed, outside, words, percent)
        else:
            # Most outsiders of a large group of copies are linked to one of a few members.
            by = [F.xxhash64("bucket", "node", F.lit(k)) for k in range(2)]
            member = F.struct(F.col("node").alias("other"), F.col("component").alias("other_component"))
            some = F.array(*[f(member, h) for h in by for f in (F.min_by, F.max_by)])
            others = placed.groupBy("bucket").agg(some.alias("some")).select("bucket", F.explode("some").alias("o")).select("bucket", "o.*")
            others = others.join(outside.select("bucket", "node", "component"), "bucket")
            left = others.where("component <> other_component").select("node", "other")
        more = linked(documents, nodes, left, words, percent)
        if not more.isEmpty():
            links = links.union(more)
            components = connected_components(links)

    named = nodes.join(components, "node", "left").select("set_key", "doc_id", F.coalesce("component", "node").alias("component"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.select("set_key", "component").join(names, "component")
    result = rows.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", component_id.alias("component_id"))


def remaining_pairs(documents: DataFrame, nodes: DataFrame, placed: DataFrame, outside: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of a bucket's outside members with members of its other components.

    Small buckets give all such pairs.  Large ones are compared here, blocks of
    outside members with blocks of all members, and give only the pairs whose
    sets are similar enough by 32-bit hashes, which never count too little.
    """
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("all")).join(outside.groupBy("bucket").agg(F.count("*").alias("out")), "bucket")
    sizes = stored(sizes, "bucket-sizes")
    small, large = sizes.where(f"all * out <= {BLOCK}"), sizes.where(f"all * out > {BLOCK}")
    other = placed.select("bucket", F.col("node").alias("other"), F.col("component").alias("other_component"))
    pairs = outside.join(small, "bucket").join(other, "bucket").where("component <> other_component").select("node", "other")

    def blocks(rows: DataFrame, own: str, opposite: str, side: int) -> DataFrame:
        rows = rows.select("bucket", "node", "component").join(large, "bucket")
        own_block = F.pmod(F.xxhash64("node"), F.ceil(F.col(own) / BLOCK)).alias(f"block{side}")
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(opposite) / BLOCK) - 1)).alias(f"block{1 - side}")
        return rows.select("bucket", "node", "component", F.lit(side).alias("side"), own_block, every)

    columns = ["bucket", "block0", "block1", "side", "node", "component"]
    cells = blocks(outside, "out", "all", 0).select(columns).union(blocks(placed, "all", "out", 1).select(columns))
    cells = cells.join(full_sets(documents, nodes, cells.select("node").distinct(), words, "array<int>"), "node")

    def similar(cell: pd.DataFrame) -> pd.DataFrame:
        sets = [np.unique(s) for s in cell["s"]]
        sizes = np.array([len(s) for s in sets])
        _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of one member only can't be shared.
        common = np.flatnonzero(holders > 1)
        place = np.full(len(holders), -1)
        place[common] = np.arange(len(common))
        row, column = np.repeat(np.arange(len(sets)), sizes), place[column]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
        for first in range(0, len(common), 4096):
            part = (column >= first) & (column < first + 4096)
            has = np.zeros((len(sets), 4096), dtype=np.float32)
            has[row[part], column[part] - first] = 1
            shared += has @ has.T
        side, component, node = (cell[c].to_numpy() for c in ("side", "component", "node"))
        near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared) - 100
        a, b = np.nonzero(near & (side[:, None] == 0) & (side[None, :] == 1) & (component[:, None] != component[None, :]))
        return pd.DataFrame({"node": node[a], "other": node[b]})

    return pairs.union(cells.groupBy("bucket", "block0", "block1").applyInPandas(similar, "node long, other long"))


def full_sets(documents: DataFrame, nodes: DataFrame, wanted: DataFrame, words: int, kind: str = "array<long>") -> DataFrame:
    """(node, s): the whole shingle sets of the wanted nodes, from their first documents' texts."""

    @F.pandas_udf(kind)
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t, words).view(np.int64).astype(np.int32 if kind == "array<int>" else np.int64))

    wanted = wanted.join(nodes.select("node", "doc_id", "text_key"), "node")
    texts = documents.select(F.col("doc_id").alias("id"), F.md5("text").alias("key"), "text")
    texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & F.col("key").eqNullSafe(F.col("text_key")))
    return stored(texts.dropDuplicates(["node"]).select("node", hashes("text").alias("s")), "sets")


def linked(documents: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (node, other) whose full sets are similar enough, as edges (a, b)."""
    sizes = nodes.select("node", "n")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    pairs = pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
    pairs = stored(pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")), "pairs")

    sets = full_sets(documents, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), words)
    both = pairs.join(sets.toDF("b", "s_b"), "b").join(sets.toDF("a", "s_a"), "a")
    shared = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("s_a", "s_b")).alias("shared"))
    return stored(shared.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"), "links")
