"""Pack tokenised documents into training sequences, similar documents together.

Texts are tokenised with a vocabulary file, each followed by an end token, and
cut into segments of at most ``window`` tokens.  A full segment is a sequence
of its own; the shorter rests are put in an order that brings similar ones
together, and cut into shards of a bounded number of tokens.  Every shard has a
BM25 inverted index over token ids, with document frequencies taken over the
whole corpus.  A seed document opens a window, and the index returns its nearest
unused neighbours, which fill the window greedily, best first; the last is cut
where the window ends, and its rest seeds the next.  What is left at the end of
a shard is cut into sequences whose lengths are powers of two, so no padding is
needed at all.

The order is that of a few tokens drawn from each text, by a weighted MinHash:
two texts draw the same token as often as their TF-IDF weights overlap, however
many other texts there are.  Texts that share their first token are ordered by
the next, so a group larger than a shard is cut between its less similar parts.
"""

import json
import os
import unicodedata
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidlake.llm.stored import stored
from vidlake.llm.words import in_groups, ranges, split_words

WINDOW = 4096
IDS = 1 << 16  # most that a vocabulary may have
SHARD_TOKENS = 1 << 19
CACHED_WORDS = 1_000_000
GROUP_BYTES = 8 << 20  # of text whose distinct words are looked up together
GROUP_TOKENS = 1 << 19  # whose distinct ones are found together
SAMPLED = 100  # pieces to a range, by which its borders are set
K1, B = 1.2, 0.75
DRAWS = 3  # tokens of 16 bits, which fit in a long
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of words as 16-bit numbers, from the tokenizer at first sight.

    The vocabulary splits text at white space before anything else, so a text's
    ids are those of its words one after another.  When many words are known,
    those not met in the last texts are forgotten.
    """

    def __init__(self, vocabulary_json: str):
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > IDS:
            raise ValueError("the vocabulary has more than 65,536 ids")
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.folds_case = self._ids("ABC") == self._ids("abc")
        # A full stop or comma after a last letter is a token of its own, and needs no second entry for the word.
        self.stops = {c: self._ids(c)[0] for c in ".," if len(self._ids(c)) == 1 and all(self._ids(a + c) == self._ids(a) + self._ids(c) for a in ("ab", "é", "я"))}
        settings = json.loads(vocabulary_json)
        suffix = settings["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(IDS, dtype=bool)
        for piece, i in self.tokenizer.get_vocab().items() if suffix else ():
            self.ends_word[i] = piece.endswith(suffix)
        # Most words are in normal form already, and normalising takes longer than all the rest.
        steps = (settings.get("normalizer") or {}).get("normalizers") or [settings.get("normalizer")]
        self.keeps_lower = all(n is None or n["type"] in ("NFC", "Lowercase") or n.get("pattern") == {"Regex": r"\s+"} and n["content"] == " " for n in steps)
        self.unnormalised = Tokenizer.from_str(json.dumps(settings | {"normalizer": None, "truncation": None, "padding": None}))
        self.words, self.lengths, self.ids = pa.array([], pa.string()), np.zeros(0, dtype=np.int64), np.zeros(0, dtype="<u2")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def folded(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words as they are looked up, and the id of a stop taken off their ends, or -1."""
        stop_ids = np.full(len(words), -1)
        if self.folds_case:
            original, words = words, pc.ascii_lower(words)
            for special in self.special:
                words = pc.if_else(pc.match_substring(words, special), original, words)
        for stop, i in self.stops.items():
            ends = np.flatnonzero(pc.ends_with(words, stop).to_numpy(zero_copy_only=False))
            some = words.take(pa.array(ends))
            whole = pc.match_substring_regex(some, rf"\pL[{stop}]$").to_numpy(zero_copy_only=False)
            mask = np.zeros(len(words), dtype=bool)
            mask[ends[whole]] = True
            stop_ids[mask] = i
            words = pc.replace_with_mask(words, pa.array(mask), pc.utf8_slice_codeunits(some.filter(pa.array(whole)), 0, -1))
        return words, stop_ids

    def learn(self, words: list[str]) -> None:
        # Purely alphabetic words have one word end each, so many can be encoded as one text.
        normal, others, rest = [], [], []
        for w in words:
            kind = rest if not w.isalpha() else normal if self.keeps_lower and w == w.lower() and unicodedata.is_normalized("NFC", w) else others
            kind.append(w)
        lengths, ids = [self.lengths], [self.ids]
        for tokenizer, some in ((self.unnormalised, normal), (self.tokenizer, others)):
            for i in range(0, len(some), 500):
                part = some[i : i + 500]
                found = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype="<u2")
                ends = np.flatnonzero(self.ends_word[found]) + 1
                if len(ends) != len(part):
                    found, ends = self._one_by_one(part)
                ids.append(found)
                lengths.append(np.diff(ends, prepend=0))
        found, ends = self._one_by_one(rest)
        self.words = pa.concat_arrays([self.words, pa.array(normal + others + rest, pa.string())])
        self.lengths, self.ids = np.concatenate([*lengths, np.diff(ends, prepend=0)]), np.concatenate([*ids, found])

    def _one_by_one(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in encoded for i in ids], dtype="<u2"), np.cumsum([len(ids) for ids in encoded], dtype=np.int64)

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some distinct words one after another, and how many each has."""
        words, stops = self.folded(words)
        if len(self.words) > CACHED_WORDS:
            met = np.unique(pc.index_in(words, value_set=self.words).drop_null().to_numpy())
            ends = np.cumsum(self.lengths)[met]
            self.ids = self.ids[ranges(ends - self.lengths[met], ends)]
            self.words, self.lengths = self.words.take(pa.array(met)), self.lengths[met]
        found = pc.index_in(words, value_set=self.words)
        known, new = found.fill_null(-1).to_numpy().copy(), words.filter(found.is_null())
        if len(new):
            before = len(self.words)
            self.learn(new.unique().to_numpy(zero_copy_only=False).tolist())
            known[known < 0] = before + pc.index_in(new, value_set=self.words.slice(before)).to_numpy()
        ends, lengths = np.cumsum(self.lengths)[known], self.lengths[known]
        whole = lengths + (stops >= 0)
        ids = np.empty(whole.sum(), dtype="<u2")
        starts = np.cumsum(whole) - whole
        ids[ranges(starts, starts + lengths)] = self.ids[ranges(ends - lengths, ends)]
        ids[(starts + lengths)[stops >= 0]] = stops[stops >= 0]
        return ids, whole

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, an end token after each, and how many each has."""
        words, counts = split_words(texts)
        words = words.dictionary_encode()
        ids, lengths = self.ids_of(words.dictionary)
        ids, lengths = np.append(ids, np.uint16(end_id)), np.append(lengths, 1)
        starts = np.cumsum(lengths) - lengths
        texts_before = np.arange(len(texts))
        order = np.full(len(words) + len(texts), len(lengths) - 1)
        order[np.arange(len(words)) + np.repeat(texts_before, counts)] = words.indices.to_numpy()
        lengths = lengths[order]
        return ids[ranges(starts[order], starts[order] + lengths)], np.add.reduceat(lengths, np.cumsum(counts) - counts + texts_before)


_known: dict[str, WordIds] = {}  # one to a Python worker, kept between its tasks


def segments(documents: DataFrame, vocabulary_json: str, end_id: int, window: int) -> DataFrame:
    """(doc_id, start, doc_tokens, ids): each document's ids in pieces of at most ``window``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_json not in _known:
            _known[vocabulary_json] = WordIds(vocabulary_json)
        for batch in batches:
            first = 0
            for texts in in_groups(batch.column("text"), GROUP_BYTES):
                ids, totals = _known[vocabulary_json].encode(texts, end_id)
                pieces = -(-totals // window)
                owner = np.repeat(np.arange(len(texts)), pieces)
                start = ranges(np.zeros_like(pieces), pieces) * window
                borders = np.append((np.cumsum(totals) - totals)[owner] + start, len(ids)).astype(np.int32) * 2
                data = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(borders), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(first + owner)), pa.array(start), pa.array(totals[owner]), data], ["doc_id", "start", "doc_tokens", "ids"])
                first += len(texts)

    return documents.mapInArrow(cut, "doc_id long, start long, doc_tokens long, ids binary")


def distinct_tokens(pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(piece, token, occurrences) in order of piece and token, for consecutive groups of pieces."""
    ends = np.cumsum([len(p) // 2 for p in pieces])
    cuts = np.union1d(np.flatnonzero(np.diff(ends // GROUP_TOKENS)) + 1, np.arange(1 << 16, len(pieces), 1 << 16)).astype(int)
    for a, b in zip([0, *cuts], [*cuts, len(pieces)], strict=True):
        owners = np.repeat(np.arange(b - a, dtype=np.uint32), np.diff(ends[a:b], prepend=ends[a - 1] if a else 0))
        keys = np.sort(owners << 16 | np.frombuffer(b"".join(pieces[a:b]), dtype="<u2"))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield a + (keys[first] >> 16).astype(np.int64), (keys[first] & 0xFFFF).astype(np.int64), np.diff(first, append=len(keys))


def document_frequencies(pieces: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """For each token id the number of pieces that hold it, and the number of pieces."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(size, dtype=np.int64), 0
        for batch in batches:
            for _, tokens, _ in distinct_tokens(batch["ids"].tolist()) if len(batch) else ():
                seen += np.bincount(tokens, minlength=size)
            rows += len(batch)
        ids = np.flatnonzero(seen)
        yield pd.DataFrame({"id": np.append(ids, -1), "df": np.append(seen[ids], rows)})

    totals = pieces.select("ids").mapInPandas(count, "id int, df long").groupBy("id").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(size + 1, dtype=np.int64)
    df[totals["id"].to_numpy()] = totals["df"].to_numpy()
    return df[:-1], int(df[-1])


def likeness_keys(pieces: list[bytes], idf: np.ndarray, luck: np.ndarray) -> np.ndarray:
    """For each piece the tokens that it draws, one for each column of ``luck``, as one number.

    ``luck`` has a row of exponentially distributed numbers for every token.  The token with
    the smallest one for its weight is drawn.
    """
    keys = np.zeros(len(pieces), dtype=np.int64)
    for owners, tokens, counts in distinct_tokens(pieces) if len(pieces) else ():
        weights = idf[tokens] * (1 + np.log(counts))
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        lengths = np.diff(starts, append=len(owners))
        for column in luck.T:
            chances = column[tokens] / weights
            best = np.flatnonzero(chances == np.repeat(np.minimum.reduceat(chances, starts), lengths))
            best = best[np.flatnonzero(np.diff(owners[best], prepend=-1))]  # the first of equals
            keys[owners[best]] = keys[owners[best]] << 16 | tokens[best]
    return keys


def spread(likeness: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """The likeness with 15 bits of the piece's number, so that pieces of one likeness can be parted."""
    return likeness << 15 | (pieces.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


class Bm25Index:
    """Inverted index of one shard: for each token id the documents that hold it, with their BM25 weights."""

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float):
        found = list(distinct_tokens([d.tobytes() for d in documents]))
        holders, terms, tf = (np.concatenate(column) for column in zip(*found, strict=True))
        self.listed = len(documents)
        self.terms = np.split(terms, np.searchsorted(holders, np.arange(1, len(documents))))
        norm = K1 * (1 - B + B * np.array([len(d) for d in documents]) / mean_length)
        weights = idf[terms] * tf * (K1 + 1) / (tf + norm[holders])
        order = np.argsort(terms, kind="stable")
        self.holders, self.weights = holders[order], weights[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(idf) + 1))

    def forget(self, unused: np.ndarray) -> None:
        """Leave the used documents out of the lists."""
        kept = unused[self.holders]
        self.holders, self.weights = self.holders[kept], self.weights[kept]
        self.starts, self.listed = np.append(0, np.cumsum(kept))[self.starts], unused.sum()

    def ranked(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The unused documents, most similar to the seed first; ties keep their order."""
        if unused.sum() < 0.9 * self.listed:
            self.forget(unused)
        low, high = self.starts[self.terms[seed]], self.starts[self.terms[seed] + 1]
        at = ranges(low, high)
        scores = np.bincount(self.holders[at], weights=self.weights[at], minlength=len(unused))
        left = np.flatnonzero(unused)
        return left[np.argsort(-scores[left], kind="stable")]


def fill_windows(documents: list[np.ndarray], index: Bm25Index, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Full windows as lists of (document, start, length), then the rest in powers of two."""
    unused, cut = np.ones(len(documents), dtype=bool), None
    while cut or unused.any():
        seed, start = cut or (int(np.argmax(unused)), 0)
        unused[seed] = False
        sequence, cut = [(seed, start, len(documents[seed]) - start)], None
        room = window - sequence[0][2]
        for k in index.ranked(seed, unused):
            if not room:
                break
            unused[k] = False
            taken = min(room, len(documents[k]))
            sequence.append((int(k), 0, taken))
            room -= taken
            if taken < len(documents[k]):
                cut = int(k), taken
        if room:
            yield from powers_of_two(sequence)
        else:
            yield sequence


def powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The same ids in sequences whose lengths are the powers of two that add up to them."""
    total = sum(p[2] for p in pieces)
    pieces = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room, sequence = total & 1 << bit, []
        while room:
            document, start, length = pieces.pop()
            taken = min(room, length)
            sequence.append((document, start, taken))
            room -= taken
            if taken < length:
                pieces.append((document, start + taken, length - taken))
        if sequence:
            yield sequence


def pack(documents: DataFrame, tokenizer: str | None = None, end_id: int = 2, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row for each piece of a document (doc_id, text): where it begins in its
    document, and its sequence and offset there.

    ``tokenizer`` is a tokenizers file whose words end at white space, by
    default word_bpe_49k.json in $TOKENIZER_DIR.  Null and empty texts are a
    lone end token.  Rows are packed one by one, so repeated ids and rows keep
    pieces of their own; null ids stay null.  An empty table gives no pieces.
    ``shard_tokens`` is how many tokens are searched for neighbours at a time.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(segments(documents, vocabulary, end_id, window).withColumn("piece", F.monotonically_increasing_id()), "segments")
    full = F.length("ids") == 2 * window

    df, count = document_frequencies(pieces, IDS)
    idf = np.log(1 + (count - df + 0.5) / (df + 0.5))
    tokens = pieces.where(~full).agg(F.sum(F.length("ids") / 2).alias("tokens"), F.count("*").alias("rows")).first()
    mean_length = (tokens["tokens"] or 1) / max(1, tokens["rows"])
    shards = int((tokens["tokens"] or 0) // (2 * shard_tokens)) + 1
    # A token of one text only brings nothing together.
    shared = np.where(df > 1, idf, 1e-9)
    luck = np.random.default_rng(0).exponential(size=(IDS, DRAWS))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for p in batches:
            crc = [crc32(np.frombuffer(i, dtype="<u2").astype("<u4").tobytes()) for i in p["ids"]]
            yield p[["doc_id", "start", "doc_tokens"]].assign(length=window, ids_crc32=crc, sequence_id=2 * p["piece"], offset=0)

    def placed(borders: np.ndarray):
        """A function of a piece's ids and number: its likeness, and in which range between the borders it lies."""

        @F.pandas_udf("likeness long, range int")
        def place(ids: pd.Series, piece: pd.Series) -> pd.DataFrame:
            likeness = likeness_keys(ids.tolist(), shared, luck)
            found = np.searchsorted(borders, spread(likeness, piece.to_numpy()), side="right")
            return pd.DataFrame({"likeness": likeness, "range": found.astype(np.int32)})

        return place("ids", "piece")

    def packed(shard: pd.DataFrame, first_name: int) -> pd.DataFrame:
        documents = [np.frombuffer(i, dtype="<u2") for i in shard["ids"]]
        rows = []
        for name, sequence in enumerate(fill_windows(documents, Bm25Index(documents, idf, mean_length), window), first_name):
            offset = 0
            for k, start, length in sequence:
                crc = crc32(documents[k][start : start + length].astype("<u4").tobytes())
                rows.append((k, start, length, crc, name, offset))
                offset += length
        out = pd.DataFrame(rows, columns=["k", "start", "length", "ids_crc32", "name", "offset"])
        of = shard.iloc[out["k"]].reset_index(drop=True)
        return pd.DataFrame(
            {
                "doc_id": of["doc_id"].astype("Int64"),
                "start": of["start"] + out["start"],
                "length": out["length"],
                "ids_crc32": out["ids_crc32"],
                "doc_tokens": of["doc_tokens"],
                "sequence_id": 2 * out["name"] + 1,
                "offset": out["offset"],
            }
        )

    def in_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, waiting, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            ends = size + (batch["ids"].map(len) // 2).cumsum()
            for number, part in batch.groupby(ends // shard_tokens):
                if number and waiting:
                    yield (out := packed(pd.concat(waiting, ignore_index=True), name))
                    name, waiting = int(out["sequence_id"].max()) // 2 + 1, []
                waiting.append(part)
            size = int(ends.iloc[-1]) % shard_tokens if len(batch) else size
        if waiting:
            yield packed(pd.concat(waiting, ignore_index=True), name)

    # Ranges of about equal size, by a sample: Spark's own range partitioning would compute every likeness twice.
    rests, borders = pieces.where(~full), np.zeros(0, dtype=np.int64)
    if shards > 1:
        one_in = max(1, tokens["rows"] // (SAMPLED * shards))
        sample = rests.where(F.pmod(F.xxhash64("piece"), F.lit(one_in)) == 0).select("piece", placed(borders).alias("place")).select("piece", "place.likeness").toArrow()
        borders = np.sort(spread(sample["likeness"].to_numpy(), sample["piece"].to_numpy()))
        borders = borders[np.arange(1, shards) * len(borders) // shards] if len(borders) else borders
    rests = rests.withColumn("place", placed(borders)).repartitionById(shards, F.col("place.range")).sortWithinPartitions("place.likeness", "piece")
    return pieces.where(full).mapInPandas(whole, PIECES).union(rests.mapInPandas(in_shards, PIECES))
