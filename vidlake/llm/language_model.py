"""Text probabilities from a lattice of subword pieces.

A word's probability sums over all ways to write it with the pieces of an
existing vocabulary, by a forward recursion in log space.  The pieces' scores
come from the distinct words of the training texts.  A word seen in training
also has its own share; what share unseen words get follows from how many
distinct words the training texts have (Witten-Bell smoothing).  Within a text
the words read so far raise their own probability: they count as observations on
top of ``PRIOR`` tokens that follow the corpus (Dirichlet smoothing), which
adapts the model to the text's language and subject.

Texts are cut into blocks whose words are numbered, so only each block's
distinct words travel: they are counted over the corpus, scored once each, and
sent back to their block.
"""

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.stored import stored

BLOCK_BYTES = 16 << 20
PRIOR = 1500.0
START = "▁"  # how the vocabulary marks the beginning of a word
_BLOCKS = "block long, doc_id long, held_out boolean, ids binary, word binary, number int, seen long"


def numbered_blocks(documents: DataFrame) -> DataFrame:
    """Rows of two kinds: documents with the numbers of their words, and each
    block's words with their number and their count in training texts."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        numbers, rows, seen_ids, size = {}, [], [], 0

        def finished() -> Iterator[pd.DataFrame]:
            yield pd.DataFrame(rows, columns=["doc_id", "held_out", "ids"]).astype({"doc_id": "Int64"}).assign(block=block, word=None, number=None, seen=None)
            counts = np.bincount(np.concatenate([np.zeros(0, dtype=np.int32), *seen_ids]), minlength=len(numbers))
            words = pd.DataFrame({"word": list(numbers), "number": np.arange(len(numbers)), "seen": counts[: len(numbers)]})
            for first in range(0, len(words), 50_000):
                yield words.iloc[first : first + 50_000].assign(block=block, doc_id=None, held_out=None, ids=None)

        for batch in batches:
            for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"], strict=True):
                words = (text or b"").lower().split()
                ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int32, count=len(words))
                rows.append((doc_id, held_out, ids.tobytes()))
                if not held_out:
                    seen_ids.append(ids)
                size += len(text or b"")
                if size >= BLOCK_BYTES:
                    yield from (f[COLUMNS] for f in finished())
                    block, numbers, rows, seen_ids, size = block + 1, {}, [], [], 0
        if rows:
            yield from (f[COLUMNS] for f in finished())

    return documents.mapInPandas(number, _BLOCKS)


COLUMNS = [c.split()[0] for c in _BLOCKS.split(", ")]


@dataclass
class Lattice:
    """Log probabilities of pieces, as bytes, and of a word's end."""

    pieces: dict[bytes, float]
    single: list[float]  # of each byte, where no piece fits
    end: float

    def __post_init__(self):
        self.longest = max(map(len, self.pieces), default=1)

    def word(self, word: bytes) -> float:
        """Natural log of the word's probability over all its segmentations."""
        text = START.encode() + word
        incoming: list[list[float]] = [[] for _ in range(len(text) + 1)]
        incoming[0].append(0.0)
        pieces = self.pieces
        for i in range(len(text)):
            before = _log_sum(incoming[i])
            incoming[i] = []
            incoming[i + 1].append(before + self.single[text[i]])
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                score = pieces.get(text[i:j])
                if score is not None:
                    incoming[j].append(before + score)
        return _log_sum(incoming[-1]) + self.end


def _log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    return float(np.logaddexp.reduce(values))


def adapted(ids: np.ndarray, log_probabilities: np.ndarray) -> np.ndarray:
    """Natural log of each word's probability, given the corpus and the words before it in its text."""
    order = np.argsort(ids, kind="stable")
    ordered = ids[order]
    repeats = np.empty(len(ids))
    repeats[order] = np.arange(len(ids)) - np.searchsorted(ordered, ordered)
    return np.logaddexp(_log(repeats), np.log(PRIOR) + log_probabilities[ids]) - np.log(np.arange(len(ids)) + PRIOR)


def _log(counts: np.ndarray) -> np.ndarray:
    """Natural logs, those of zeros being minus infinity."""
    return np.log(counts, out=np.full(len(counts), -np.inf), where=counts > 0)


def learn_lattice(words: DataFrame, model_proto: bytes) -> Lattice:
    """Score the vocabulary's pieces by how often they build the distinct words (word)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, total, rows = sentencepiece.SentencePieceProcessor(model_proto=model_proto), Counter(), 0
        for batch in batches:
            for first in range(0, len(batch), 10_000):
                texts = [w.decode("utf-8", "replace") for w in batch["word"].iloc[first : first + 10_000]]
                for ids in pieces.encode(texts, num_threads=1):
                    total.update(ids)
            rows += len(batch)
        yield pd.DataFrame({"piece": [-1, *total], "n": [rows, *total.values()]})

    counts = {r["piece"]: r["n"] for r in words.mapInPandas(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    ends = counts.pop(-1, 0)
    total = np.log(sum(counts.values()) + ends + vocabulary.vocab_size() + 1)
    pieces, single = {}, [float(-total)] * 256
    for i in range(vocabulary.vocab_size()):
        score = float(np.log(counts.get(i, 0) + 1) - total)
        if vocabulary.is_byte(i):
            single[int(vocabulary.id_to_piece(i)[3:5], 16)] = score
        elif not vocabulary.is_control(i) and not vocabulary.is_unknown(i):
            pieces[vocabulary.id_to_piece(i).encode()] = score
    return Lattice(pieces, single, float(np.log(ends + 1) - total))


def score_texts(documents: DataFrame, pieces: str | None = None) -> DataFrame:
    """Token counts and log10 probabilities of every text (doc_id, held_out, text).

    Tokens are words and one end of text; A-Z is lower-cased and words end at
    ASCII white space.  Texts marked held_out are scored but not learned from.
    base_score is an add-one unigram model's, for comparison.  Null texts are
    empty: their only token is the end.  Each row, repeated or not, counts and is
    scored.  ``pieces`` is a sentencepiece model, by default piece_bpe_32k.model
    in $TOKENIZER_DIR.
    """
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model_proto = f.read()
    documents = documents.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    blocks = stored(numbered_blocks(documents), "numbered-texts")
    of_block = blocks.where("word IS NOT NULL").select("block", "number", "word", "seen")
    words = stored(of_block.groupBy("word").agg(F.sum("seen").alias("c")), "words")
    ends = blocks.where("word IS NULL AND NOT held_out").count()
    totals = words.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n, v = totals["n"] + ends, totals["v"] + (ends > 0)
    lattice = learn_lattice(words.where("c > 0").select("word"), model_proto)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spelled = np.array([lattice.word(w) for w in batch["word"]], dtype=float)
            counted = _log(batch["c"].to_numpy(dtype=float))
            yield batch.assign(log_p=np.logaddexp(counted, np.log(max(v, 1)) + spelled) - np.log(n + max(v, 1)))

    scored = of_block.drop("seen").join(words.mapInPandas(score, "word binary, c long, log_p double"), "word").select(F.col("block").alias("of_block"), "number", "c", "log_p")
    end_base, end = np.log10((ends + 1) / (n + v + 1)), max(ends, 1) / (n + max(v, 1))

    def of_texts(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        c, log_p = np.zeros(len(words), dtype=np.int64), np.zeros(len(words))
        c[words["number"]], log_p[words["number"]] = words["c"], words["log_p"]
        base = np.log10((c + 1) / (n + v + 1))
        known = c > 0
        ids = [np.frombuffer(i, dtype=np.int32) for i in texts["ids"]]
        return pd.DataFrame(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": [len(i) + 1 for i in ids],
                "n_known": [int(known[i].sum()) + (ends > 0) for i in ids],
                "train_tokens": n,
                "base_score": [base[i].sum() + end_base for i in ids],
                "score": [adapted(i, log_p).sum() / np.log(10) + np.log10(PRIOR * end / (len(i) + PRIOR)) for i in ids],
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = blocks.where("word IS NULL").select("block", "doc_id", "held_out", "ids")
    return texts.groupBy("block").cogroup(scored.groupBy("of_block")).applyInPandas(of_texts, schema)
