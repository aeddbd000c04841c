"""Byte-pair encoding and decoding with a given vocabulary.

A text is split into words by the byte-level pattern.  The symbols of a word
form a doubly linked list, and every neighbouring pair that the vocabulary can
merge waits in a priority queue by its rank.  The best pair is merged first;
entries whose symbols have changed since they were queued are stale and
skipped.  Decoding joins the vocabulary's strings of the ids.
"""

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabularies.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHED_WORDS = 300_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters for themselves, the others shifted to 256 and up in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = iter(range(256, 512))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class Bpe:
    """Encoder and decoder of one tokenizers file with a byte-level BPE model."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model = content["model"]
        letters = byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        ids = model["vocab"]
        self.bytes_of = {i: bytes(map(byte_of.__getitem__, piece)) for piece, i in ids.items()}
        self.byte_ids = [ids[c] for c in letters]
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        symbols = [self.byte_ids[b] for b in word.encode("utf-8", "surrogatepass")]
        end = len(symbols)
        following, before = list(range(1, end + 1)), list(range(-1, end - 1))
        merges = self.merges
        queue = [(*found, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (found := merges.get(pair))]
        queue = [(rank, i, merged, pair) for rank, merged, i, pair in queue]
        heapify(queue)
        while queue:
            _, i, merged, pair = heappop(queue)
            j = following[i]
            if j == end or (symbols[i], symbols[j]) != pair:
                continue  # stale
            symbols[i], symbols[j] = merged, -1
            k = following[i] = following[j]
            if k < end:
                before[k] = i
                if found := merges.get(pair := (merged, symbols[k])):
                    heappush(queue, (found[0], i, found[1], pair))
            h = before[i]
            if h >= 0 and (found := merges.get(pair := (symbols[h], merged))):
                heappush(queue, (found[0], h, found[1], pair))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text; the strings of special tokens are these tokens."""
        ids, known, at = [], self.known, 0
        if len(known) > CACHED_WORDS:
            known.clear()
        for special in [*self.special_pattern.finditer(text), None]:
            for word in WORDS.findall(text, at, special.start() if special else len(text)):
                found = known.get(word)
                if found is None:
                    found = self.encode_word(word)
                    if len(word) < 40:
                        known[word] = found
                ids += found
            if special:
                ids.append(self.special[special[0]])
                at = special.end()
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[str, Bpe] = {}  # one to a Python worker, kept between its tasks


def round_trip(text: Column, tokenizer: str | None = None) -> Column:
    """struct(n_tokens, ids_sha256, decoded_sha256) of each text, null counting as empty.

    ids_sha256 is over the decimal ids joined by commas, decoded_sha256 over the
    UTF-8 bytes of the decoded text.  ``tokenizer`` is a tokenizers file, by
    default byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if definition not in _loaded:
            _loaded[definition] = Bpe(definition)
        bpe = _loaded[definition]

        def one(text):
            ids = bpe.encode(text or "")
            decoded = bpe.decode(ids)
            return len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
