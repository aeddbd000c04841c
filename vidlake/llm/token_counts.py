"""Token counts without tokenising every word.

Byte-pair encoding works on each word of a text by itself.  Before any text is
read, every string of the vocabulary is encoded alone: those that end as one
token are known to be one wherever they are a whole word, so such words are
only counted.  Symbols are merged for the remaining words alone.
"""

import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlake.llm.bpe import WORDS, Bpe

KNOWN_WORDS = 300_000
BLOCK = 1 << 20  # characters whose words are listed at a time
_GAP = regex.compile(r"(?<=\S) (?=\S)")  # a word always begins at such a space


def whole_tokens(bpe: Bpe) -> list[str]:
    """The vocabulary's strings that encode alone as one token."""
    texts = []
    for token, content in bpe.bytes_of.items():
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            continue  # part of a character, so never a word
        if text not in bpe.special and bpe.encode_word(text) == [token]:
            texts.append(text)
    return texts


class TokenCounter(dict):
    """Number of tokens of each word; words that aren't whole tokens are merged at first sight."""

    def __init__(self, bpe: Bpe, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.bpe, self.whole = bpe, whole

    def __missing__(self, word: str) -> int:
        count = len(self.bpe.encode_word(word))
        if len(word) < 40:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of the whole text; the string of a special token is one token."""
        if len(self) > len(self.whole) + KNOWN_WORDS:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        total, at = 0, 0
        for special in [*self.bpe.special_pattern.finditer(text), None]:
            end = special.start() if special else len(text)
            while at < end:
                gap = _GAP.search(text, at + BLOCK, end) if end - at > BLOCK else None
                cut = gap.start() if gap else end
                total += sum(map(self.__getitem__, WORDS.findall(text, at, cut)))
                at = cut
            if special:
                total, at = total + 1, special.end()
        return total


_counters: dict[str, TokenCounter] = {}  # one to a Python worker, kept between its tasks


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of each whole text, without added ones; null counts as empty.

    ``tokenizer`` is a tokenizers file with a byte-level BPE model, by default
    byte_bpe_50k.json in $TOKENIZER_DIR.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    whole = whole_tokens(Bpe(definition))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if definition not in _counters:
            _counters[definition] = TokenCounter(Bpe(definition), whole)
        counter = _counters[definition]
        for texts in batches:
            yield pd.Series([counter.count(t or "") for t in texts], dtype="int64")

    return count(text)
