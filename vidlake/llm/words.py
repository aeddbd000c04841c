"""Words of whole Arrow batches, without a Python object for each."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts one after another, and how many each text has.

    Words are parted by ASCII white space only.  Null and empty texts have none.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    owners = pc.list_parent_indices(lists).filter(real).to_numpy()
    return words.filter(real), np.bincount(owners, minlength=len(texts))


def in_groups(texts: pa.Array, size: int, rows: int = 1 << 30) -> list[pa.Array]:
    """The texts in consecutive groups of about ``size`` bytes and at most ``rows`` texts; a longer text has its own."""
    if not len(texts):
        return []
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    cuts = np.union1d(np.flatnonzero(np.diff(ends // size)) + 1, np.arange(rows, len(texts), rows)).astype(int)
    return [texts.slice(a, b - a) for a, b in zip([0, *cuts], [*cuts, len(texts)], strict=True)]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
