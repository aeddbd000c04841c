"""Periodic runs of words: stretches that repeat themselves several times on end.

A run is a longest stretch in which words one period apart are equal.  A run
of at least ``power`` periods covers a point of a grid whose step is one period
less than that, so the grids of all periods hold a number of candidates that
grows with n log n.  How far each reaches is read from a grammar of the words
(see ``recompression``), exactly and without a suffix array.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlake.llm.recompression import Grammar
from vidlake.llm.words import in_groups, split_words

GROUP_BYTES = 4 << 20  # of text whose words share a grammar


def grid(counts: np.ndarray, low: int, high: int, power: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, place in it, period) of the candidates for all periods from ``low`` up to below ``high``."""
    periods = np.maximum(np.minimum(high - 1, counts // power) - low + 1, 0)
    text = np.repeat(np.arange(len(counts)), periods)
    period = low + np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods)
    step = np.maximum((power - 1) * period, least - period)
    points = (counts[text] - period - 1) // step + 1
    number = np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)
    return np.repeat(text, points), number * np.repeat(step, points), np.repeat(period, points)


def find_runs(words: np.ndarray, counts: np.ndarray, power: int = 4, least: int = 6) -> pd.DataFrame:
    """Runs (text, start, length, period) of texts given by their numbered words in turn.

    Runs have at least ``power`` periods (two or more) and ``least`` words, and are
    in order of text, start and period.
    """
    texts = np.arange(len(counts))
    offsets = np.cumsum(counts) - counts + texts + 1
    sequence = np.full(len(words) + len(counts) + 1, -1, dtype=np.int64)
    breaks = np.append(0, offsets + counts)
    sequence[breaks] = -1 - np.arange(len(breaks))
    sequence[np.arange(len(words)) + np.repeat(texts + 1, counts)] = words
    grammar, found, low = Grammar(sequence), [], 1
    while low * power <= counts.max(initial=0):
        text, place, period = grid(counts, low, 2 * low, power, least)
        at = offsets[text] + place
        same = sequence[at] == sequence[at + period]
        text, at, period = text[same], at[same], period[same]
        before = grammar.common(at - 1, at + period - 1, backward=True)
        length = before + grammar.common(at, at + period) + period
        long = length >= np.maximum(power * period, least)
        found.append(pd.DataFrame({"text": text, "start": at - before - offsets[text], "length": length, "period": period})[long])
        low *= 2
    runs = pd.concat(found) if found else pd.DataFrame(columns=["text", "start", "length", "period"], dtype=np.int64)
    # A run is also found at the multiples of its period, with the same borders.
    return runs.sort_values(["text", "start", "length", "period"]).drop_duplicates(["text", "start", "length"]).sort_values(["text", "start", "period"])


def repeated_words(runs: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """For every word, whether some run holds it after its first period."""
    begins = (np.cumsum(counts) - counts)[runs["text"]] + runs["start"]
    size = int(counts.sum()) + 1
    changes = np.bincount(begins + runs["period"], minlength=size) - np.bincount(begins + runs["length"], minlength=size)
    return np.cumsum(changes)[:-1] > 0


def periodic_runs(text: Column, power: int = 4, least: int = 6) -> Column:
    """struct(runs, collapsed) of each text.

    ``runs`` lists (start, length, period) in words, by start, then period;
    ``collapsed`` is the text with one period of each run, its words joined by
    single spaces.  Null and empty texts have no runs and collapse to ''.  A
    text is worked on whole, in memory of about 100 bytes a word.
    """

    def one_group(texts: pa.Array) -> pa.Array:
        words, counts = split_words(texts)
        runs = find_runs(words.dictionary_encode().indices.to_numpy(), counts, power, least)
        kept = ~repeated_words(runs, counts)
        left = np.bincount(np.repeat(np.arange(len(counts)), counts)[kept], minlength=len(counts))
        collapsed = pa.ListArray.from_arrays(_borders(left), words.filter(pa.array(kept)))
        columns = [pa.array(runs[c].to_numpy(dtype=np.int64)) for c in ("start", "length", "period")]
        listed = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
        per_text = np.bincount(runs["text"].to_numpy(dtype=np.int64), minlength=len(counts))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(_borders(per_text), listed), pc.binary_join(collapsed, " ")], ["runs", "collapsed"])

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([one_group(group) for group in in_groups(texts, GROUP_BYTES)] or [one_group(texts)])

    return found(text)


def _borders(counts: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))


def strongest_run(runs: Column) -> Column:
    """The run of most periods; ties go to the first of the list, none gives null."""
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
