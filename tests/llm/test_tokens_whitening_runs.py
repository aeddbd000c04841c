import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidlake.llm import queries
from vidlake.llm.bpe import Bpe
from vidlake.llm.periodic_runs import periodic_runs, strongest_run
from vidlake.llm.recompression import Grammar
from vidlake.llm.token_counts import TokenCounter, token_count, whole_tokens
from vidlake.llm.whitening import quantised, symmetric_eigen, whiten

# Made up for the test: white space, digits, contractions, other scripts, a special token and a very long word.
TEXTS = [None, "", " ", "Hello world", "  it's 12345\n\n\t<|endoftext|> x", "žluťoučký 漢字 🙂🙂", "a" * 30_000, "don't  stop \r\n", "word " * 5000, "Hello world"]


@pytest.fixture(scope="module")
def byte_bpe():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    with open(path, encoding="utf-8") as f:
        return library, Bpe(f.read())


def test_token_counts_equal_the_library(spark, byte_bpe):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r[0]: r[1] for r in rows.select("doc_id", token_count(F.col("text"))).collect()}
    assert got == {i: len(byte_bpe[0].encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert rows.where("doc_id < 0").select(token_count(F.col("text"))).collect() == []


def test_whole_tokens_are_one_token_and_long_texts_are_cut_between_words(byte_bpe, monkeypatch):
    library, bpe = byte_bpe
    whole = whole_tokens(bpe)
    assert len(whole) > 45_000
    for text in whole[::500]:
        assert len(library.encode(text, add_special_tokens=False).ids) == 1
    monkeypatch.setattr("vidlake.llm.token_counts.BLOCK", 7)
    text = "one  two   three's 'four' !five \n six <|endoftext|> seven" * 20
    assert TokenCounter(bpe, whole).count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_document_token_counts(spark, data_dir):
    got = queries.count_tokens(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert got.where("over_limit != (n_tokens > 1024) OR n_tokens > n_bytes").count() == 0
    assert got.count() == 200


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [2, 2, 2, 1, 1], [1, 1 - 1e-9, 1 - 2e-9, 1e-6, 0], [0] * 5, [7] * 5])
def test_eigenvectors_of_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(5, 5)))[0]
    matrix = turn @ np.diag(np.array(values, dtype=float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = symmetric_eigen(matrix)
    assert np.allclose(found, values, atol=1e-14 * 7)
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * 7


def test_whitened_components_equal_a_direct_computation(spark):
    random.seed(5)
    vectors = [[random.gauss(0, 1 + i) for i in range(4)] for _ in range(60)]
    odd = [None, [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf")] * 4, [1.0], []]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + vectors[:20] + odd)], "vec_id long, embedding array<float>, n string")
    got = whiten(rows.select("vec_id", "n", quantised(F.col("embedding"), 64, 1_000_000).alias("v")), "v", 3)
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    found = got.toPandas()
    x = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(distinct))
    expected = (x - distinct.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(80))
    assert np.allclose(np.abs(table.to_numpy()[:60]), np.abs(expected), atol=1e-10)
    assert (table.to_numpy()[60:] == table.to_numpy()[:20]).all()
    first = found[found.component == 1].sort_values("vec_id")
    assert list(first.deviation[:60]) == ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(found.n) == {len(distinct)} and found.identity_error.max() < 1e-10
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:3] / values.sum())


def test_whitening_without_variance_or_rows_and_beyond_64_bits(spark):
    same = spark.createDataFrame([(1, [5, 6]), (2, [5, 6])], "vec_id long, v array<long>")
    assert [tuple(r) for r in whiten(same, "v").orderBy("vec_id", "component").collect()] == [(i, k, 1, 0, 0.0, 0.0, 0.0) for i in (1, 2) for k in (1, 2)]
    assert whiten(same.where("vec_id > 5"), "v").collect() == []
    far = spark.createDataFrame([(1, [2**31, 0]), (2, [-(2**31), 1]), (3, [0, 2])], "vec_id long, v array<long>")
    assert {r["vec_id"]: r["deviation"] for r in whiten(far, "v").collect()} == {1: None, 2: None, 3: 9}


def longest_stretches(words, power=4, least=6):
    """Every longest stretch of each period, kept under its smallest period."""
    found = {}
    for period in range(1, len(words) // power + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - i + period >= max(least, power * period):
                found.setdefault((i, end - i + period), period)
            i = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_equal_brute_force(spark):
    random.seed(2)
    # Made up for the test: words of tiny alphabets, some repeated on end, parted by odd white space.
    texts = [None, "", " \t\n", "a", "a a a a a", "a\x0ba  a\ta a\na", "a " * 5000, "x y " * 4, "x\x1cy " * 9]
    for _ in range(200):
        block = [random.choice("abcd") for _ in range(random.randint(1, 12))]
        words = [random.choice("abc") for _ in range(random.randint(0, 40))]
        texts.append(" ".join(words + (block * random.randint(1, 9))[: random.randint(1, 80)] + words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*", strongest_run(F.col("f.runs")).alias("best"))
    for r in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        expected = longest_stretches(words)
        assert [(x["start"], x["period"], x["length"]) for x in r["runs"]] == expected
        dropped = {i for start, period, length in expected for i in range(start + period, start + length)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(expected, key=lambda x: (x[2] / x[1], -x[0]), default=None)
        assert (r["best"] and (r["best"]["start"], r["best"]["period"], r["best"]["length"])) == best
    assert rows.where("doc_id < 0").select(periodic_runs(F.col("text"))).collect() == []


def test_common_extensions_in_both_directions():
    random.seed(4)
    inner = [random.choice([0, 0, 1, 2]) for _ in range(300)]
    sequence = np.array([-1, *inner[:170], -2, *inner[170:], -3])
    grammar = Grammar(sequence)
    pairs = [(i, j) for i, j in (random.sample(range(1, 300), 2) for _ in range(2000))]
    a, b = (np.array(side) for side in zip(*pairs, strict=True))

    def agree(i, j, step):
        n = 0
        while i != j and sequence[i] == sequence[j]:
            i, j, n = i + step, j + step, n + 1
        return n

    assert grammar.common(a, b).tolist() == [agree(i, j, 1) for i, j in pairs]
    assert grammar.common(a, b, backward=True).tolist() == [agree(i, j, -1) for i, j in pairs]
