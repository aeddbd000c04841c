"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random
import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidlake.llm import bpe, language, language_model, toxicity
from vidlake.llm.near_duplicates import near_duplicates, shingles, sketch
from vidlake.llm.packing import WordIds, pack

DOCS = "doc_id long, text string, source string"
WORDS = "river stone window carry yellow paper quiet morning engine market silver letter garden bridge".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: null, empty, blank, repeated, very long, with special tokens and odd characters."""
    long = "Long words, again. " * 9000
    return [None, "", " \n\t", "one", "one", "It's <|endoftext|> 12,5. Ünḯ 日本 🙂\x1c!?", "A.B, (c). D", long]


def test_bpe_equals_the_library_and_decodes_back(spark, odd_texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], DOCS)
    for r in rows.select("doc_id", bpe.round_trip(F.col("text")).alias("t")).select("doc_id", "t.*").collect():
        text = odd_texts[r["doc_id"]] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_packing_places_every_id_once_without_padding(spark, odd_texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pack(spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts)], DOCS)).toPandas()
    for doc_id, text in enumerate(odd_texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        at = 0
        for p in pieces[pieces["doc_id"] == doc_id].sort_values("start").itertuples():
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        total = int(sequence["length"].sum())
        assert total <= 4096 and total & (total - 1) == 0
    assert pack(spark.createDataFrame([], DOCS)).count() == 0


def test_words_in_any_form_have_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    # Made-up words: composed and decomposed accents, capitals outside ASCII, a final sigma, other scripts.
    words = ["caf\u00e9", "cafe\u0301", "\u00c9COLE", "\u0130zmir", "\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c2", "\u65e5\u672c", "\u01c5ep", "river", "x2y", "don't"]
    ids, lengths = WordIds(vocabulary).ids_of(pa.array(words))
    library = Tokenizer.from_str(vocabulary)
    assert [p.tolist() for p in np.split(ids, np.cumsum(lengths)[:-1])] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_order_of_texts_is_computed_once(spark):
    # Made-up texts for several ranges.  Spark's range partitioning would compute what it sorts by a second time.
    rng = random.Random(17)
    packed = pack(spark.createDataFrame([(i, sentence(rng, 60), "x") for i in range(400)], DOCS), window=256, shard_tokens=1 << 11)
    assert "rangepartitioning" not in packed._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["doc_id"] for r in packed.where("start = 0").collect()) == list(range(400))


def test_similar_documents_share_windows_among_many_shards(spark):
    rng = random.Random(11)
    # Made-up texts on 40 subjects; half of their words belong to the subject.
    subjects = [["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)] for _ in range(40)]
    rows = [(i, " ".join(rng.choice(rng.choice([WORDS, subjects[i % 40]])) for _ in range(60)), "x") for i in range(2400)]
    pieces = pack(spark.createDataFrame(rows, DOCS), window=1024, shard_tokens=1 << 13).toPandas()
    assert pieces["length"].sum() > 20 * (1 << 13)
    alike = [(s["doc_id"] % 40).value_counts(normalize=True).iloc[0] for _, s in pieces.groupby("sequence_id") if s["length"].sum() == 1024]
    assert np.mean(alike) > 0.6


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    base = sentence(rng, 60).split()
    texts = [None, "", "one", "one", "One  two", "one two"] + [sentence(rng, 40) for _ in range(10)]
    for _ in range(40):  # near-copies around the limit, some of which link only through others
        copy = list(base)
        for at in rng.sample(range(60), rng.randint(0, 6)):
            copy[at] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    sets = [set(shingles((t or "").encode(), 2).tolist()) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(spark.createDataFrame(rows, DOCS), words=2).collect()
    assert sorted((r[0], r[1], r[2]) for r in found) == [(i, len(sets[i]), component[i]) for i in range(len(texts))]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_sketches_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(1)
    for size in (1, 10, 1000):
        agreed = []
        for _ in range(30):
            pool = rng.integers(0, 2**63, size + size // 4, dtype=np.uint64)
            agreed.append(np.mean(sketch(np.sort(pool[:size])) == sketch(np.sort(pool[size // 4 :]))))
        overlap = (size - size // 4) / (size + size // 4)
        assert abs(np.mean(agreed) - overlap) < 0.08


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["schu", "ver", "tz"]}  # two made-up languages
    rows = [(" ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang) for lang in ("aa", "bb") for _ in range(60)]
    rng.shuffle(rows)
    schema = "text string, lang string"
    model = language.train(spark.createDataFrame(rows[:80] + [(None, "aa"), ("x", None)], schema))
    assert all(model.predict(text)[0] == lang for text, lang in rows[80:])
    assert model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert language.train(spark.createDataFrame([], schema)).predict("text") == ("und", 0.0)


def test_language_rejects_gibberish_and_learns_from_copied_texts(spark):
    rng = random.Random(17)
    # Two made-up languages, the second with many copies of three texts, and random letters of other scripts.
    rows = [(" ".join("".join(rng.choices(["ka", "lo", "mi"], k=3)) for _ in range(20)), "aa") for _ in range(300)]
    rows += [(" ".join("".join(rng.choices(["schu", "ver", "tz"], k=3)) for _ in range(20)), "bb") for _ in range(3)] * 2000
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), examples=200)
    assert model.languages == ["aa", "bb"]
    assert all(model.accepts(text) for text, _ in rows[:303])
    assert not model.accepts("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(200)))
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert nothing.accepts("words") and not nothing.accepts("12 !") and not nothing.accepts(None)


def test_language_examples_stay_on_the_executors(spark):
    # Made-up texts of random letters, so that each has thousands of features.
    rng = random.Random(5)
    rows = [("".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=4000))), "ab"[i % 2]) for i in range(300)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    tracemalloc.start()
    assert language.train(texts).languages == ["a", "b"]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6 << 20


def test_toxicity_of_held_out_texts_and_exact_neighbours(spark):
    rng = random.Random(7)
    # "grumbleworth" and "snarkle" stand for insults in this made-up set.
    rows = [(i, sentence(rng, 30) + (rng.choice([" grumbleworth", " snarkle"]) if i % 4 == 0 else ""), "x") for i in range(240)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels).load()
    scores = model.score(pa.array([text for _, text, _ in rows[160:]] + [None, ""])).field("score").to_pylist()
    assert [score >= 0.5 for score in scores] == [i % 4 == 0 for i, _, _ in rows[160:]] + [False, False]
    assert toxicity.train(docs, labels.where("false")).load().score(pa.array(["words"])).to_pylist() == [{"score": 0.0, "evidence": []}]


@pytest.mark.parametrize(("shared", "block", "together"), [(1, 4, 3), (12, 4, 8), (10_000, 16, 500)])
def test_skipping_blocks_keeps_the_nearest_examples(monkeypatch, shared, block, together):
    for name, value in (("SHARED", shared), ("BLOCK", block), ("TOGETHER", together)):
        monkeypatch.setattr(toxicity, name, value)
    rng = np.random.default_rng(1)
    # Made up for the test: four groups of examples with terms of their own.
    weights = np.zeros((150, 80))
    for i, row in enumerate(weights):
        group = i * 4 // 150
        row[rng.choice(20, 8, replace=False) + 20 * group] = rng.random(8) + 0.01
        row[rng.integers(80)] += 0.1
    weights /= np.linalg.norm(weights, axis=1)[:, None]
    model = toxicity.ToxicityModel(vocabulary=pa.array([f"t{i}" for i in range(80)]), toxic=np.zeros(150), example_ids=np.arange(150)[::-1])
    holders, terms = np.nonzero(weights)
    model.index(holders, terms, weights[holders, terms])
    found = dict(model.cosines(holders, terms, weights[holders, terms], 150))
    assert sorted(found) == list(range(150))
    for text, cosines in found.items():
        exact = (weights @ weights[text]).round(toxicity.DIGITS)
        near = model.nearest(cosines)
        assert len(near) == 15 and near[0] == text
        assert np.allclose(cosines[near], np.sort(exact)[::-1][:15], atol=2e-5)
        assert np.allclose(exact[near], cosines[near], atol=2e-5)


def test_memory_of_comparing_texts_with_many_rare_terms():
    # Made-up examples and texts: each of 200 terms is held by 240 of 1,000 examples, and every text has them all.
    rng = np.random.default_rng(3)
    terms = np.repeat(np.arange(200), 240)
    holders = np.concatenate([rng.choice(1000, 240, replace=False) for _ in range(200)])
    model = toxicity.ToxicityModel(vocabulary=pa.array([f"t{i}" for i in range(200)]), toxic=np.zeros(1000), example_ids=np.arange(1000))
    model.index(holders, terms, np.full(len(terms), 0.07))
    tracemalloc.start()
    for _ in model.cosines(np.repeat(np.arange(256), 200), np.tile(np.arange(200), 256), np.full(256 * 200, 0.07), 256):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_copy_of_an_example_finds_it_by_rare_words(spark):
    rng = random.Random(13)
    # Made-up set: each toxic text has an insult of its own, so that no word alone tells the labels apart.
    rows = [(i, sentence(rng, 30) + (f" insult{chr(97 + i // 4)}" if i % 4 == 0 else ""), "x") for i in range(100)]
    model = toxicity.train(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id long, toxic int")).load()
    evidence = model.score(pa.array([text for _, text, _ in rows])).field("evidence").to_pylist()
    assert [found[0] for found in evidence] == list(range(100))


def test_lattice_sums_over_all_segmentations():
    pieces = {"▁a".encode(): 0.2, "▁ab".encode(): 0.1, b"b": 0.3, b"c": 0.2, b"bc": 0.05}
    lattice = language_model.Lattice({k: np.log(v) for k, v in pieces.items()}, [-np.inf] * 256, np.log(0.5))
    assert np.isclose(np.exp(lattice.word(b"abc")), 0.5 * (0.2 * 0.3 * 0.2 + 0.2 * 0.05 + 0.1 * 0.2))


def test_texts_are_scored_without_learning_from_held_out_ones(spark):
    rows = [(1, False, "a b a"), (2, False, None), (3, True, "A zzz"), (3, True, "A zzz")]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).toPandas().sort_values("doc_id")
    assert list(scored["n_tokens"]) == [4, 1, 3, 3] and list(scored["n_known"]) == [4, 1, 2, 2]
    assert set(scored["train_tokens"]) == {5} and (scored["score"] < 0).all()
    assert np.isclose(scored["base_score"].iloc[2], np.log10(3 / 9) + np.log10(1 / 9) + np.log10(3 / 9))


def test_long_unseen_words_keep_their_own_probability(spark):
    # Made-up strings without white space, far less likely than the smallest floating-point number.
    rows = [(0, False, "a b"), (1, True, "qx7" * 400), (2, True, "qx7" * 800), (3, True, "zj9" * 800)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")).toPandas().set_index("doc_id")["score"]
    assert found[1] < -400 and 1.9 < found[2] / found[1] < 2.1 and np.isfinite(found).all()
