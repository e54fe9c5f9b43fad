"""Corpus operators against brute force, exact round trips and held-out labels, on rows the tests build."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pomona.llm import grammar, hmm, language, minhash, packing, quality, toxicity, vectors, warc, winnowing

DOCS = "doc_id bigint, text string, component_id string, n_words string"  # the extra columns clash with results


def _texts(seed=3, n=60):
    """Made-up prose with copies, near copies, blanks, a null and one long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abdeiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(n)]
    for i in range(0, n, 4):
        near = texts[i].split()
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), texts[i].upper()]
    return texts + ["", " \n\t ", None, "one two", "One  two", "é É ß 中文 x", " ".join(words * 60), "...!!"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:2], DOCS).repartition(3)  # two rows are repeated


def _split(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = _split(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = _components(links, sets)
    rows = minhash.near_duplicate_classes(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)


def test_bands_follow_the_threshold():
    assert minhash.banding(85) == (28, 7)
    for percent in (1, 4, 30, 50, 80, 85, 99, 100):
        bands, rows = minhash.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 5.1e-5


def test_pipeline_links_copies_from_four_fifths(spark):
    def changed(words, *places):
        return " ".join("changed" if i in places else w for i, w in enumerate(words))

    one, two = ([f"{c}{i}" for i in range(94)] for c in "ab")  # 90 shingles each
    rows = [(1, " ".join(one)), (2, changed(one, 20, 60)),  # 80 of 100 shingles shared
            (3, " ".join(two)), (4, changed(two, 20, 40, 60))]  # 75 of 105
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3, 4]


def test_pipeline_tells_repeated_and_null_ids_apart(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abcdef"}
    rows = [(1, "a"), (1, "b"), (1, "b"), (None, "c"), (None, "c"), (None, "d"), (2, "d"), (9, "e"), (3, "e"), (5, "e"), (None, "f")]
    docs = spark.createDataFrame([(i, texts[c]) for i, c in rows], "doc_id bigint, text string")
    kept = [(r.doc_id, r.text[0]) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=lambda k: k[1]) == [(1, "a"), (1, "b"), (None, "c"), (2, "d"), (3, "e"), (None, "f")]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    x = base[rng.integers(0, 12, 150)] + rng.normal(size=(150, 16)) * rng.uniform(0, 0.5, (150, 1))
    x[5] = x[6] * 1e-30
    x[9] = x[10]
    rows = [(i, [float(c) for c in v], i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [], 0)]
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(
        rows + odd + rows[:1], "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    links = [(a, b) for a in range(150) for b in range(a) if a % 2 == b % 2 and cosine[a, b] >= 0.93]
    want, count = _components(links, range(150)), Counter(n for pair in links for n in pair)
    assert all((got[i].n_links, got[i].component_id) == (count[i], want[i]) for i in range(150))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(900, 906))


def test_benchmark_overlap_equals_brute_force(spark, docs, texts):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    long = [t for t in texts.values() if t and len(t.split()) > 30]
    items = {0: " ".join(long[0].split()[5:25]), 1: "one two", 2: " ".join(long[1].split()[:13]).upper(), 3: None, 4: "...",
             5: " ".join(long[2].split()[3:10] + ["never"] * 9)}
    windows = {}
    for i, t in items.items():
        w = _split(t, word)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(str(i))
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    for r in winnowing.contamination(docs, benchmark).collect():
        w, hit, found = _split(texts[r.doc_id], word), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_likelihood_counts_and_normalisation(docs, texts):
    training = F.col("doc_id") % 3 != 0
    counts = Counter()
    for i in [*texts, 0, 1]:
        if i % 3:
            counts.update([*_split(texts[i]), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in hmm.score_texts(docs, training).collect():
        tokens = [*_split(texts[r.doc_id]), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert r.score < 0


def test_forward_recursion_equals_plain_sum():
    import pyarrow as pa

    rng = np.random.default_rng(0)
    emit = rng.random((hmm.CLASSES, hmm.STATES))
    move = rng.random((hmm.STATES, hmm.STATES))
    model = hmm.HiddenMarkovModel(np.full(hmm.STATES, 1 / hmm.STATES), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    codes = [rng.integers(0, 2000, n).astype(np.uint16) for n in (0, 3, 40, 1)]
    got = hmm.log_likelihoods(pa.array([c.tobytes() for c in codes], pa.binary()), model)
    for c, value in zip(codes, got):
        a = model.start * model.emit[c[0] if len(c) else hmm.END]
        for o in [*c[1:], hmm.END][:len(c)]:
            a = (a @ model.move) * model.emit[o]
        assert value == pytest.approx(math.log10(a.sum()))


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A character tokenizer that ignores case and white space."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    letters = {c: i for i, c in enumerate(["<unk>", "a", "b", *"cdefghijklmnopqrstuvwxyz.!", "é"])}
    t = Tokenizer(models.BPE(letters, [], unk_token="<unk>"))
    t.normalizer, t.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    path = str(tmp_path_factory.mktemp("tokenizer") / "letters.json")
    t.save(path)
    return t, path


def test_packing_is_exact_and_tight(docs, texts, tokenizer):
    t, path = tokenizer
    for by_word in (False, True):
        rows = packing.pack(packing.token_pieces(docs, path, end=2, by_word=by_word, capacity=256), 256).toPandas()
        for i, group in rows[rows.doc_id > 1].groupby("doc_id"):
            ids = t.encode(texts[i] or "").ids + [2]
            assert b"".join(group.sort_values("piece").ids) == np.array(ids, "<u4").tobytes()
        for _, group in rows.groupby("sequence_id"):
            group = group.sort_values("offset")
            assert list(group.offset) == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 256
        free = []  # what first-fit decreasing needs
        for n in sorted(rows.length, reverse=True):
            at = next((i for i, room in enumerate(free) if room >= n), None)
            free += [256] * (at is None)
            free[-1 if at is None else at] -= n
        assert -(-rows.length.sum() // 256) <= rows.sequence_id.nunique() <= len(free)


def test_token_files_round_trip(docs, texts, tokenizer, tmp_dir):
    t, path = tokenizer
    manifest = grammar.write_token_files(docs, path, 2, f"{tmp_dir}/tokens", shard_tokens=3000)
    rows, at = sorted(grammar.read_token_files(manifest).collect(), key=lambda r: (r.doc_id, r.start)), 0
    assert len(rows) == len(texts) + 2
    for r in rows:
        ids = t.encode(texts[r.doc_id] or "").ids + [2]
        assert r.ids == np.array(ids, "<u4").tobytes() and r.start == at
        at += len(ids)
    ids = np.array([5, 6, 7, 5, 6, 7, 5, 5, 5, 2] * 40, np.uint32)
    shard = grammar.Shard.from_bytes(grammar.compress(np.arange(40), ids, np.arange(41) * 10, 30).to_bytes())
    assert len(shard.symbols) < len(ids) / 2 and (shard.decode() == ids).all()
    assert all((shard.read(3, a, b) == ids[30:40][a:b]).all() for a in range(10) for b in range(a, 11))


def test_token_files_keep_texts_without_an_id(spark, tokenizer, tmp_dir):
    rows = [(None, "one two"), (4, "three"), (None, None), (-3, "four five six"), (None, "one two")]
    manifest = grammar.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), tokenizer[1], 2, f"{tmp_dir}/tokens")
    got = sorted(grammar.read_token_files(manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [-3, 4, None, None, None]
    assert len({bytes(r.ids) for r in got[2:]}) == 2


def test_long_repeats_become_one_symbol():
    passage = np.random.default_rng(1).integers(0, 900, 3000)
    ids = np.concatenate([np.append(passage, 2)] * 20 + [np.append(np.full(4096, 7), 2)])
    offsets = np.append(np.arange(21) * 3001, len(ids))
    shard = grammar.Shard.from_bytes(grammar.compress(np.arange(21), ids, offsets, 1000).to_bytes())
    assert (shard.decode() == ids).all() and (np.diff(shard.symbol_at)[:20] == 2).all()
    assert (shard.read(3, 1000, 1100) == passage[1000:1100]).all()


def test_archive_round_trip(spark, tmp_dir):
    big, other = "<p>é</p>" * 200, "x" * 999
    rows = [(1, "http://a/ b", big, "z"), (2, None, big, "z"), (3, "http://c\n", other, "z"), (4, "u", other, "z"), (5, "v", None, "z"),
            (6, "w", "\r\n\r\nWARC/1.0\r\n", "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    got = {r.page_id: r for r in warc.read_records(warc.write_archive(pages, f"{tmp_dir}/archive")).collect()}
    for i, _, html, _ in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 2) if i == 1 else ("response", None))
        assert got[i].payload == (None if i == 1 else raw)


def test_languages_and_quality_on_held_out_rows(spark):
    rng = random.Random(8)
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ver", "un", "ich"]}
    rows = []
    for i in range(240):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choice(sounds[lang]) for _ in range(rng.randint(1, 4))) for _ in range(60)]
        good = i % 3 > 0
        rows.append((i, " ".join(words) if good else "!! ".join(words).upper(), lang, 1 if good else 0, None))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int, n_chars bigint")
    profiles = language.fit_profiles(docs.where("doc_id < 160"))
    odd = spark.createDataFrame([(900, None), (901, "12 !?"), (902, "")], "doc_id bigint, text string")
    answers = {r.doc_id: r for r in language.identify(docs.select("doc_id", "text").union(odd), profiles).collect()}
    assert all(answers[i].lang_pred == lang for i, _, lang, _, _ in rows)
    assert all((answers[i].lang_pred, answers[i].score) == ("und", 0) for i in (900, 901, 902))
    model = quality.fit_quality(docs, docs.select("doc_id", "quality"), "quality", 3, 1, ["n_chars"])
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model, ["n_chars"]).collect()}
    held = [(scores[i] >= 0.5) == (q == 1) for i, _, _, q, _ in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert sum(held) >= 0.95 * len(held)


def test_interactions_equal_the_sum_over_pairs():
    rng = np.random.default_rng(2)
    size = (1 << quality.BUCKETS_BITS) + 2
    model = quality.FactorisationMachine(0.1, rng.normal(size=size), rng.normal(size=(size, quality.FACTORS)), np.zeros(2), np.ones(2))
    at, x, dense = np.array([3, 9, 70]), np.array([0.5, 1.0, 2.0]), np.array([[0.3, -0.2]])
    columns, values = [*at, size - 2, size - 1], [*x, *dense[0]]
    margin = 0.1 + sum(model.weights[c] * v for c, v in zip(columns, values)) + sum(
        model.factors[a] @ model.factors[b] * u * v for i, (a, u) in enumerate(zip(columns, values))
        for b, v in list(zip(columns, values))[i + 1:])
    assert model.probability(np.array([0, 3]), at, x, dense)[0] == pytest.approx(1 / (1 + math.exp(-np.clip(margin, -30, 30))))


def test_toxicity_on_new_rows(spark):
    """The insults are made up into otherwise neutral text."""
    rng = random.Random(5)
    neutral = ["river", "table", "green", "walks", "seven", "paper", "cloud", "opens"]
    rows = []
    for i in range(300):
        words = [rng.choice(neutral) for _ in range(50)]
        if i % 5 == 0:
            words[rng.randrange(50)] = rng.choice(["idiot", "moron", "scum"])
        rows.append((i, " ".join(words), float(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label double")
    model = toxicity.fit_toxicity(docs.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in model.score(docs.select("doc_id", "text").union(
        spark.createDataFrame([(900, None)], "doc_id bigint, text string"))).collect()}
    assert all((scores[i] >= 0.3) == (y == 1) for i, _, y in rows) and scores[900] < 0.3


def test_empty_tables(spark, tokenizer, tmp_dir):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, quality int, n_chars bigint")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert minhash.near_duplicate_classes(docs).count() == 0
    assert winnowing.contamination(docs, items).count() == 0
    assert hmm.score_texts(docs, F.lit(True)).count() == 0
    assert packing.pack(packing.token_pieces(docs, tokenizer[1], 2)).count() == 0
    assert grammar.read_token_files(grammar.write_token_files(docs, tokenizer[1], 2, f"{tmp_dir}/none")).count() == 0
    assert language.identify(docs, language.fit_profiles(docs)).count() == 0
    model = quality.fit_quality(docs, docs.select("doc_id", "quality"), "quality", 3, 1, ["n_chars"])
    assert quality.score_quality(docs, model, ["n_chars"]).count() == 0
    assert toxicity.fit_toxicity(docs.select("doc_id", "text", F.lit(1.0).alias("label"))).score(docs).count() == 0
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vectors.near_duplicate_vectors(empty).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read_records(warc.write_archive(pages, f"{tmp_dir}/no-pages")).count() == 0
