"""Corpus operators against brute force on small tables with odd rows."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventsieve.llm import fingerprints, language_id, lm_score, mixing, near_dedup, packing
from eventsieve.llm import repeated_passages, secret_scan, token_counts, tokenize
from eventsieve.llm.gru import ClassGRU
from eventsieve.llm.neighbours import nearest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_tokens int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "."]) for _ in range(n))


def edited(text: str, places: list[int]) -> str:
    words = text.split()
    for p in places:
        words[p] = f"changed{p}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented documents: copies, near copies, shared passages, odd and very long texts."""
    base = prose(1, 200)
    rows = [base, base, base.upper(), edited(base, [5, 150]), edited(base, [3, 60, 90, 120, 170]),
            prose(2, 60) + " " + base[:400], None, "", " \n\t", "one", "one two", "ONE  two", "ééé Ünï çodé " * 30,
            "a" * 500, "12 34 !!", prose(3, 6000), base + " tail"]
    return [(i * 3, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", len(t or ""), 7) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^ \t-\r]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def test_near_duplicates_equal_brute_force(docs, texts, none):
    sets = {}
    for doc_id, text, *_ in texts:
        w = words(text)
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_dedup.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(none).count() == 0


def test_lower_thresholds_have_more_table_keys(spark, monkeypatch):
    used = []
    signatures = near_dedup._signatures
    monkeypatch.setattr(near_dedup, "_signatures", lambda width, tuples, hashes: used.append(tuples) or signatures(width, tuples, hashes))
    table = spark.createDataFrame([(0, prose(1, 20))], "doc_id long, text string")
    for percent in (85, 80):
        near_dedup.near_duplicates(table, percent=percent)
        assert (1 - (1 - (percent / 100) ** 3) ** used[-1]) ** 2 >= 0.9996
    assert used == [9, 12]


def test_a_group_over_many_blocks_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 7)
    base = prose(9, 150)
    rows = [(i, edited(base, [i])) for i in range(40)]
    out = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in out} == {0}


def test_repeated_passages_equal_brute_force(docs, texts, none):
    seen, want = set(), {}
    for doc_id, text, *_ in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            part = data[p : p + 100]
            gone[p : p + 100] |= part in seen
            seen.add(part)
        want[doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    got = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == want
    assert repeated_passages.remove_repeats(none).count() == 0


def test_anchors_in_texts_with_more_places_than_bits(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_PLACE_BITS", np.uint64(10))
    monkeypatch.setattr(repeated_passages, "_LOW", np.uint64(1023))
    data = np.frombuffer(prose(11, 2000).encode(), np.uint8)

    def anchors(part):
        return set(repeated_passages._Strings(part, np.array([0, len(part)])).anchor.tolist())

    assert len(anchors(data[5000:7000])) > 20 and anchors(data[5000:7000]) <= anchors(data)


def test_mix_reaches_targets_and_reruns_agree(spark, docs, none):
    rows = [(i, "w " * (1 + i * 7 % 40), f"s{i % 4}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table, mixing.rising_weights)
    per = mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    assert all(abs(r.taken - r.target) <= 40 for r in per.collect())
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(table, mixing.rising_weights).collect())
    assert mixing.mix_sources(docs, mixing.rising_weights).agg(F.sum("rows")).first()[0] == docs.count()
    assert mixing.mix_sources(none, mixing.rising_weights).count() == 0


def test_capped_shares():
    shares = mixing.capped_shares({"a": 100, "b": 10, "c": 50}, {"a": 1, "b": 2, "c": 3}, 3)
    assert shares["b"] == 30 and sum(shares.values()) == pytest.approx(160)
    assert shares["c"] == pytest.approx(3 * shares["a"])


def test_secrets_equal_plain_patterns(spark, none):
    token = "ghp_" + "a1B2c3D4e5" * 3
    # Credentials made up for the test.
    rows = [f'Password = "abcdefgh1" İ api_key:short {token}{secret_scan.checksum(token[4:])}', f"{token}000000",
            "AKIA" + "Z9" * 8 + " AKIA12", "x" * 5 + "0af" * 20 + "g" + "ab" * 15, "token=token=abcdefgh", None, ""]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    got = {r.doc_id: [(s.kind, rows[r.doc_id][s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert got[0] == [("assign", 'Password = "abcdefgh1'), ("platform", f"{token}{secret_scan.checksum(token[4:])}")]
    assert got[1] == [] and got[5] == [] and got[6] == []
    assert got[2] == [("access", "AKIA" + "Z9" * 8)] and got[3] == [("hex", "0af" * 20)]
    assert got[4] == [("assign", "token=token=abcdefgh")]
    assert secret_scan.mask_secrets(none).count() == 0


def test_languages_on_held_out_texts(spark, docs, none):
    letters = {"aa": "etaoin", "bb": "xqzjkv", "cc": "ßäöüfg"}
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(letters[c], k=5)) for _ in range(20)), c) for i in range(60) for c in letters]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_codes(table.where("doc_id % 2 = 0"))
    held = table.where("doc_id % 2 = 1").withColumn("doc_id", F.monotonically_increasing_id())
    got = held.join(language_id.identify_languages(held, model), "doc_id").where("lang = lang_pred").count()
    assert got == held.count()
    odd = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, model).collect()}
    assert odd[18] == odd[21] == odd[42] == "und"
    assert {r.lang_pred for r in language_id.identify_languages(docs, language_id.fit_language_codes(none)).collect()} == {"und"}


def test_fingerprints(docs, texts):
    prints = {r[0]: r[1] for r in docs.select("doc_id", fingerprints.winnow(F.col("text"))).collect()}
    assert prints[0] == prints[3] and prints[18] == prints[21] == [] and len(prints[45]) > 1000
    hashes = {i: {x >> 24 for x in p} for i, p in prints.items()}
    assert len(hashes[0] & hashes[48]) >= len(hashes[0]) - 1  # a longer text with the same beginning


def test_fingerprints_of_texts_without_spaces_survive_an_insertion(spark):
    rng = random.Random(5)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(300))  # made up for the test
    rows = [(0, text), (1, "x" + text), (2, "abcdefgh ij"), (3, "abcdefghi j")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    hashes = {r[0]: set(r[1]) for r in table.select("doc_id", fingerprints.entry_hashes(fingerprints.winnow(F.col("text")))).collect()}
    assert len(hashes[0] & hashes[1]) >= len(hashes[0]) - 1
    tokens = {r[0]: r[1] for r in table.select("doc_id", F.regexp_extract_all("text", F.lit(fingerprints._TOKEN), F.lit(1))).collect()}
    assert tokens[2] == ["abcdefgh", "ij"] and tokens[3] == ["abcdefgh", "bcdefghi", "j"]
    assert tokens[0] == [text[i : i + 8] for i in range(293)]


def test_language_model(docs, texts, none):
    model = lm_score.fit_language_model(docs)
    rows = {r.doc_id: r for r in lm_score.score_documents(docs, model).collect()}
    assert all(rows[i].n_tokens == len(words(t)) + 1 for i, t, *_ in texts)
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in rows.values())
    assert lm_score.score_documents(docs, lm_score.fit_language_model(none)).count() == docs.count()


def test_the_network_is_fitted_on_every_document(spark, monkeypatch):
    given = []
    monkeypatch.setattr(lm_score, "train_network", lambda network, sequences, passes: given.append(sequences))
    rows = [(i, prose(i, 12)) for i in range(5000)]
    model = lm_score.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string"))
    parts = [np.frombuffer(r.symbols, np.uint16) for r in given[0].collect()]
    assert sum(map(len, parts)) == model.total == 5000 * 13
    assert model.network.train(parts) == model.total


def test_words_of_one_class_are_told_apart_by_what_comes_before(spark):
    rng = random.Random(3)
    common = [f"{a}{b}" for a in "klmnp" for b in "aeiouyrs"]
    rows = [(i, " ".join(w for _ in range(30) for w in [*rng.choices(common, k=3), *rng.choice([("ka", "bat"), ("la", "cat")])]))
            for i in range(400)]
    model = lm_score.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string"))
    pair = spark.createDataFrame([(0, "ka bat ma la cat ma"), (1, "ka cat ma la bat ma")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm_score.score_documents(pair, model).collect()}
    assert score[0] > score[1] + 0.5


def test_network_gradients_and_chances():
    classes = np.array([0, 1, 2, 2, 2, 3, 3])
    network = ClassGRU(classes, np.arange(1.0, 8.0), width=4)
    network.weights = [w.astype(np.float64) + 0.1 * np.cos(np.arange(w.size)).reshape(w.shape) for w in network.weights]
    ring = np.array([0, 3, 5, 2, 0, 6, 4, 1, 0])
    given, wanted, state = ring[None, :-1], ring[None, 1:], np.zeros((1, 4))
    loss = lambda: -network.score(ring[1:], np.array([0, 4, 8])).sum() / 8
    grads, _ = network._gradients(given, wanted, state)
    for w, g in zip(network.weights, grads):
        for at in range(0, w.size, 3):
            keep = w.flat[at]
            w.flat[at] = keep + 1e-3
            up = loss()
            w.flat[at] = keep - 1e-3
            assert (up - loss()) / 2e-3 == pytest.approx(g.flat[at], abs=1e-4)
            w.flat[at] = keep
    states = np.repeat(np.array([[0.3, -0.2, 0.5, 0.1]]), 7, 0)
    assert np.exp(network._log_chance_of(states, np.arange(7))).sum() == pytest.approx(1)


def test_longest_match_counts():
    pieces = [b"a", b"b", b"c", b"ab", b"abc", b"abcabd", b"bca", b"d", b"dd"]
    counter = token_counts.PieceCounter(pieces)
    rng = random.Random(7)
    for _ in range(300):
        word = bytes(rng.choices(b"abcd", k=rng.randint(0, 12)))
        n, at = 0, 0
        while at < len(word):
            at += max(len(p) for p in pieces if word.startswith(p, at))
            n += 1
        assert counter[word] == n


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
def test_pieces_and_packing(docs, texts, none):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    encode = Tokenizer.from_file(path).encode
    pieces = tokenize.token_pieces(docs, path, length=256)
    placed = packing.pack_pieces(pieces, size=256).collect()
    by_doc = {i: b"".join(bytes(r.ids) for r in sorted(placed, key=lambda r: r.piece) if r.doc_id == i) for i, *_ in texts}
    assert all(np.frombuffer(by_doc[i], "<u4").tolist() == encode(t or "", add_special_tokens=False).ids + [0]
               for i, t, *_ in texts)
    room = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == room.get(r.sequence_id, 0)
        room[r.sequence_id] = r.offset + r.length
    assert max(room.values()) <= 256 and len(room) <= -(-sum(room.values()) // 256) + 1
    assert packing.pack_pieces(tokenize.token_pieces(none, path)).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no tokenizer files")
def test_few_remembered_words_change_no_ids():
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    few, many = tokenize.WordIds(path), tokenize.WordIds(path)
    few.limit = 32
    for i in range(60):
        for word in (b"often", b"word%d," % i, "Gr\u00f6\u00dfe".encode()):
            assert few[word] == many[word]
            assert len(few) + len(few.older) <= 32
    assert b"often" in few or b"often" in few.older


def test_swaps_empty_bins():
    lengths = np.array([6, 6, 5, 5, 4, 4], np.int64)
    bins = packing.improve([[0, 4], [1, 5], [2], [3]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(6))


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 8))
    x[100:160] = x[7]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] * 8), (None, [1.0] * 8), rows[50]]
    table = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>").withColumn("node", F.lit(1))
    found = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, 400, 50))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    right = 0
    for q, hits in found.items():
        score = np.round(unit @ unit[q], 12)
        wanted = [int(i) for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        assert [h[0] for h in hits] == [1, 2, 3, 4, 5]
        assert np.allclose([h[2] for h in hits], score[[h[1] for h in hits]])
        right += len({h[1] for h in hits} & set(wanted))
    assert [h[1] for h in found[100]] == [7, 101, 102, 103, 104]
    assert right >= 0.9 * 5 * len(found)
    assert nearest(table.limit(0), F.lit(True)).count() == 0
    assert nearest(table.limit(1), F.lit(True)).count() == 0
