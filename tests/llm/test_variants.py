"""SimHash groups, spelling variants and whitening against brute force on small tables with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from eventsieve.llm import simhash, spelling, whitening

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def lowered(text: str | None) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def expected_bits(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: list[int], linked) -> list[int]:
    out = list(range(len(ids)))
    for _ in ids:
        out = [min(out[j] for j in range(len(ids)) if linked(i, j)) for i in range(len(ids))]
    return [ids[i] for i in out]


@pytest.mark.parametrize("tile_rows", [50_000, 4])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(simhash, "TILE_ROWS", tile_rows)
    rng = random.Random(5)
    base = [rng.choice(WORDS) for _ in range(150)]
    texts = [None, "", " \n\t", "one", "One TWO three", "ONE two three four", "a\x0bb c d e f", "É é É é É"]
    for _ in range(30):  # near copies, each with one word changed
        changed = list(base)
        changed[rng.randrange(150)] = rng.choice(WORDS).upper()
        texts.append("  ".join(changed))
    texts += [" ".join(base)] * 3 + [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(20)]
    ids = [7 * i + 3 for i in range(len(texts))]
    rows = [(i, t, i, "x") for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows + [(None, texts[0], 1, "x")], "doc_id long, text string, bits long, key string")
    found = simhash.similar_fingerprints(docs).collect()
    assert len(found) == len(rows) + 1
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    bits = [expected_bits(t) for t in texts]
    component = smallest_reachable(ids, lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found if r.doc_id is not None} == {
        i: (f"{b:016x}", c) for i, b, c in zip(ids, bits, component)}
    assert len(set(component)) < len(set(bits))
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(random.Random(1).choice(WORDS) for _ in range(3000))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "_SLAB", 100)
    assert simhash.fingerprint(text.encode()) == whole == expected_bits(text).to_bytes(8, "big")


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("tile_letters", [40_000, 60])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, tile_letters):
    monkeypatch.setattr(spelling, "TILE_LETTERS", tile_letters)
    rng = random.Random(3)
    counts = {"separate": 500, "seperate": 40, "sepperate": 4, "aaaaaaa": 3, "aaaaaaaa": 30, "short": 90, "Éclairage": 25,
              "éclairage": 2, "once upon": 1, "x" * 3000: 2, "x" * 3001: 25}
    for _ in range(150):  # variants of a few words, so that many share a tile
        word = list(rng.choice(["separate", "internal", "éclairage"]))
        for _ in range(rng.randint(1, 2)):
            word[rng.randrange(len(word))] = rng.choice("aeé")
        counts.setdefault("".join(word), rng.choice([1, 2, 2, 3, 20, 20]))
    rows = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, "x", 1)]
    table = spark.createDataFrame(rows, "word string, key string, n int").repartition(5)
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(table).collect()}

    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in known if one_edit(w, x)] for w in known}
    best = {w: min(near[w], key=lambda x: (-known[x], x)) for w in known if near[w]}
    form = {w: f for w, f in best.items() if known[f] >= 10 * known[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert found == {w: (n, len(near[w]), form.get(w), known.get(form.get(w)), root(w)) for w, n in known.items()}
    assert found["sepperate"][2:] == ("seperate", 40, "separate")
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "L'École, DÉJÀ×vu 3x\nÄpfel ñandú Łódź"), (2, None), (3, "12 !")], "doc_id long, text string")
    found = [(r.doc_id, r.word) for r in spelling.word_runs(docs).collect()]
    assert sorted(found) == sorted((1, w) for w in ["l", "École", "dÉjÀ×vu", "x", "Äpfel", "ñandú", "ód"])


def test_cross_products_are_exact():
    values = np.random.default_rng(1).integers(0, 2**40, (130, 5))
    values[:, 2] = 0
    big = values.astype(object)
    assert (cross := whitening.cross_products(values)).tolist() == (big.T @ big).tolist() and cross[0, 0] > 2**63


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_whitening_equals_numpy(spark, scale):
    rng = np.random.default_rng(2)
    good = [(i, (scale * v).tolist(), 7) for i, v in enumerate(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)))]
    good.append((300, *good[0][1:]))
    odd = [(900, None, 7), (901, [None] + [0.0] * 5, 7), (902, [float("nan")] * 6, 7), (903, [float("inf")] * 6, 7), (904, [], 7),
           (905, [1.0], 7)]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(table, components=4).orderBy("vec_id", "component").collect()

    steps = np.floor(64 * np.array([v for _, v, _ in good])).astype(np.int64)
    n, sums = len(steps), steps.sum(0)
    centred = steps - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = np.abs(centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    order = np.argsort([i for i, *_ in good], kind="stable")
    assert np.allclose(np.abs([r.whitened for r in found]), want[order].ravel(), atol=1e-8)
    exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in steps]
    assert [int(r.deviation) for r in found[::4]] == [exact[i] for i in order]
    assert np.allclose([r.explained for r in found[:4]], values[::-1][:4] / values.sum())
    assert {r.component for r in found} == {1, 2, 3, 4} and {r.n for r in found} == {n}
    assert max(r.identity_error for r in found) < 1e-9


def test_whitening_without_variance_is_empty(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for rows in (table, table.limit(0)):
        assert whitening.whiten(rows).collect() == []
        assert "identity_error" in whitening.whiten(rows).columns
