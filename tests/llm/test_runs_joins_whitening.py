"""Periodic runs, the token-group join and whitening against brute force, on small made-up rows with odd ones."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from roadcast.llm import near_copies, periodic_runs, token_groups, whitening
from tests.llm.test_text_operators import DOC, made_up, split


def runs_by_definition(words, shortest):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(shortest, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i) + 1
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


def longest_lyndon(word):
    return max(j for j in range(1, len(word) + 1) if all(word[:j] < word[k:j] for k in range(1, j)))


def test_grouping_gives_longest_lyndon_words():
    draw = random.Random(4)
    for _ in range(300):
        ranks = [draw.randint(1, draw.choice([1, 2, 9])) for _ in range(draw.randint(1, 13))]
        assert periodic_runs.lyndon_lengths(ranks) == [longest_lyndon(ranks[i:]) for i in range(len(ranks))]
    assert periodic_runs.lyndon_lengths([]) == [] and periodic_runs.lyndon_lengths([1, 0, 2, 1]) == [1, 0, 1, 1]


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_all_runs_are_found_and_collapsed(spark, shortest):
    draw = random.Random(shortest)
    texts = [None, "", " \n", "a", "a " * 40, "A a " * 9, "é x " * 7]
    for _ in range(150):
        base = draw.choices("abcd"[:draw.randint(1, 4)], k=draw.randint(0, 12))
        texts.append(" \n".join(base * draw.randint(0, 6) + draw.choices("abc", k=draw.randint(0, 9)) + base[:3] * draw.randint(0, 7)))
    rows = [(None if i == 9 else i // 2, t, "en", "x", "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, n_words string, words string")
    found = periodic_runs.find(docs, shortest).collect()
    expected = []
    for doc, text, *_ in rows:
        words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
        runs = runs_by_definition(words, shortest)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    key = lambda r: (r[0] is None, r[0] or 0, r[3], r[1])
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=key) == sorted(expected, key=key)
    assert periodic_runs.report(periodic_runs.find(docs.limit(0))).collect() == []


def components_by_pairs(rows, width, per_cent):
    sets = {}
    for doc, text, *_ in rows:
        words = split(text)
        sets[doc] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
    label = {d: d for d in sets}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= per_cent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return {(d, len(s), label[d]) for d, s in sets.items()}


def family(seed, n, words, edits):
    """Variants of one made-up text: many are similar, many only nearly so."""
    draw = random.Random(seed)
    base = [f"w{draw.randint(0, 999)}" for _ in range(words)]
    for i in range(n):
        text = list(base)
        for _ in range(draw.randint(0, edits)):
            text[draw.randrange(words)] = f"new{draw.randint(0, 99999)}"
        yield i, " ".join(text), None, None, None


@pytest.mark.parametrize(("rows", "width", "per_cent"), [
    (made_up(7), 4, 85), (made_up(8), 2, 80), ([*family(1, 150, 80, 5)], 4, 85), ([*family(2, 120, 20, 2)], 2, 80)])
def test_token_groups_find_every_component(spark, monkeypatch, rows, width, per_cent):
    monkeypatch.setattr(token_groups, "BLOCK_SHINGLES", 900)  # many blocks even here
    docs = spark.createDataFrame(rows + rows[:3], DOC.replace("flag", "component"))
    found = [tuple(r) for r in token_groups.join(docs, width, per_cent).collect()]
    assert len(found) == len(rows) + 3 and set(found) == components_by_pairs(rows, width, per_cent)


def test_token_groups_take_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f"), (5, None)], "doc_id bigint, text string")
    assert sorted(map(str, token_groups.join(docs).collect())) == sorted(
        map(str, near_copies.group(docs).select("doc_id", "n_shingles", "component_id").collect()))
    assert token_groups.join(docs.limit(0)).collect() == []


def test_a_closed_block_holds_no_similar_member():
    draw = np.random.default_rng(5)
    sets = [np.unique(draw.integers(0, 60, 30).astype(np.uint64)) for _ in range(40)]
    import pyarrow as pa

    table = pa.table({"place": [1] * 20, "block": [0] * 20, "doc_id": range(20), "component": range(20),
                      "shingles": pa.array([token_groups.pack_sorted(s) for s in sets[:20]], pa.binary())})
    block = token_groups.Block(token_groups._row(table).to_pylist()[0])
    for own in sets:
        expected = [i for i, s in enumerate(sets[:20]) if 100 * len(np.intersect1d(s, own)) >= 50 * len(np.union1d(s, own))]
        assert block.links(-1, -1, own, 50) == expected


def test_spectrum_updates_match_a_full_decomposition():
    draw = np.random.default_rng(3)
    for _ in range(200):
        k = draw.integers(1, 12)
        d = np.sort(draw.choice([0, 0, 1, 1, 2.5, 1e-9, 1e6, *draw.random(4)], k))
        z = draw.choice([0, 1e-14, 1, 1e3, *draw.normal(size=5)], k)
        values, axes = whitening.updated(d, z)
        whole = np.diag(d) + np.outer(z, z)
        assert np.allclose(axes.T @ axes, np.eye(k), atol=1e-8)
        assert np.allclose(axes * values @ axes.T, whole, atol=1e-8 * max(abs(whole).max(), 1))


def test_whitening_matches_a_direct_decomposition(spark):
    draw = np.random.default_rng(2)
    rows = np.floor(draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * 100) + 50000
    odd = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame([(i, [float(x) for x in r], "x") for i, r in enumerate(rows)] + [(-1 - i, r, "x") for i, r in enumerate(odd)],
                                  "vec_id bigint, x array<double>, whitened string").repartition(5)
    found = defaultdict(dict)
    for r in whitening.report(table, "x", 4).collect():
        found[r.component][r.vec_id] = r
    centred = rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    exact = ((len(rows) * rows - rows.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(4):
        got = np.array([found[k + 1][i].whitened for i in range(len(rows))])
        expected = centred @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9) and set(found[k + 1]) == set(range(len(rows)))
        assert found[k + 1][0].explained == pytest.approx(values[-1 - k] / values.sum()) and found[k + 1][0].identity_error < 1e-9
        assert [found[k + 1][i].deviation for i in range(len(rows))] == exact.astype(int).tolist()


def test_whitening_leaves_out_what_does_not_vary(spark):
    vectors = lambda rows: spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id bigint, x array<double>")
    assert whitening.report(vectors([]), "x", 3).collect() == []
    assert whitening.report(vectors([[1.0, 2.0]] * 3), "x", 3).collect() == []
    assert {r.component for r in whitening.report(vectors([[1.0, 2.0], [1.0, 3.0], [1.0, 7.0]]), "x", 3).collect()} == {1}
