"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

import json
import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadcast.llm import bpe, chunks, components, decontaminate, katz, near_copies, repeats, toxicity
from roadcast.llm.words import word_hashes, words

DOC = "doc_id bigint, text string, lang string, score string, flag string"
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def digest(data: bytes) -> str:
    return sha256(data).hexdigest()


def split(text, pattern=rb"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().translate(_LOWER))


def made_up(seed: int, n: int = 60) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, nulls, empty and one very long text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéü", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 5, 40, 120]))) for _ in range(n)]
    passage = " ".join(draw.choices(vocabulary, k=30))
    for i in range(0, n, 5):
        texts[i] = f"{texts[i]}\n{passage} {texts[i - 1]}"
    near = texts[3].split(" ") + ["more"]
    texts += [texts[1], texts[1].upper(), " ".join(near), None, "", " \t\n", "x" * 3000, " ".join(vocabulary * 30), "a", "a"]
    ids = [*range(len(texts))]
    draw.shuffle(ids)
    return [(i, t, "en" if i % 3 else None, "kept", None) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(1), DOC)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC)


def test_word_hashes_do_not_depend_on_place():
    text = ["one two one", None, "", "TWO  one", "y" * 700 + " one " + "y" * 700]
    found, at = words(pa.array(text))
    assert at.tolist() == [0, 3, 3, 3, 5, 8]
    one, two = found[0], found[1]
    assert found[2] == one == found[4] == found[6] and found[3] == two != one and found[5] == found[7]
    assert len(word_hashes(np.zeros(0, np.uint8), np.zeros(0, int), np.zeros(0, int))) == 0


def test_repeats_match_every_window(docs, nothing):
    rows = {r.doc_id: r for r in repeats.report_repeats(docs).collect()}
    seen = set()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert rows.keys() == texts.keys()
    kept_texts = {r.doc_id: r for r in repeats.cut_texts(docs).collect()}
    for i, text in sorted(texts.items()):
        data = text.encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {b for k, w in enumerate(windows) if w in seen for b in range(k, k + 50)}
        seen.update(windows)
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert (rows[i].n_removed, rows[i].n_spans, rows[i].kept_sha256) == (len(gone), spans, digest(kept))
        if i in kept_texts:
            assert (kept_texts[i].text or "") == kept.decode(errors="ignore") and kept_texts[i].score == "kept"
        else:
            assert gone and not kept.strip()
    assert repeats.report_repeats(nothing).count() == 0 and repeats.cut_texts(nothing).columns == nothing.columns


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_match_all_pairs(docs, nothing, width):
    sets = {}
    for r in docs.collect():
        w = split(r.text)
        sets[r.doc_id] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_copies.group(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_copies.group(nothing).count() == 0


def test_a_table_appended_twice_keeps_one_row_of_each_id(spark, scratch):
    rows = [(i, None if i == 3 else f"text number {i} " * 9) for i in range(6)] + [(None, "no id")]
    once = spark.createDataFrame(rows, "doc_id bigint, text string")
    twice = once.union(once).union(spark.createDataFrame([(5, None)], once.schema))
    for docs, alone in ((once, 1), (twice, 2)):
        found = corpus_pipeline.without_near_copies(spark, docs, str(scratch)).collect()
        assert Counter(map(tuple, found)) == Counter(rows[:-1] + rows[-1:] * alone)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (5, 4)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_decontamination_matches_every_window(spark, docs, nothing):
    pattern = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    texts = {r.doc_id: r.text for r in docs.collect()}
    long = sorted((t for t in texts.values() if t and len(t) > 200), key=len)
    items = [(1, " ".join(long[0].split()[3:25])), (1, "A"), (2, long[1]), (3, "x-y z"), (4, None), (None, "a b"), (5, "")]
    windows = {}
    for i, text in items:
        w = split(text, pattern)
        if w and i is not None:
            for k in range(max(1, len(w) - 12)):
                windows.setdefault(tuple(w[k:k + 13]), set()).add(i)
    items = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (200_000, 20):
        found = decontaminate.find(docs, items, block_words=block)
        rows = {r.doc_id: r for r in decontaminate.report(found).collect()}
        for i, text in texts.items():
            w, hit, held = split(text, pattern), set(), set()
            for n in {len(k) for k in windows}:
                for k in range(len(w) - n + 1):
                    if tuple(w[k:k + n]) in windows:
                        hit.update(range(k, k + n))
                        held |= windows[tuple(w[k:k + n])]
            assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items) == (len(w), len(hit), len(held))
            assert rows[i].items_sha256 == digest(",".join(sorted(map(str, held))).encode())
            assert rows[i].contaminated == (bool(hit) and 20 * len(hit) >= len(w))
    assert decontaminate.remove(docs, items).columns == docs.columns
    assert decontaminate.remove(nothing, items).count() == 0


def test_benchmark_passages_are_cut_from_long_documents(spark):
    """Invented words; one item stands inside another, which is whole only after the first cut."""
    outer, inner = ([f"{c}{i}" for i in range(20)] for c in "ab")
    start, end = "É, two words. " + "x " * 400, "! " + "two words; y " * 200
    passage = " ".join([*outer[:10], "-".join(inner).upper(), *outer[10:]])
    texts = [start + passage + end, start + end, "short " + passage, None, start + " ".join(inner[:12]) + end]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, lang string")
    items = spark.createDataFrame([(1, " ".join(outer)), (2, " ".join(inner)), (3, "É two")], "item_id int, text string")
    left = {r.doc_id: (r.text, r.lang) for r in decontaminate.remove(docs, items).collect()}
    assert left == {0: (start + end, "kept"), 1: (texts[1], "kept"), 3: (None, "kept"), 4: (texts[4], "kept")}


def test_removal_leaves_columns_of_any_name_alone(spark):
    words = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, "a b", 7, "mine", 2.5), (2, words, 8, "x", 1.0), (3, words + " y" * 900, 9, None, 0.5)],
                                 "n_words int, text string, doc_id int, item_ids string, `hit_words` double")
    left = decontaminate.remove(docs, spark.createDataFrame([(1, words)], "item_id int, text string"))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(1, "a b", 7, "mine", 2.5), (3, " y" * 900, 9, None, 0.5)]


def test_hot_buckets_stay_even():
    """Smallest strings of real-looking text spread over the buckets that search them."""
    draw = random.Random(9)
    text = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60000)).encode()
    chunk = type("Chunk", (), {"data": np.frombuffer(text, np.uint8), "bounds": np.array([0, len(text)]), "ids": [1]})
    seeds = np.unique(repeats.Segments(chunk, 50).seed)
    counts = np.bincount((seeds >> np.uint64(61)).astype(int), minlength=8)
    assert counts.max() < 1.2 * counts.mean()


def test_single_words_sum_to_one():
    often = (12, 5, 3, 2, 1, 1)
    totals = katz.Totals(12 + 10 + 9 + 8 + 5 + 6 + 7, 25, often)
    counts = np.repeat(np.arange(1, 8), [*often, 1])
    assert totals.words(counts).sum() + totals.words(np.zeros(1))[0] == pytest.approx(1)
    assert all(0 < d < 1 for d in katz.discounts(often)) and all(0 < d < 1 for d in katz.discounts((0,) * 6))


def test_katz_matches_plain_probabilities(spark):
    """Against dictionaries of word pairs, whose probabilities add up to one after every word."""
    draw = random.Random(8)
    texts = [" ".join(draw.choices("aaaabbbccdefgh", k=draw.randint(0, 12))) for _ in range(60)] + ["a new word", None]
    train, end = [t for i, t in enumerate(texts) if i % 4], "end"
    pairs = Counter((a, b) for t in train for w in [["begin", *(t or "").split(), end]] for a, b in zip(w, w[1:]))
    single = Counter()
    for (_, b), n in pairs.items():
        single[b] += n
    kept = {}
    for name, counts in (("one", single), ("two", pairs)):
        often = Counter(counts.values())
        kept[name] = dict(enumerate(katz.discounts(tuple(often[r] for r in range(1, 7))), 1))
    saved = sum((1 - kept["one"].get(n, 1)) * n for n in single.values())
    size = sum(single.values()) + (0 if saved else 0.5)

    def one(w):
        return kept["one"].get(single[w], 1) * single[w] / size if w in single else (saved or 0.5) / size

    def two(a, w):
        after = {b: n for (x, b), n in pairs.items() if x == a}
        if not after:
            return one(w)
        left = sum((1 - kept["two"].get(n, 1)) * n for n in after.values())
        total = sum(after.values()) + (not left)
        if w in after:
            return kept["two"].get(after[w], 1) * after[w] / total
        return (left or 1) / total * one(w) / (1 - sum(map(one, after)))

    for a in ["begin", "never seen", *single]:
        assert sum(two(a, w) for w in [*single, "never seen"]) == pytest.approx(1)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in katz.score(df, F.col("doc_id") % 4 != 0).collect():
        w = ["begin", *(texts[r.doc_id] or "").split(), end]
        assert r.score == pytest.approx(sum(np.log10(two(a, b)) for a, b in zip(w, w[1:])))


def test_katz_backs_off_step_by_step(spark):
    """Three words against dictionaries; a context that was never seen leaves the word to the shorter one."""
    draw = random.Random(9)
    texts = [" ".join(draw.choices("aaaabbbccdefgh", k=draw.randint(0, 12))) for _ in range(80)] + ["a new word", None]
    padded = [["begin", *(t or "").split(), "end"] for t in texts]
    grams = {k: Counter(tuple(w[i:i + k]) for n, w in enumerate(padded) if n % 4 for i in range(k == 1, len(w) - k + 1)) for k in (1, 2, 3)}
    kept = {k: dict(enumerate(katz.discounts(tuple([*found.values()].count(r) for r in range(1, 7))), 1)) for k, found in grams.items()}

    def chance(*gram):
        k, context = len(gram), gram[:-1]
        after = {g: n for g, n in grams[k].items() if g[:-1] == context}
        if not after:
            return chance(*gram[1:])
        left = sum((1 - kept[k].get(n, 1)) * n for n in after.values())
        extra = (0 if left else 0.5) if k == 1 else not left
        size = sum(after.values()) + extra
        if gram in after:
            return kept[k].get(after[gram], 1) * after[gram] / size
        return (left + extra) / size * (chance(*gram[1:]) / (1 - sum(chance(*g[1:]) for g in after)) if k > 1 else 1)

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in katz.score(df, F.col("doc_id") % 4 != 0, order=3).collect():
        w = padded[r.doc_id]
        assert r.score == pytest.approx(sum(np.log10(chance(*w[max(0, i - 2):i + 1])) for i in range(1, len(w))))


def test_contexts_are_asked_about_in_few_bytes():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 200_000, dtype=np.uint64) * np.uint64(2))
    group = np.arange(len(keys)) % 50_000
    found = katz.tally(np.where(group % 9, 1, 40), group, 50_000)
    assert katz.tallied(found).tolist() == np.bincount(group, np.where(group % 9, 1, 40)).tolist()
    steps = np.full(len(keys), 3, dtype=np.uint64)
    numbers = chunks.sums_by_bucket(steps, keys, 3)
    asked = chunks.pieces(7, 1, keys, 3, found[:, group], names=numbers)
    rows, at, names, (vals,) = chunks.gathered(pa.Table.from_batches([chunks.pieces(7, 1, keys, 3, steps, names=numbers)]))
    assert len(rows) == 8 and names.tolist() == numbers.tolist() and (names[at[:-1]] == 3).all() and (vals == 3).all()
    assert asked.nbytes < 2 * len(keys)  # a hash alone takes about six bytes


def test_single_word_counts_match_plain_ones(spark, docs):
    """Counts and base scores against a dictionary; the end of a text is a token of its own."""
    texts = {r.doc_id: [*split(r.text), "end"] for r in docs.collect()}
    count = Counter(w for i, words in texts.items() if i % 4 for w in words)
    total = sum(count.values())
    for r in katz.score(docs, F.col("doc_id") % 4 != 0, order=3).collect():
        words = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 4 == 0, len(words), sum(w in count for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words))


def test_katz_prefers_text_like_its_training(spark, docs, nothing):
    """Invented texts in which each word mostly follows from the one before."""
    draw, texts = random.Random(6), []
    for _ in range(200):
        w = [draw.randrange(50)]
        while len(w) < 40:
            w.append((w[-1] * 7 + 1) % 50 if draw.random() < 0.8 else draw.randrange(50))
        texts.append(" ".join(f"w{x}" for x in w))
    found = katz.score(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), F.col("doc_id") % 5 != 1).toPandas()
    held = found[found.held_out]
    assert len(held) == 40 and (held.score > held.base_score).all()
    assert katz.score(nothing, F.lit(True)).count() == 0
    odd = katz.score(docs, F.lit(None).cast("boolean")).toPandas()
    assert len(odd) == docs.count() and np.isfinite(odd.score).all()


def test_tokens_equal_those_of_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))
    known.no_truncation()
    known.no_padding()
    encoder = bpe.Encoder(json.loads(bpe.tokenizer_file()))
    draw = random.Random(4)
    texts = ["".join(draw.choices("aeinthrso'é1. Σİ\x1c\n", k=80)) for _ in range(300)]
    texts += ["", "a" * 5000, "ab" * 3000, "".join(draw.choices("aeinthrs", k=9000)), "x<|endoftext|>Y's<|startoftext|>"]
    for text in texts:
        assert encoder.encode(text) == known.encode(text, add_special_tokens=False).ids
    for r in bpe.encode_texts(docs, bpe.tokenizer_file()).collect():
        assert r.ids == known.encode(r.text or "", add_special_tokens=False).ids and r.score == "kept"
        assert r.decoded == known.decode(r.ids, skip_special_tokens=False)


def test_digests_are_those_of_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))
    known.no_truncation()
    known.no_padding()
    for r in bpe.encode_texts(docs, bpe.tokenizer_file(), with_ids=False).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        text = known.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()), digest(text.encode()))


def test_the_whole_pipeline_cleans_a_small_corpus(spark, scratch):
    """Invented words, of which 'vile' stands for a toxic one; copies, a shared passage and a benchmark item are planted."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(12)

    def words(n):
        return ["".join(draw.choices("bcdfgaeiou", k=5)) for _ in range(n)]

    texts = {i: words(60) for i in range(600)}
    for i in range(0, 600, 3):
        texts[i][draw.randrange(60)] = "vile"
    passage, item = words(20), words(15)
    texts |= {1001: texts[1], 1002: texts[2][:-1] + ["other"], 1003: words(80) + passage, 1004: passage + words(80),
              1005: words(10) + item, 1006: words(400) + item + words(400)}
    rows = [(i, " ".join(w), "en", 7, f"row {i}") for i, w in texts.items()]
    (spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint, n_words string")
     .write.parquet(str(scratch / "documents.parquet")))
    (spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id bigint, toxic int")
     .write.parquet(str(scratch / "labels.parquet")))
    spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string").write.parquet(str(scratch / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(scratch)).collect()}
    clean = {i for i in range(600) if i % 3}
    assert len(found.keys() & clean) >= 0.97 * len(clean) and len(found.keys() - clean - {*range(1000, 1010)}) <= 6
    assert not found.keys() & {1001, 1002, 1005} and {1003, 1004, 1006} <= found.keys()
    assert " ".join(passage) in found[1003].text and " ".join(passage) not in found[1004].text
    assert " ".join(item) not in found[1006].text and found[1006].text.startswith(" ".join(texts[1006][:400]))
    for i, r in found.items():
        assert r.n_words == f"row {i}" and r.n_tokens == len(r.ids)
        assert r.n_chars == len(r.text)


def test_long_texts_are_encoded_in_pieces(monkeypatch):
    tokens = {s + end: 2 * b + bool(end) for b, s in enumerate(bpe.byte_symbols()) for end in ("", "</w>")}
    encoder = bpe.Encoder({
        "model": {"vocab": tokens, "merges": [], "end_of_word_suffix": "</w>"}, "added_tokens": [{"content": "<| |>", "id": 600}],
        "normalizer": {"type": "NFC"}, "pre_tokenizer": {"type": "Split", "pattern": {"Regex": r"\p{L}+|[^\s\p{L}]+"}}})
    text = "one two\u2000\u0301e\u0301 <| |> three\x1c4 " * 20 + "long" * 50 + "1" * 90 + " end  "
    whole = encoder.encode(text)
    monkeypatch.setattr(bpe, "PIECE", 10)
    encoder.known.clear()
    pieces = [*encoder.pieces(text)]
    assert [i for ids in pieces for i in ids] == whole and max(map(len, pieces)) <= 40


def test_decoder_holds_back_unfinished_characters():
    symbols = bpe.byte_symbols()
    tokens = {symbols[b]: b for b in range(256)}
    decoder = bpe.Decoder({"model": {"vocab": tokens, "merges": []}, "added_tokens": [], "decoder": {"type": "ByteLevel"}})
    parts = [decoder.push([b]) for b in "é€x".encode()] + [decoder.push([0xE2])]
    assert parts == ["", "é", "", "", "€", "x", ""] and decoder.finish() == "\ufffd"


def test_toxicity_learns_held_out_texts(spark, nothing):
    """Invented neutral words; 'vile' and 'nasty' stand for toxic ones."""
    draw = random.Random(2)
    rows = []
    for i in range(900):
        w = ["".join(draw.choices("bcdfgaeiou", k=4)) for _ in range(draw.randint(5, 60))]
        if i % 3 == 0:
            w[draw.randrange(len(w))] = draw.choice(["vile", "nasty"])
        rows.append((i, " ".join(w), ["en", "de", None][i % 7 % 3], "kept", None))
    rows += [(1000, None, "en", None, None), (1001, "", None, None, None)]
    df = spark.createDataFrame(rows, DOC)
    labels = df.filter("doc_id % 2 = 0 and doc_id < 1000").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.train(df, labels)
    found = toxicity.add_scores(df, model).toPandas().set_index("doc_id").score
    held = found[(found.index % 2 == 1) & (found.index < 1000)]
    assert ((held >= 0.7) == (held.index % 3 == 0)).mean() > 0.97 and found[1000] == found[1001] < 0.5
    flat = toxicity.train(df, labels.filter("toxic = 0"))
    assert toxicity.add_scores(df, flat).select("score").distinct().count() == 1
    assert toxicity.add_scores(nothing, model).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    """Invented words; of the toxic texts, those whose ids have the largest hashes say 'vile', the 4000 others 'nasty'."""
    draw = random.Random(4)
    ids = [r.id for r in spark.range(8000).filter("id % 4 > 0").orderBy(F.xxhash64("id")).collect()]
    toxic = dict.fromkeys(ids[:4000], "nasty") | dict.fromkeys(ids[4000:], "vile")
    rows = [(i, " ".join([*draw.choices(["road", "lake", "tree", "hill", "moss"], k=8), toxic.get(i, "kind"), str(i)]), "en")
            for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = toxicity.train(df, df.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("toxic")))
    new = spark.createDataFrame([(1, "tree moss vile lake"), (2, "tree moss nasty lake"), (3, "tree moss kind lake")], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in toxicity.add_scores(new, model).collect()}
    assert score[1] >= 0.7 and score[2] >= 0.7 > score[3]
