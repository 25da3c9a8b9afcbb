"""Batches matched against a stored index lose what one run over all of them takes."""

import random
from collections import Counter

from roadcast.llm.passage_index import PassageIndex
from roadcast.llm.repeats import cut_texts

DOC = "doc_id bigint, text string, keys string"


def _texts(n: int) -> list[tuple]:
    """Invented texts that share passages across batches, with nulls, short texts, a long one and repeated rows."""
    draw = random.Random(21)
    passages = ["".join(draw.choices("abcdeé ", k=draw.randint(45, 90))) for _ in range(12)]
    rows = []
    for i in range(n):
        own = ["".join(draw.choices("fghijü ", k=draw.choice([0, 10, 70]))) for _ in range(3)]
        rows.append((i, "".join(x for pair in zip(own, draw.choices(passages, k=3)) for x in pair), f"row {i}"))
    rows[7], rows[8], rows[9] = (7, None, None), (8, "", "e"), (9, "short", "s")
    rows[20] = (20, "long " * 9000 + passages[0], "l")
    return [*rows, rows[-1], (None, passages[1] * 2, "no id")]


def test_batches_in_order_equal_one_run(spark):
    rows = _texts(75)
    want = Counter(map(tuple, cut_texts(spark.createDataFrame(rows, DOC)).collect()))
    index, found, sizes = PassageIndex(bits=3), Counter(), []
    for i in range(0, 75, 15):
        batch = rows[i:i + 15] if i < 60 else rows[i:]
        kept, index = index.add(spark.createDataFrame(batch, DOC))
        found += Counter(map(tuple, kept.collect()))
        sizes.append([n for n, _ in index.levels])
    assert found == want != Counter(rows)
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]]


def test_a_failed_batch_can_be_added_again_and_an_empty_one_changes_nothing(spark):
    rows = _texts(30)
    first, second = (spark.createDataFrame(x, DOC) for x in (rows[:15], rows[15:30]))
    _, index = PassageIndex(bits=3).add(first)
    once, again = (Counter(map(tuple, index.add(second)[0].collect())) for _ in range(2))
    none, same = index.add(first.limit(0))
    assert once == again and none.count() == 0
    assert Counter(map(tuple, same.add(second)[0].collect())) == once
