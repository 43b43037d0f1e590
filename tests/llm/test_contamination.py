import random
from collections import Counter

import pytest

from cinelake.llm.contamination import find_benchmark, similarity, without_benchmark
from tests.llm.corpus import ODD, crowded, frame, words

ITEMS = "item_id bigint, text string"


@pytest.fixture(scope="module")
def case():
    draw = random.Random(12)
    items = [(k, " ".join(words(draw, draw.randint(16, 80)))) for k in range(60)]
    rows, want = [], set()
    for doc in range(400):
        text = words(draw, draw.randint(0, 300))
        if doc % 4 == 0:  # an item somewhere inside, with another case and marks
            k = draw.randrange(len(items))
            at = draw.randint(0, len(text))
            text[at:at] = (items[k][1].upper() + "!").split()
            want.add((doc, k))
        if doc % 4 == 1:  # an item without its last word
            k = draw.randrange(len(items))
            text += items[k][1].split()[:-1]
            want.add((doc, k))
        if doc % 4 == 2:  # half an item is no hit
            k = draw.randrange(len(items))
            text += items[k][1].split()[: len(items[k][1].split()) // 2]
        rows.append((doc, " ".join(text)))
    return rows, items, want


def test_planted_items_are_found(spark, case):
    rows, items, want = case
    odd = [(1000 + i, t) for i, t in enumerate(ODD)]
    found = find_benchmark(crowded(frame(spark, rows + odd)), crowded(frame(spark, items, ITEMS).withColumnRenamed("item_id", "x")).drop("item_id").withColumnRenamed("x", "item_id"))
    got = {(r.doc_id, r.item_id): r for r in found.collect()}
    assert set(got) == want
    for (doc, item), r in got.items():
        if doc % 4 == 0:
            assert r.similarity == 1.0
            assert " ".join(rows[doc][1].split()[r.start : r.start + r.n_words]).lower().rstrip("!") == items[item][1]


def test_every_place_and_short_documents_are_compared(spark):
    draw = random.Random(13)
    items = [(k, " ".join(words(draw, 6 if k < 150 else 54))) for k in range(200)]
    rows = [(k, " ".join(words(draw, draw.randint(0, 40)) + [text] + words(draw, draw.randint(0, 40)))) for k, text in items[:150]]
    rows += [(k, " ".join(text.split()[:45])) for k, text in items[150:]]
    found = {(r.doc_id, r.item_id): r for r in find_benchmark(frame(spark, rows), frame(spark, items, ITEMS)).collect()}
    assert set(found) == {(k, k) for k, _ in items}
    assert all(r.similarity == (1.0 if k < 150 else 41 / 50) for (k, _), r in found.items())
    assert (found[199, 199].start, found[199, 199].n_words) == (0, 45)


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Yes"), (2, "red green"), (3, "one two three four"), (4, "a b c d e")]
    texts = ["oh, yes!", "yesterday red and green", "x RED green. y", "one two three five four", "so one two three four", "a b c d", "a b c d e", "yes"]
    found = find_benchmark(frame(spark, list(enumerate(texts))), frame(spark, items, ITEMS)).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1.0, 1, 1), (2, 2, 1.0, 1, 2), (4, 3, 1.0, 1, 4), (6, 4, 1.0, 0, 5), (7, 1, 1.0, 0, 1)]


def test_equals_a_comparison_of_every_window(spark):
    draw = random.Random(14)
    pool = words(draw, 40)
    opening = " ".join(words(draw, 8))  # many items begin alike
    items = [(k, opening + " " + " ".join(draw.choices(pool, k=draw.randint(20, 60)))) for k in range(40)]
    rows = []
    for doc in range(120):
        text = items[doc % 40][1].split()
        for _ in range(draw.randint(0, 2)):
            text[draw.randrange(len(text))] = draw.choice(pool)
        rows.append((doc, " ".join(draw.choices(pool, k=draw.randint(0, 30)) + text + draw.choices(pool, k=draw.randint(0, 30)))))
    rows += [(7, rows[8][1]), (None, items[3][1])]  # a repeated id with another text, and no id

    def shingles(text):
        text = text.split()
        return [tuple(text[k : k + 5]) for k in range(len(text) - 4)]

    want = []
    for doc, text in rows:
        for item, asked in items:
            own, all_of = shingles(asked), shingles(text)
            best = max(similarity(Counter(own), Counter(all_of[p : p + len(own)])) for p in range(max(1, len(all_of) - len(own) + 1)))
            if best >= 0.8:
                want.append((doc, item, round(best, 9)))
    found = find_benchmark(frame(spark, rows), frame(spark, items, ITEMS)).collect()
    assert sorted(((r.doc_id, r.item_id, round(r.similarity, 9)) for r in found), key=repr) == sorted(want, key=repr)
    assert 60 < len(want) < 122


def test_clean_documents_stay(spark, case):
    rows, items, want = case
    docs = crowded(frame(spark, rows + [(None, "no id"), (None, None)]))
    kept = without_benchmark(docs, frame(spark, items + [(None, "a b c d e f"), (77, None), (78, ""), (79, "too short")], ITEMS))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [d for d, _ in rows if d not in {x for x, _ in want}]
    assert kept.where("doc_id is null").count() == 2


def test_empty_tables(spark):
    assert find_benchmark(frame(spark, []), frame(spark, [(1, "a b c d e f g")], ITEMS)).count() == 0
    assert without_benchmark(frame(spark, [(1, "a")]), frame(spark, [], ITEMS)).count() == 1
