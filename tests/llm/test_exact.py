import hashlib
import random
import re

from cinelake.llm.exact import exact_copies
from tests.llm.corpus import ODD, crowded, frame, words


def expected(rows):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    groups = {}
    for (doc, _), n in zip(rows, norm):
        groups.setdefault(n, []).append(doc)
    return sorted((d, min(groups[n]), len(groups[n]), d == min(groups[n]), hashlib.sha256(n.encode()).hexdigest()) for (d, _), n in zip(rows, norm))


def test_copies_match_a_dictionary(spark):
    draw = random.Random(1)
    texts = [" ".join(words(draw, 8)) for _ in range(40)]
    # One text makes up a third of the rows and begins like many others.
    rows = [(i, draw.choice([texts[0], draw.choice(texts), texts[0][:20] + str(i % 50)])) for i in range(3000)]
    rows += [(5000 + i, t) for i, t in enumerate(ODD)] + [(6000, "two  words"), (6001, "two\twords"), (6002, "Two words")]
    draw.shuffle(rows)
    found = exact_copies(crowded(frame(spark, rows)).repartition(7))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b")]
    found = exact_copies(frame(spark, rows)).select("doc_id", "keep_id", "group_size", "kept").collect()
    want = [(1, 1, 4, False), (1, 1, 4, True), (2, 1, 4, False), (None, None, 1, True), (None, 1, 4, False)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert exact_copies(frame(spark, [])).count() == 0
