import random
import re

import pytest

from cinelake.llm.components import components
from cinelake.llm.jaccard import ChosenPath, first_of_similar, similar_texts
from tests.llm.corpus import ODD, crowded, frame, near_copy, words


def shingles(text, n=5):
    found = [re.sub(r"[^\w]+", "", w) or w for w in (text or "").lower().split()]
    return frozenset(tuple(found[i : i + n]) for i in range(max(len(found) - n + 1, min(1, len(found)))))


def expected(rows, threshold):
    sets = {}
    for doc, text in rows:
        sets.setdefault(shingles(text), []).append(doc)
    empty = sets.pop(frozenset(), [])
    links = {s: [t for t in sets if t != s and len(s & t) >= threshold * len(s | t)] for s in sets}
    out, seen = [(d, d, d, 0) for d in empty], set()
    for s in sets:
        if s not in seen:
            group, todo = {s}, [s]
            while todo:
                for t in links[todo.pop()]:
                    if t not in group:
                        group.add(t)
                        todo.append(t)
            seen |= group
            root = min(min(sets[t]) for t in group)
            out += [(d, root, min(sets[t]), len(links[t])) for t in group for d in sets[t]]
    return sorted(out)


@pytest.mark.parametrize("join", [ChosenPath(recall=0.9999), ChosenPath(recall=0.9999, small=4, block=6), ChosenPath(recall=0.9999, levels=1, small=4)])
def test_groups_and_links_match_all_pairs(spark, join):
    draw = random.Random(8)
    common = " ".join(words(draw, 30))  # a passage that unlike texts share
    texts = [" ".join(words(draw, draw.randint(5, 120))) for _ in range(60)]
    texts += [common + " " + " ".join(words(draw, 60)) for _ in range(60)]
    texts += [near_copy(draw, draw.choice(texts), draw.randint(0, 3)) for _ in range(150)]
    hot = " ".join(words(draw, 150))
    texts += [near_copy(draw, hot, 1) for _ in range(120)] + [hot] * 60
    rows = list(enumerate(texts)) + [(1000 + i, t) for i, t in enumerate(ODD)]
    found = similar_texts(crowded(frame(spark, rows)), join)
    assert sorted(map(tuple, found.select("doc_id", "class_id", "copy_of", "n_links").collect())) == expected(rows, 0.8)


def test_first_of_each_group_stays(spark):
    text = "a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3 4 5 6 7 8 9 10"
    rows = [(3, text), (1, text + " 11"), (2, "other words stand here alone"), (4, None), (None, text), (5, ""), (2, "other words stand here alone")]
    docs = crowded(frame(spark, rows))
    kept = first_of_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "2", "4", "5", "None"]
    assert first_of_similar(frame(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    draw = random.Random(9)
    nodes = list(range(200))
    draw.shuffle(nodes)
    links = list(zip(nodes[:80], nodes[1:80])) + [(nodes[100], x) for x in nodes[101:150]] + [(nodes[160], nodes[161]), (5, 5), (None, 3)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    for part in (nodes[:80], nodes[100:150], nodes[160:162]):
        assert {found.pop(n, n) for n in part} == {min(part)}
    assert not found
