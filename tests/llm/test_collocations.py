import random
import re
from collections import Counter

from cinelake.llm.collocations import collocations
from tests.llm.corpus import ODD, crowded, frame


def expected(rows, least, most):
    """All phrases counted and scored one by one with Python's exact integers."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p in found for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and found[p] >= counts[(p[0], *p[i:j])]}
    out = {}
    for p, a in found.items():
        if p not in inside:
            n = totals[p[0]]
            score, k = min((1000 * a * n // (counts[p[:k]] * counts[(p[0], *p[k:])]), k) for k in range(2, len(p)))
            out.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), counts[p[:k]], counts[(p[0], *p[k:])], n))
    return {(lang, k + 1, p.decode(), -a, l, r, n, -s) for lang, all_of in out.items() for k, (s, a, p, l, r, n) in enumerate(sorted(all_of)[:most])}


def test_phrases_match_plain_counting(spark):
    draw = random.Random(8)
    pool = ["new", "York", "the", "of", "é", "ÉA", "a b", "x-y", "to", "be", "or", "not", "Z"]
    fixed = ["new York city hall", "to be or not to be", "a a a a a a", "one two three four five six seven"]
    texts = []
    for _ in range(250):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else " ".join(draw.choices(pool, k=draw.randint(1, 9))) for _ in range(draw.randint(0, 8))]
        texts.append("".join(p + draw.choice([". ", ", ", "\n", "  ", "\t", "!"]) for p in parts))
    texts += ODD + texts[:40] * 3
    rows = [(draw.choice(["en", "de", None, "und"]), t) for t in texts]
    docs = crowded(frame(spark, rows, "lang string, text string").repartition(4))
    for least, most in ((20, 2000), (5, 15)):
        assert {tuple(r) for r in collocations(docs, least, most).collect()} == expected(rows, least, most)


def test_empty_table(spark):
    assert collocations(frame(spark, [], "lang string, text string")).count() == 0
    assert collocations(frame(spark, [(None, None), ("en", "")], "lang string, text string")).count() == 0
