import random
from collections import Counter

from cinelake.llm import spellings
from cinelake.llm.spellings import letter_runs, spelling_variants
from tests.llm.corpus import ODD, frame


def near(a, b):
    """Does one edit turn a into b? Tries each deletion and replacement."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(words, min_length=6, least=5, ratio=5):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= least}
    forms, out = {}, {}
    for w, n in counts.items():
        found = sorted((-counts[v], v) for v in counts if near(w, v))
        form = found[0] if found and -found[0][0] >= ratio * n else None
        forms[w] = form and form[1]
        out[w] = (forms[w], n, len(found), -form[0] if form else None)
    for w, (form, n, n_near, form_n) in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (form, root, n, n_near, form_n)
    return out


def edited(draw, word):
    k = draw.randrange(len(word) + 1)
    return draw.choice([word[:k] + draw.choice("abé") + word[k:], word[:k] + word[k + 1 :], word[:k] + draw.choice("abc") + word[k + 1 :]])


def sample():
    draw = random.Random(2)
    base = ["".join(draw.choices("abcé", k=draw.randint(6, 9))) for _ in range(30)] + ["aaaaaaa", "aaaaaa", "abababab", "x" * 300, "x" * 301]
    words = []
    for word in base:
        for times in (300, 60, 12, 6, 5):
            words += [word] * draw.choice([times, 5])
            word = edited(draw, word)
    return [*words, None, "", "short"]


def test_variants_match_comparing_all_pairs(spark, monkeypatch):
    words = sample()
    df = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n int")
    for block in (2048, 7):  # small blocks split most tiles
        monkeypatch.setattr(spellings, "BLOCK", block)
        found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(df).collect()}
        assert found == expected(words)
    assert any(form and root != form for form, root, *_ in found.values())
    assert spelling_variants(df.limit(0)).count() == 0


def test_letter_runs(spark):
    rows = [(1, "Don't ÉTÉ x2y, straßeĀb"), (2, None), *((k + 3, t) for k, t in enumerate(ODD))]
    found = [r.word for r in letter_runs(frame(spark, rows)).where("doc_id = 1").collect()]
    assert found == ["don", "t", "ÉtÉ", "x", "y", "straße", "b"]
