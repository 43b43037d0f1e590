import random

from cinelake.llm.conversations import render_chats

LOG = "conv_id bigint, turn bigint, role string, text string"


def expected(rows):
    turns = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            turns.setdefault(conv, []).append((turn, role or "unknown", text or ""))
    said = {c: [x[1:] for x in sorted(t, key=lambda x: (x[0] is None, x[0] or 0))] for c, t in turns.items()}
    kept = {c: s for c, s in said.items() if not any(o[: len(s)] == s and (len(o) > len(s) or d < c) for d, o in said.items() if d != c)}
    return sorted((c, len(s), "".join(f"<|{r}|>\n{t}\n" for r, t in s)) for c, s in kept.items())


def test_snapshots_collapse_to_the_longest(spark):
    # Chat turns made up for the test: many conversations are beginnings of others or equal.
    draw = random.Random(3)
    rows = []
    for conv in range(300):
        says = draw.choice(["aaaa", "ab", "abcdef", "abxy", "zz", "b"])[: draw.randint(1, 6)]
        rows += [(conv, k + 5 * (conv % 2), "user" if k % 2 == 0 else "assistant", c) for k, c in enumerate(says)]
    found = render_chats(spark.createDataFrame(rows, LOG).repartition(5))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_nulls_repeats_and_extra_columns(spark):
    # Made up for the test: a repeated turn, missing values, and columns that clash with inner names.
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, None, None), (2, 0, "user", "hi"), (3, 0, None, ""), (3, 1, "user", None), (None, 0, "user", "x")]
    log = spark.createDataFrame([(*r, 7, 8) for r in rows], LOG + ", pos int, h1 int")
    assert sorted(map(tuple, render_chats(log).collect())) == expected(rows)


def test_no_rows(spark):
    assert render_chats(spark.createDataFrame([], LOG)).count() == 0
