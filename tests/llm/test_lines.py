import random

from cinelake.llm.lines import dedup_lines, near_repeats, repeated_lines
from tests.llm.corpus import ODD, crowded, frame, words


def within_one(a, b):
    if a == b:
        return True
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(rows, least):
    lines = sorted((d, k, x.strip()) for d, t in rows for k, x in enumerate((t or "").split("\n")) if x.strip())
    out, stay = {}, []
    for d, k, x in lines:
        if any(x == y or min(len(x), len(y)) >= least and within_one(x, y) for y in stay):
            out.setdefault(d, set()).add(k)
        else:
            stay.append(x)
    return out


def edited(draw, line):
    at = draw.randrange(len(line))
    return draw.choice([line[:at] + line[at + 1 :], line[:at] + "q" + line[at:], line[:at] + "é" + line[at + 1 :], line, "  " + line])


def test_removed_lines_match_all_pairs(spark):
    draw = random.Random(10)
    pool = [" ".join(words(draw, draw.randint(2, 5))) for _ in range(60)] + ["aaaaaaaaaaaaaaaa", "page 10 of the book", "ab" * 8]
    rows = []
    for doc in range(150):
        picked = [draw.choice(pool) for _ in range(draw.randint(0, 6))]
        rows.append((doc, "\n".join(edited(draw, edited(draw, x)) if draw.random() < 0.7 else x for x in picked)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD)]
    docs = crowded(frame(spark, rows))
    want = expected(rows, 12)
    assert {r.doc_id: set(r.cuts) for r in repeated_lines(docs, 12).collect()} == want
    out = dedup_lines(docs, 12)
    assert out.columns == [*docs.columns, "_removed"]
    got = {r.doc_id: (r.text, r._removed) for r in out.collect()}
    for doc, text in rows:
        gone = want.get(doc, set())
        parts = [x + "\n" for x in text.split("\n")[:-1]] + text.split("\n")[-1:] if text is not None else []
        assert got[doc] == (None if text is None else "".join(x for k, x in enumerate(parts) if k not in gone), len(gone))


def test_short_lines_go_only_if_equal(spark):
    rows = [(1, "Read more\n\nHome"), (2, "Read more\n\nHomes\n Home")]
    assert {r.doc_id: r.text for r in dedup_lines(frame(spark, rows)).collect()} == {1: rows[0][1], 2: "\nHomes\n"}


def test_missing_ids_and_no_rows(spark):
    line = "a line that is long enough"
    out = dedup_lines(frame(spark, [(None, line), (2, line), (1, line + "\n" + line), (None, None)]))
    assert sorted((str(r.doc_id), r.text) for r in out.collect() if r.text is not None) == [("1", line + "\n"), ("2", ""), ("None", line)]
    assert dedup_lines(frame(spark, [])).count() == 0


def test_a_line_goes_only_for_one_that_stays(spark):
    lines = [f"the line that ends in {k}" for k in (11, 12, 22, 32, 33)]
    assert dedup_lines(frame(spark, [(1, "\n".join(lines))])).first().text == "\n".join([lines[0], lines[2], lines[4]])


def test_rounds_and_one_task_decide_alike(spark):
    draw = random.Random(4)
    edges = [(g, h) for g in range(300) for h in draw.sample(range(200), draw.randint(1, 4))] + [(1000 + k, 200 + k + x) for k in range(9) for x in (0, 1)]
    taken, gone = set(), set()
    for h in range(210):
        own = {g for g, x in edges if x == h}
        if own & taken:
            gone.add(h)
        else:
            taken |= own
    groups = spark.createDataFrame([(str(g), h, (h,)) for g, h in edges], "g string, h bigint, first struct<doc_id: bigint>")
    for at_once in (0, 300, 10_000):
        found = [r.h for r in near_repeats(groups, at_once).collect()]
        assert set(found) == gone and len(found) == len(gone)


def test_rows_that_share_an_id(spark):
    a, b = "a line that is long enough", "quite another line, also long"
    texts = [f"{a}\n{b}\n{a}", b, f"{a}\n{b}\n{a}", None, ""]
    out = [(t.text, t.removed) for t in dedup_lines(frame(spark, [(1, t) for t in texts])).collect()]
    assert len(out) == 5 and (None, 0) in out and ("", 0) in out
    assert sorted(n for _, n in out) in ([0, 0, 0, 2, 2], [0, 0, 1, 1, 1])
    assert {a, b} <= {line for text, _ in out for line in (text or "").split("\n")}


def test_very_long_lines(spark):
    draw = random.Random(5)
    long = "".join(draw.choices("abcdefgh ", k=1_000_000)).strip()
    rows = [(1, long), (2, long[:500_000] + "é" + long[500_001:]), (3, long[:-1]), (4, long[:-2]), (5, "=" * 300_000), (6, "=" * 299_999)]
    out = {r.doc_id: r.removed for r in dedup_lines(frame(spark, rows)).collect()}
    assert out == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0, 6: 1}
