import random

from cinelake.llm.repeats import dedup_bytes
from tests.llm.corpus import ODD, crowded, frame, near_copy, words


def expected(rows, size):
    """What stays of each text, by looking at every string of ``size`` bytes in order."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - size + 1):
            string = data[k : k + size]
            if string in seen:
                gone.update(range(k, k + size))
            seen.add(string)
        out[doc] = bytes(b for k, b in enumerate(data) if k not in gone)
    return out


def test_kept_bytes_match_a_scan_in_order(spark):
    draw = random.Random(3)
    passages = [" ".join(words(draw, draw.randint(5, 60))) for _ in range(12)]
    rows = [(k, " ".join(draw.choice(passages) if draw.random() < 0.4 else " ".join(words(draw, 9)) for _ in range(draw.randint(0, 9)))) for k in range(80)]
    rows += [(100 + k, near_copy(draw, t)) for k, (_, t) in enumerate(rows[:20])]
    rows += [(200 + k, t) for k, t in enumerate([*ODD, "x" * 99, "x" * 100, "abcdefg" * 40, "q" * 101, "é" * 120, rows[5][1]])]
    docs = crowded(frame(spark, rows).repartition(5))
    for size in (100, 90):
        found = {r.doc_id: bytes(r.kept) for r in dedup_bytes(docs, size).collect()}
        assert found == expected(rows, size)


def test_ranges_are_the_longest_removed_runs(spark):
    passage = " ".join(words(random.Random(4), 40))
    rows = [(1, passage), (2, f"Before {passage} after"), (3, passage + passage)]
    out = {r.doc_id: r for r in dedup_bytes(frame(spark, rows)).collect()}
    size = len(passage.encode())
    assert out[1].ranges is None and out[1].n_bytes == size
    assert out[2].ranges == [7, 7 + size] and out[2].kept == b"Before  after"
    assert out[3].ranges == [0, 2 * size] and out[3].kept == b""


def test_repeated_ids_and_missing_values(spark):
    a, b = (" ".join(words(random.Random(k), 40)) for k in (1, 2))
    rows = [(1, a), (1, a), (1, b), (None, a), (None, None), (2, a + b)]
    out = sorted((r.doc_id or 0, r.n_bytes, len(r.kept)) for r in dedup_bytes(frame(spark, rows)).collect())
    n, m = len(a.encode()), len(b.encode())
    assert out == sorted([(0, 0, 0), (0, n, n), (1, n, n), (1, n, n), (1, m, m), (2, n + m, 0)])
    assert dedup_bytes(frame(spark, [])).count() == 0
