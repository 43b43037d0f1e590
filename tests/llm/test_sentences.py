import random

import numpy as np
import pandas as pd

from cinelake.llm.sentences import LONG, REACH, WORD, dedup_passages, repeated_words
from tests.llm.corpus import ODD, crowded, frame, words


def parts(text):
    """Sentences as lists of words, long ones cut before the words that their hash picks."""
    found = WORD.findall(text or "")
    hashes = [pd.util.hash_array(np.array([word], object))[0] for word in found]
    sentences = [[]]
    for k, word in enumerate(found):
        sentences[-1].append(k)
        if word[-1] in ".!?…。！？":
            sentences.append([])
    out = []
    for sentence in filter(None, sentences):
        for k in sentence:
            if k == sentence[0] or len(sentence) > LONG and hashes[k] == min(hashes[max(0, k - REACH) : k + REACH + 1]):
                out.append([])
            out[-1].append(found[k])
    return out


def runs(text, least):
    """First word, length and words of every run of parts with ``least`` words, by adding part after part."""
    found, at, last = [], 0, None
    cut = parts(text)
    for k in range(len(cut)):
        run = []
        for part in cut[k:]:
            run += part
            if len(run) >= least:
                found.append((at, tuple(run)))
                last = at, tuple(w for p in cut[k:] for w in p)
                break
        at += len(cut[k])
    return found + [last] * (last is not None and last != found[-1])


def expected(rows, least):
    """Numbers of the words that go, by comparing every run of parts in order."""
    seen, out = set(), {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for at, run in sorted(runs(text, least), key=lambda r: r[0]):
            if run in seen:
                out.setdefault(doc, set()).update(range(at, at + len(run)))
            seen.add(run)
    return out


def removed_words(found):
    return {r.doc_id: {k for a, b in zip(r.ranges[::2], r.ranges[1::2]) for k in range(a, b)} for r in found.collect()}


def test_removed_words_match_a_scan_in_order(spark):
    draw = random.Random(11)
    pool = [" ".join(words(draw, draw.randint(1, 9))) + draw.choice([".", "!", "?", ""]) for _ in range(25)]
    rows = [(i, draw.choice([" ", "\n", "  "]).join(draw.choice(pool) for _ in range(draw.randint(0, 12)))) for i in range(120)]
    rows += [(1000 + i, t) for i, t in enumerate(ODD)] + [(2000, "Again. " * 50), (2001, "to and " * 7), (None, rows[3][1])]
    for least in (12, 5, 1):
        assert removed_words(repeated_words(crowded(frame(spark, rows)), least)) == expected(rows, least)


def test_a_shared_passage_stays_once(spark):
    passage = " ".join(f"This is sentence number {k} of a passage." for k in range(8))
    rows = [(1, "First. " + passage + " End here."), (2, "Second one. " + passage + " Other end."), (3, None), (4, "")]
    docs = crowded(frame(spark, rows))
    out = {r.doc_id: (r.text, r._removed) for r in dedup_passages(docs).collect()}
    assert out == {1: (rows[0][1], 0), 2: ("Second one. Other end.", 64), 3: (None, 0), 4: ("", 0)}
    assert dedup_passages(frame(spark, [])).count() == 0


def test_passages_inside_long_sentences_or_without_spaces_go_but_for_their_ends(spark):
    draw = random.Random(5)
    for k in range(8):
        passage = " ".join(words(draw, 60))
        song = "\n".join(" ".join(words(draw, 3)) + "." for _ in range(20))
        chinese = "".join(chr(draw.randint(0x4E00, 0x9FA0)) for _ in range(60))  # random characters, made up for the test
        for text in (passage, song, chinese):
            rows = [(1, f"It says {text} and ends."), (2, f"Others wrote {text}, which is copied.")]
            out = {r.doc_id: (r.text, r.removed) for r in dedup_passages(frame(spark, rows)).collect()}
            assert out[1] == (rows[0][1], 0)
            assert out[2][0].startswith("Others wrote") and out[2][0].endswith("which is copied.") and out[2][1] >= 25


def test_rows_that_share_an_id(spark):
    a, b = (" ".join(words(random.Random(k), 40)) + "." for k in (1, 2))
    rows = [(1, a), (1, a), (1, f"{b} {a}"), (2, f"{b} {a}"), (2, "short")]
    found = sorted((r.doc_id, r.text) for r in dedup_passages(frame(spark, rows)).collect())
    assert found == sorted([*rows[:3], (2, ""), (2, "short")])


def test_marks_stay_with_their_character():
    assert WORD.findall("กี่คน is か\u3099。") == ["กี่", "ค", "น", "is", "か\u3099", "。"]
