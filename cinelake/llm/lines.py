"""Removing lines that repeat an earlier line, exactly or but for one character.

Two lines within one edit agree on a string that either or both reach by
deleting one character, so equal deletion hashes find all such pairs. Only
lines that share half their text with another line can be within one edit, and
only these emit deletions: one for each character. Lines that leave the same
string by a deletion at the same place, and the line that is this string, are
all within one edit of each other. Such groups, not pairs, decide what goes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.staging import free_name, if_small, staged
from cinelake.llm.words import mix, text_slices

STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 2**64))

LINES = "doc_id bigint, version bigint, line int, h bigint, halves array<bigint>"
DELETIONS = "v bigint, at int, leads boolean, h bigint, text string"
#: Rows of an Arrow batch of deletions; a longer line takes several batches.
BATCH_ROWS = 1 << 16


def _hashes(texts: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(texts, object), categorize=False) if texts else np.zeros(0, np.uint64)


def _lines(min_chars: int):
    """Every line that isn't blank, with a hash of it and, from ``min_chars`` characters, of its halves.

    Of two lines within one edit, the shorter with m characters, either the
    first m // 2 or the last m // 2 characters agree. A line may be the shorter
    or the longer one, so it has halves for its own length and for one less.
    """

    def lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            owners, numbers, found = [], [], []
            for owner, text in enumerate(batch["text"].to_pylist()):
                for k, line in enumerate((text or "").split("\n")):
                    line = line.strip()
                    if line:
                        owners.append(owner)
                        numbers.append(k)
                        found.append(line)
            long = [x for x in found if len(x) >= min_chars]
            size = np.array([len(x) for x in long], np.uint64)
            halves = []
            for less in (0, 1):
                m = size - np.uint64(less)
                half = (m // np.uint64(2)).tolist()
                halves.append(mix(_hashes([x[:n] for x, n in zip(long, half)]) + m))
                halves.append(mix(_hashes([x[-n:] for x, n in zip(long, half)]) ^ mix(m)))
            flat = np.column_stack(halves).view(np.int64).ravel() if long else np.zeros(0, np.int64)
            ends = np.cumsum([0, *(4 * (len(x) >= min_chars) for x in found)])
            keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
            owner = pa.array(owners, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(owner), batch["version"].take(owner), pa.array(numbers, pa.int32()), pa.array(_hashes(found).view(np.int64)), keys],
                names=["doc_id", "version", "line", "h", "halves"],
            )

    return lines


def deletions(text: str) -> tuple[int, np.ndarray, np.ndarray]:
    """A hash of ``text``, those it would have without its 1st, 2nd, ... character, and which characters differ from the one before.

    Without either of two equal neighbours a text is the same.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(codes) - 1, STEP))])
    upto = np.concatenate([[np.uint64(0)], np.cumsum(mix(codes + np.uint64(1)) * powers)])
    length = mix(np.array([len(codes), len(codes) - 1], np.uint64))
    cut = mix((upto[:-1] + (upto[-1] - upto[1:]) * BACK) ^ length[1]).view(np.int64)
    return mix(upto[-1:] ^ length[:1]).view(np.int64)[0], cut, np.diff(codes, prepend=~codes[:1]) != 0


def _deletions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each deletion of each named line (at = its place), and one for the line itself (at = -1)."""
    for batch in text_slices(batches):
        for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
            lines = text.split("\n")
            for place in places:
                own, cut, leads = deletions(line := lines[place["line"]].strip())
                v, at, leads = np.append(own, cut), np.arange(-1, len(cut), dtype=np.int32), np.append(True, leads)
                for k in range(0, len(v), BATCH_ROWS):
                    part = slice(k, k + BATCH_ROWS)
                    n = len(v[part])
                    texts = pa.array([None if k else line] + [None] * (n - 1), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v[part]), pa.array(at[part]), pa.array(leads[part]), pa.array(np.full(n, place["h"])), texts], names=["v", "at", "leads", "h", "text"]
                    )


def _near_groups(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Groups of different lines that are all within one edit of each other: g, and h and first place of each line."""
    halves = lines.select("h", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("h").alias("a"), F.max("h").alias("b")).where("a <> b").select("half")
    maybe = staged(halves.join(if_small(staged(shared, "line-halves")), "half", "left_semi").select("h").distinct(), "line-candidates")
    places = firsts.join(if_small(maybe), "h", "left_semi").groupBy("first.doc_id", "first.version").agg(F.collect_list(F.struct("first.line", "h")).alias("places"))
    texts = docs.join(if_small(staged(places, "line-places"), "2 + 2 * size(places)"), ["doc_id", "version"]).select("text", "places")
    cuts = staged(texts.mapInArrow(_deletions, DELETIONS), "line-deletions")

    same_place, same_text = Window.partitionBy("v", "at"), Window.partitionBy("v")
    several = F.min("h").over(same_place) != F.max("h").over(same_place)
    met = cuts.select("v", "at", "leads", "h", several.alias("several"), F.max(F.when(F.col("at") < 0, F.col("h"))).over(same_text).alias("whole"))
    met = met.where("at >= 0 and (several or leads and whole is not null)")
    one_of = F.explode(F.array(F.struct("h", F.col("at").alias("cut")), F.struct(F.col("whole").alias("h"), F.lit(-1).alias("cut"))))
    members = met.select("at", one_of.alias("line")).select("at", "line.*").where("h is not null").distinct()

    # Hashes only propose groups: the string that is left, by its digest, tells whether lines belong together.
    texts = cuts.where("at = -1").groupBy("h").agg(F.min("text").alias("text"))
    cut = F.col("cut")
    left = F.when(cut < 0, F.col("text")).otherwise(F.concat(F.substr("text", F.lit(1), cut), F.substr("text", cut + 2)))
    named = texts.join(if_small(staged(members, "line-members"), "3"), "h").select("h", F.sha2(F.concat_ws(":", "at", left), 256).alias("g"))
    return staged(firsts.select("h", "first").join(if_small(staged(named, "line-groups"), "2"), "h"), "near-lines")


def _settle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines in order of their first place: one goes if a line that stays has taken one of its groups."""
    taken: set[str] = set()
    for batch in batches:
        gone = []
        for h, groups in zip(batch["h"], batch["groups"]):
            if taken.isdisjoint(groups):
                taken.update(groups)
            else:
                gone.append(h)
        yield pd.DataFrame({"h": np.array(gone, np.int64)})


def near_repeats(groups: DataFrame, at_once: int = 500_000) -> DataFrame:
    """h of each line that shares a group with an earlier line that stays.

    ``groups`` has a row (g, h, first) for each line of each group. Lines that
    come first in all their groups stay, which decides the other lines of these
    groups; this repeats with the undecided ones. Once at most ``at_once`` rows
    are undecided, one task goes through them in order, with the same result.
    """
    gone = []
    while groups.count() > at_once:
        group, line = Window.partitionBy("g"), Window.partitionBy("h")
        leads = groups.withColumn("leads", F.col("first") == F.min("first").over(group))
        stays = leads.withColumn("stays", F.min("leads").over(line))
        decided = stays.withColumn("taken", F.max("stays").over(group)).withColumn("decided", F.max("taken").over(line))
        decided = staged(decided.select("g", "h", "first", "stays", "decided"), "near-lines-round")
        gone.append(decided.where("decided and not stays").select("h").distinct())
        groups = decided.where("not decided").select("g", "h", "first")
    rest = groups.groupBy("h", "first").agg(F.collect_set("g").alias("groups")).repartition(1).sortWithinPartitions("first")
    return reduce(DataFrame.union, gone, rest.select("h", "groups").mapInPandas(_settle, "h bigint"))


def repeated_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Lines to remove from ``docs`` (doc_id, text): doc_id, version and the array ``cuts`` of their numbers from 0.

    Lines are compared without surrounding white space; blank ones always stay.
    A line goes if a line that stays comes earlier by doc_id and line number and
    is equal, or within one inserted, deleted or replaced character, where both
    have ``min_chars`` characters (at least 2) or more: among shorter lines, one
    character often makes another word. ``version`` is the text's hash: rows that
    share an id but not the text are documents of their own, in order of it,
    and rows that share both are one. Rows without an id keep all lines.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null")
    lines = staged(rows.mapInArrow(_lines(max(2, min_chars)), LINES), "lines")
    firsts = staged(lines.groupBy("h").agg(F.min(F.struct("doc_id", "version", "line")).alias("first"), F.count("*").alias("n")), "first-lines")
    near = staged(near_repeats(_near_groups(rows, lines, firsts)), "near-repeats").withColumn("near", F.lit(True))
    marked = firsts.join(if_small(near), "h", "left").where("n > 1 or near").select("h", "first", F.coalesce("near", F.lit(False)).alias("near"))
    gone = lines.join(if_small(staged(marked, "marked-lines"), "5"), "h").where(F.col("near") | (F.struct("doc_id", "version", "line") != F.col("first")))
    return gone.groupBy("doc_id", "version").agg(F.collect_set("line").alias("cuts"))


def without_parts(docs: DataFrame, cuts: DataFrame, split) -> DataFrame:
    """``docs`` with the parts numbered in ``cuts`` (doc_id, version, cuts) taken out of each text, and how many in ``removed``.

    ``split`` gives the parts of a text, which joined make up the text.
    ``removed`` has underscores in front where ``docs`` has such a column.
    """
    of_doc, of_version, gone, removed = (free_name(docs, x) for x in ("of_doc", "of_version", "gone", "removed"))

    @F.pandas_udf("string")
    def rest(text: pd.Series, gone: pd.Series) -> pd.Series:
        def cut(whole, numbers):
            if whole is None or numbers is None or not len(numbers):
                return whole
            out = set(numbers)
            return "".join(p for k, p in enumerate(split(whole)) if k not in out)

        return pd.Series([cut(a, b) for a, b in zip(text, gone)], dtype=object)

    stored = staged(cuts.select(F.col("doc_id").alias(of_doc), F.col("version").alias(of_version), F.col("cuts").alias(gone)), "cuts")
    same = (docs["doc_id"] == F.col(of_doc)) & (F.xxhash64(docs["text"]) == F.col(of_version))
    joined = docs.join(if_small(stored, f"2 + size({gone})"), same, "left")
    columns = [rest("text", gone).alias("text") if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias(removed))


def line_parts(text: str) -> list[str]:
    """Lines with their line feeds."""
    lines = text.split("\n")
    return [x + "\n" for x in lines[:-1]] + lines[-1:]


def dedup_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names, and how many each lost in ``removed``.

    A document may end up empty but stays; NULL texts stay NULL.
    """
    return without_parts(docs, repeated_lines(docs, min_chars), line_parts)
