"""Quoted records are found in files that are split between tasks, and JSON in either layout."""

import csv
import json
import random

from cinelake.sources.records import read_delimited_quoted, read_json_any_layout
from pyspark.sql.types import StructType


def test_quoted_fields_survive_small_splits(spark, tmp_path):
    draw = random.Random(1)
    cells = ["plain", "a|b", 'say "hi"', "two\nlines", "\n\n", " padded ", "é", "\\N", '"', 'x"\n|"', "long " * 30, "1\n" * 60]
    rows = [[f"r{k}", *draw.choices(cells, k=2)] for k in range(400)]
    for name, part in (("a.txt", rows[:250]), ("b.txt", rows[250:]), ("c.txt", [])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            csv.writer(f, delimiter="|", lineterminator="\n").writerows([["id", "one", "two"], *part])
    expected = sorted(tuple(None if c == "\\N" else c for c in r) for r in rows)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for size in ("90", "1000", "100000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        found = read_delimited_quoted(spark, str(tmp_path))
        assert found.columns == ["id", "one", "two"]
        assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    for k, v in before.items():
        spark.conf.set(k, v)


def test_each_record_is_parsed_once(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("id|one|two\nr1|a|b\nr2||\n")
    used = read_delimited_quoted(spark, str(tmp_path)).dropna(how="all", subset=["one", "two"]).where("one <> two")
    assert [tuple(r) for r in used.collect()] == [("r1", "a", "b")]
    used.explain()
    assert capsys.readouterr().out.count("from_csv") == 1


def test_json_layouts_read_alike(spark, tmp_path):
    records = [{"id": f"r{k}", "tags": [{"name": "["}, {"name": "é\n"}]} for k in range(6)]
    for day, text in (("2026-01-02", json.dumps(records[:3], indent=2)), ("2026-01-03", "\n".join(map(json.dumps, records[3:])))):
        (tmp_path / f"dt={day}").mkdir()
        (tmp_path / f"dt={day}" / "part.json").write_text(text)
    schema = StructType.fromDDL("id string, tags array<struct<name: string>>, missing int, dt date")
    found = sorted((r.id, [t.name for t in r.tags], r.missing, str(r.dt)) for r in read_json_any_layout(spark, str(tmp_path), schema).collect())
    assert found == [(f"r{k}", ["[", "é\n"], None, "2026-01-02" if k < 3 else "2026-01-03") for k in range(6)]
