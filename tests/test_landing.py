"""Landed JSON reaches the trusted store, and films get their budget band."""

import json

import pytest

from cinelake.jobs.enrichment import candidates, pending_enrichment_ids
from cinelake.jobs.landing import load_landed, read_store, refresh_enrichment
from cinelake.jobs.movies import trusted_api
from cinelake.plans.budgets import budget_dimension
from cinelake.plans.enrichment import pending_ids
from cinelake.sources.files import write_dated_partition

# Records made up for the test: a usable one, a repeat of it, a failed call and one without a film id.
RECORDS = [
    {"id": "tt1", "tmdb_id": 1, "details": {"id": 1, "title": "A"}, "dt": "2026-03-05"},
    {"id": "tt1", "tmdb_id": 1, "details": {"id": 1, "title": "A"}, "dt": "2026-03-05"},
    {"id": "tt2", "tmdb_id": 2, "details": {"erro": "404"}, "dt": "2026-03-05"},
    {"id": "tt3", "tmdb_id": 3, "details": {"title": "C"}, "dt": "2026-03-06"},
]


def empty_store(spark, tables_small, path):
    write_dated_partition(trusted_api(spark, tables_small).limit(0), path)
    return path


@pytest.mark.parametrize("arrays", [False, True])
def test_both_layouts_load_alike(spark, tmp_path, tables_small, arrays):
    landed = tmp_path / "landed"
    landed.mkdir()
    text = json.dumps(RECORDS, indent=1) if arrays else "\n".join(json.dumps(r) for r in RECORDS)
    (landed / "films.json").write_text(text)
    stored = load_landed(spark, str(landed), empty_store(spark, tables_small, str(tmp_path / "store")), arrays)
    assert [(r.id, r.details.title, str(r.dt)) for r in stored.collect()] == [("tt1", "A", "2026-03-05")]


def test_a_second_file_of_the_same_day_keeps_the_first(spark, tmp_path, tables_small):
    store = empty_store(spark, tables_small, str(tmp_path / "store"))
    for name in ("tt1", "tt2", "tt1"):
        landed = tmp_path / f"landed-{name}"
        landed.mkdir(exist_ok=True)
        (landed / "films.json").write_text(json.dumps({"id": name, "details": {"id": 5, "title": name}, "dt": "2026-03-05"}))
        load_landed(spark, str(landed), store)
    assert sorted((r.id, r.details.title) for r in read_store(spark, store).collect()) == [("tt1", "tt1"), ("tt2", "tt2")]


def test_a_second_refresh_builds_only_what_is_open(spark, tmp_path, tables_mid):
    store, landing = str(tmp_path / "store"), str(tmp_path / "landing")
    write_dated_partition(trusted_api(spark, tables_mid), store)
    before = read_store(spark, store).count()
    pending = sorted(r.id for r in pending_enrichment_ids(spark, tables_mid).collect())
    rows = refresh_enrichment(spark, tables_mid, store, landing, "2026-03-05").collect()
    assert sorted(r.id for r in rows) == pending
    opened = sorted(r.id for r in rows if not r.loaded)
    assert 0 < len(opened) < len(pending)
    assert all(r.loaded == (r.details_erro is None) for r in rows)
    assert sorted(r.id for r in pending_ids(candidates(spark, tables_mid), read_store(spark, store)).collect()) == opened
    assert read_store(spark, store).count() == before + len(pending) - len(opened)
    again = refresh_enrichment(spark, tables_mid, store, landing, "2026-03-05").collect()
    assert sorted(r.id for r in again) == opened and not any(r.loaded for r in again)
    assert read_store(spark, store).count() == before + len(pending) - len(opened)


def test_budget_bands_include_their_lower_edge(spark):
    films = [("a", 999_999), ("b", 1_000_000), ("c", 9_999_999), ("d", 100_000_000), ("e", 0), ("f", None), ("g", -5)]
    found = {r.movie_id: tuple(r)[1:] for r in budget_dimension(spark.createDataFrame(films, "movie_id string, budget bigint")).collect()}
    assert {k: (v[0], v[1], v[3], v[4]) for k, v in found.items() if v[0]} == {
        "a": (999_999, 1, 0, 1_000_000),
        "b": (1_000_000, 2, 1_000_000, 10_000_000),
        "c": (9_999_999, 2, 1_000_000, 10_000_000),
        "d": (100_000_000, 5, 100_000_000, None),
    }
    assert all(found[k] == (None,) * 5 for k in "efg")
