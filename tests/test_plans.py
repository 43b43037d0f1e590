"""Physical-plan checks: no Python evaluation, no Cartesian products, and
filters and pruned schemas reaching the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from cinelake.jobs import catalog as cjobs
from cinelake.jobs import insights as ijobs
from cinelake.jobs import movies as mjobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PLANS = {
    "top_countries": lambda s, d: cjobs.trend_year_month_lenient(s, d),
    "cast_counts": lambda s, d: cjobs.cast_counts_recursive(s, d),
    "genre_by_country": lambda s, d: cjobs.catalog_genre_by_country(s, d),
    "director_gender": lambda s, d: mjobs.director_gender(s, d),
    "top_films_per_year": lambda s, d: ijobs.top_films_per_year(s, d),
    "known_for": lambda s, d: ijobs.known_for_bridge(s, d),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_or_cartesian(spark, tables_small, name):
    text = plan_text(PLANS[name](spark, tables_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_catalog_scan_reads_only_needed_columns(spark, tables_small):
    text = plan_text(cjobs.catalog_director_counts(spark, tables_small))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "director" in schema_line and "description" not in schema_line


@pytest.mark.parametrize(
    "job", [ijobs.rating_by_country, ijobs.volume_vs_rating, ijobs.popularity_by_director_gender, ijobs.director_scorecard, ijobs.approx_films_by_country, ijobs.rating_factors]
)
def test_dashboard_scans_read_only_needed_fields(spark, tables_small, job):
    scans = [line for line in plan_text(job(spark, tables_small)).splitlines() if "ReadSchema" in line]
    assert scans
    for line in scans:
        assert not [field for field in ("cast:", "keywords", "genres", "homepage", "source_file") if field in line]


def test_top_per_year_limits_before_shuffle(spark, tables_small):
    text = plan_text(ijobs.top_films_per_year(spark, tables_small))
    assert "WindowGroupLimit" in text
