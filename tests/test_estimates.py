"""Tests that approximate aggregates match the exact results within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from showlake.analytics import estimates
from showlake.specifications import load_specification
from tests.support.compare import sql_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    if request.param == "awkward_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def exact(data_dir, spec_name):
    return sql_rows(data_dir, load_specification(spec_name))


def about(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_shows_and_people_per_genre(spark, data):
    actual = {
        genre: counts
        for genre, *counts in estimates.approx_cast_per_genre(spark, data).collect()
    }
    assert actual == {
        genre: list(map(about, counts))
        for genre, *counts in exact(data, "exact_cast_per_genre")
    }


def test_active_shows_per_period(spark, data):
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_active_shows_rollup(spark, data).collect()
    }
    assert actual == {
        row[:2]: (row[2], about(row[3])) for row in exact(data, "exact_active_shows")
    }


def test_runtime_quantiles(spark, data):
    runtimes = dict(exact(data, "runtimes_by_show_type"))
    actual = defaultdict(list)
    for show_type, percent, size, estimate in (
        estimates.approx_runtime_quantiles(spark, data).sort("percent").collect()
    ):
        values = runtimes[show_type]
        assert size == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percent / 100 + 0.005) * size + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percent / 100 - 0.005) * size - 1
        )
        actual[show_type].append(estimate)
    assert actual.keys() == runtimes.keys()
    assert all(
        len(values) == 6 and values == sorted(values) for values in actual.values()
    )


def test_heavy_hitters(spark, data):
    heavy_hitters = estimates.approx_heavy_keys(spark, data).collect()
    for kind in ("show", "person"):
        counts = Counter(
            {
                key: rows
                for key_kind, key, rows in exact(data, "rows_per_key")
                if key_kind == kind
            }
        )
        total, actual = counts.total(), {
            row.key_id: row for row in heavy_hitters if row.key_kind == kind
        }
        assert actual.keys() >= {
            key for key, count in counts.items() if count >= 0.005 * total
        }
        for key, row in actual.items():
            assert counts[key] >= 0.0025 * total and row.total_rows == total
            assert abs(row.row_estimate - counts[key]) <= 0.0025 * total
