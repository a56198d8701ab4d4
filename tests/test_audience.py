"""Audience, ratings and viewer segments against SQL and a plain k-means."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators.audience import peak_audience
from kiln.operators.segments import segments
from kiln.plans import viewing
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["channel_peak_audience", "channel_hour_ratings"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_audience_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert assert_same(getattr(viewing, name)(spark, d), d, getattr(viewing, name.upper() + "_SQL")) > 0


def test_viewings_across_midnight_count_on_the_next_day(spark):
    """Made-up viewings: two boxes from before midnight, one of them repeated and overlapping itself."""
    day = dt.datetime(2024, 3, 1, 23)
    rows = [(1, "a", day, 7200), (1, "a", day, 7200), (1, "b", day, 7200), (1, "a", day + dt.timedelta(minutes=90), 60),
            (1, "c", day + dt.timedelta(hours=2), 60), (1, "d", day, 0), (None, "e", day, 60)]
    v = spark.createDataFrame(rows, "channel_id long, mac string, start_ts timestamp, duration_s long")
    assert sorted((r.day.day, r.peak_viewers, r.peak_at.hour) for r in peak_audience(v).collect()) == [(1, 2, 23), (2, 2, 0)]


def squared(points, centres):
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def lowest_cost(points, k, starts=20):
    """The lowest cost of plain k-means from random starts."""
    random = np.random.default_rng(7)
    costs = []
    for _ in range(starts):
        centres = points[random.choice(len(points), k, replace=False)]
        for _ in range(60):
            own = squared(points, centres).argmin(axis=1)
            centres = np.array([points[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(k)])
        costs.append(squared(points, centres).min(axis=1).sum())
    return min(costs)


def test_viewer_segments_are_tight(spark, sf):
    vectors = viewing.viewing_shares(viewing.channel_month_vector(spark, sf))
    rows = viewing.viewer_segments(spark, sf).join(vectors, ["mac", "month"]).collect()
    assert len(rows) == vectors.count()
    assert all((r.segment is None) == (r.shares is None) for r in rows)
    rows = [r for r in rows if r.shares is not None]
    points, own = np.array([r.shares for r in rows]), np.array([r.segment for r in rows])
    assert set(own) == set(range(8))
    means = np.array([points[own == i].mean(axis=0) for i in range(8)])
    distances = squared(points, means)
    mine = distances[np.arange(len(points)), own]
    assert (distances.min(axis=1) < mine - 1e-9).mean() <= 0.01
    assert mine.sum() <= 1.2 * lowest_cost(points, 8)


def test_viewer_segments_use_stored_shares(spark, small, capsys):
    viewing.viewer_segments(spark, small).explain(True)
    assert "map_from_arrays" not in capsys.readouterr().out


def test_few_points_are_segments_of_their_own(spark):
    points = spark.createDataFrame([([1.0, 0.0],), ([1.0, 0.0],), ([0.0, 1.0],), (None,)], "p array<double>")
    assert sorted(tuple(r) for r in segments(points, "p", 8).collect()) == [([0.0, 1.0], 0), ([1.0, 0.0], 1)]
    assert segments(points.filter(F.lit(False)), "p", 8).collect() == []
