"""Tests for candidate scoring in campaign replay."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import array, col
from lipomix.operators.neighbours import PointIndex, as_vector
from lipomix.sources.scratch import materialize
from tests.support import rows, stop


def test_small_index_finds_nearest_neighbours_without_materializing_queries(
    spark, monkeypatch
):
    points = spark.range(3).select(
        col("id").alias("label"), as_vector(array(col("id") / 1))
    )
    index = PointIndex(points)
    monkeypatch.setattr("lipomix.operators.neighbours.materialize", stop)
    queries = spark.range(5).select("id", as_vector(array(col("id") / 1)))
    assert sorted(map(tuple, index.nearest(queries).collect())) == [
        (query_id, max(query_id - 2, 0), min(query_id, 2)) for query_id in range(5)
    ]
