"""Tests for feature selection: holdout ROC AUC and a synthetic dataset with known signal."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col
from featurewatch.operators import holdout
from tests.support import rows

LOG_SCHEMA = (
    "run_id bigint, trial int, feature string, is_shadow boolean, importance double"
)
FEATURES = ["noise", "price", "constant", "urgent"]


@pytest.fixture(scope="module")
def planted(table):
    """Return a synthetic dataset whose labels depend only on `price` and `urgent`."""
    rng, data = random.Random(2), []
    for id_ in range(1500):
        price = rng.uniform(0, 100)
        urgent = rng.random() < 0.3
        grade = "high" if price > 60 else "rush" if urgent else "low"
        data.append((id_, rng.random(), price, 1, urgent, int(grade != "low"), grade))
    return table(
        "id bigint, noise double, price double, constant int, urgent boolean, target int, grade string",
        data,
    )


def test_roc_auc_gives_ties_half_weight(table):
    rng = random.Random(6)
    data = [
        (id_, float(rng.randrange(6) + id_ % 2), id_ % 2 == 1) for id_ in range(200)
    ]
    pair_scores = [
        (a > b) + (a == b) / 2
        for _, a, label_a in data
        if label_a
        for _, b, label_b in data
        if not label_b
    ]
    auc = holdout.area_under_roc(
        table("id int, s double, y boolean", data), "s", col("y"), "id"
    )
    assert auc == pytest.approx(sum(pair_scores) / len(pair_scores))
