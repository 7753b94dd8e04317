"""Hard negatives against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from vigil.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def by_hand(rows, every, positives=5, count=5, percent=80):
    ids = sorted(rows)
    out = set()
    for a in ids:
        if a % every:
            continue
        score = {i: sum(int(np.floor(256 * x)) * int(np.floor(256 * y)) for x, y in zip(rows[a][0], rows[i][0])) for i in ids}
        order = sorted(ids, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1] and i != a][:positives]:
            close = [i for i in order if rows[i][1] != rows[a][1] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(close[:count])}
    return out


@pytest.mark.parametrize("blocks", [(4096, 4096), (3, 50)])
def test_negatives_match_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", blocks[0])
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", blocks[1])
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 11))
    rows = {i: ((centres[i % 6] + rng.normal(size=11) * 0.4).tolist(), int(rng.integers(0, 3))) for i in range(300)}
    rows |= {i: (rows[30][0], 1) for i in range(300, 340)}  # equal vectors tie
    rows[341] = ([3e6] * 11, 2)
    unusable = [(400, None, 1), (401, [None] * 11, 1), (402, [float("nan")] * 11, 1), (403, [1.0] * 11, None), (404, [], 1), (405, [1.0], 1), (None, [1.0] * 11, 1)]
    data = [(i, v, label, "x") for i, (v, label) in rows.items()] + [(*r, "x") for r in unusable]
    found = [tuple(r) for r in negatives.hard_negatives(spark.createDataFrame(data + data[:50], SCHEMA), "vec_id % 20 = 0").collect()]
    assert len(found) == len(set(found)) > 50
    assert set(found) == by_hand(rows, 20)


def test_planes_hold_any_integer():
    values = np.array([[0, -1, 5], [2**62, -(2**62), 1], [-(2**63), 2**63 - 1, 0]])
    assert [negatives.unpack_planes(p, 3).tolist() for p in negatives.pack_planes(values)] == values.tolist()


def test_no_vectors_or_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(none, "vec_id = 0").count() == 0
    some = spark.createDataFrame([(1, [1.0], 0, ""), (2, [1.0], 0, "")], SCHEMA)
    assert negatives.hard_negatives(some, "vec_id = 0").count() == 0
    assert negatives.hard_negatives(some, "vec_id = 1").count() == 0
