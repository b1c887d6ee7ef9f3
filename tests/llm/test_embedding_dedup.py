"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from chatframes.llm import embedding_dedup
from chatframes.llm.embedding_dedup import lattice_cells, near_vectors, nearest_lattice_point

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def plain_links(rows: list[tuple]) -> dict[int, set[int]]:
    links: dict[int, set[int]] = {i: set() for i, *_ in rows}
    usable = {}
    for i, vector, label, _ in rows:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            v = np.asarray(vector, np.float32).astype(float)
            usable[i] = (label, v / np.linalg.norm(v))
    for i, (a, v) in usable.items():
        for j, (b, w) in usable.items():
            if i != j and a == b and len(v) == len(w) and v @ w >= 0.98:
                links[i].add(j)
    return links


def smallest_reached(links: dict[int, set[int]], start: int) -> int:
    seen, ahead = {start}, [start]
    while ahead:
        new = links[ahead.pop()] - seen
        seen |= new
        ahead += new
    return min(seen)


def clustered(draw, groups: int, members: int, noise: float) -> np.ndarray:
    centres = draw.normal(size=(groups, 32))
    return (centres[:, None] + noise * draw.normal(size=(groups, members, 32))).reshape(-1, 32)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:  # every group is then cut into several blocks
        monkeypatch.setattr(embedding_dedup, "CELL_BLOCK", 8)
        monkeypatch.setattr(embedding_dedup, "GROUP_BLOCK", 7)
    draw = np.random.default_rng(3)
    vectors = np.concatenate([clustered(draw, 30, 4, 0.1), clustered(draw, 2, 40, 0.12), draw.normal(size=(200, 32))])
    rows = [(i, v.tolist(), i % 2, "other") for i, v in enumerate(vectors)]
    same = vectors[0].tolist()
    rows += [(1000, same, 0, None), (1001, [2 * x for x in same], 0, None), (1002, same, None, None), (1003, None, 0, None),
             (1004, [0.0] * 32, 0, None), (1005, [float("nan"), *same[1:]], 0, None), (1006, [None, *same[1:]], 0, None),
             (1007, [float("inf"), *same[1:]], 0, None), (1008, [], 0, None), (1009, same[:8], 0, None),
             (1010, same[:8], 0, None)]
    expected = plain_links(rows)
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert sum(map(len, expected.values())) > 300
    assert {i: r.n_links for i, r in got.items()} == {i: len(found) for i, found in expected.items()}
    assert {i: r.component_id for i, r in got.items()} == {i: smallest_reached(expected, i) for i in expected}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_repeated_rows_ids_and_missing_ids(spark):
    a, b = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(1, a, 0), (1, a, 0), (2, a, 0), (3, a, 0), (3, b, 1), (4, b, 1), (None, a, 0)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or 0, r.component_id) for r in got) == [
        (0, None), (1, 1), (1, 1), (2, 1), (3, 1), (3, 3), (4, 3)]
    assert {r.n_links for r in got if r.vec_id in (1, 2)} == {3}


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_nearest_lattice_point_is_the_nearest():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 8)) * 3
    found = nearest_lattice_point(x)
    doubled = np.rint(found * 2)
    assert (doubled == found * 2).all() and ((doubled % 2).sum(1) % 8 == 0).all() and (found.sum(1) % 2 == 0).all()
    distance = ((x - found) ** 2).sum(1)
    beside = ((x[:, None] - found[:, None] - embedding_dedup._STEPS) ** 2).sum(2)
    assert len(embedding_dedup._STEPS) == 240 and (distance[:, None] <= beside + 1e-9).all()


def test_vectors_at_the_threshold_share_a_cell():
    draw = np.random.default_rng(7)
    x = draw.normal(size=(20_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    across = draw.normal(size=x.shape)
    across -= (across * x).sum(1)[:, None] * x
    across /= np.linalg.norm(across, axis=1)[:, None]
    y = 0.98 * x + np.sqrt(1 - 0.98**2) * across
    a, b = lattice_cells(x), lattice_cells(y)
    assert (a[:, :, None] == b[:, None]).any((1, 2)).mean() > 0.999
    assert (a[:-1, :, None] == a[1:, None]).any((1, 2)).mean() < 0.01
