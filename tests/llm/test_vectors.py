import numpy as np
import pytest

from arpledger.llm.ann import nearest_neighbours
from arpledger.llm import cover_tree

SCHEMA = "vec_id long, embedding array<float>, score string"
ODD = [(9001, None, ""), (9002, [0.0] * 16, ""), (9003, [float("nan")] * 16, ""), (9004, [float("inf")] + [1.0] * 15, ""), (9005, [None] + [1.0] * 15, "")]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    near = centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 16)) * rng.choice([0.01, 0.1, 0.3], (500, 1))
    tight = np.ones((400, 16)) + rng.normal(size=(400, 16)) * 0.01
    found = np.vstack([near, tight, rng.normal(size=(600, 16)), np.ones((3, 16)) * 5]).astype(np.float32)
    return found[rng.permutation(len(found))]


def test_neighbours_are_exact_among_candidates_and_mostly_found(frame, vectors):
    table = frame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + ODD, SCHEMA)
    found = {}
    for r in nearest_neighbours(table, table.filter("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    wide, hits = vectors.astype(np.float64), 0
    assert set(found) == set(range(0, len(vectors), 20))
    for query, rows in found.items():
        distance = np.sqrt(((wide - wide[query]) ** 2).sum(axis=1))
        rows.sort()
        assert [r for r, _, _ in rows] == list(range(1, 11))
        assert all(score == pytest.approx(distance[v], abs=1e-12) and v != query for _, v, score in rows)
        assert [(s, v) for _, v, s in rows] == sorted((s, v) for _, v, s in rows)
        distance[query] = np.inf
        hits += len({v for _, v, _ in rows} & set(np.argsort(distance, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_copies_do_not_use_up_the_search(frame):
    """A third of all vectors are equal; the queries lean towards them but have nearer neighbours."""
    rng = np.random.default_rng(6)
    found = rng.normal(size=(3000, 16))
    found /= np.linalg.norm(found, axis=1)[:, None]
    found[::3] = found[0]
    others = np.flatnonzero(np.arange(3000) % 3)
    found[others[:200]] = found[others[:200]] * 0.8 + found[0] * 0.6
    found[others[200:1200]] = (found[others[:100], None] + rng.normal(size=(100, 10, 16)) * 0.7 / 4).reshape(-1, 16)
    queries = others[:100].tolist()
    table = frame([(i, v.tolist(), "x") for i, v in enumerate(found)], SCHEMA.replace("float", "double"))
    rows = {}
    for r in nearest_neighbours(table, table.filter(f"vec_id in (0, 2997, {','.join(map(str, queries))})")).collect():
        rows.setdefault(r.query_id, set()).add(r.vec_id)
    hits = []
    for query in queries:
        distance = np.sqrt(((found - found[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits.append(len(rows[query] & set(np.argsort(distance, kind="stable")[:10].tolist())))
    assert min(hits) >= 8 and sum(hits) >= 990, (min(hits), sum(hits))
    assert rows[0] == set(range(3, 33, 3)) and rows[2997] == set(range(0, 30, 3))


def test_few_or_no_candidates(frame):
    table = frame([(0, [1.0, 0.0], ""), (1, [0.0, 1.0], ""), (2, [0.0, 1.0], "")], SCHEMA)
    assert [(r.rank, r.vec_id) for r in nearest_neighbours(table, table.filter("vec_id = 0")).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_neighbours(table.limit(0), table).collect() == []


@pytest.mark.parametrize("block_rows", [8192, 400])
def test_linked_vectors_equal_brute_force(frame, vectors, monkeypatch, block_rows):
    monkeypatch.setattr(cover_tree, "BLOCK_ROWS", block_rows)
    wide = vectors.astype(np.float64)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    near = wide @ wide.T >= 0.95
    component = np.arange(len(wide))
    while True:
        lower = np.array([component[row].min() for row in near])
        if (lower == component).all():
            break
        component = lower
    found = cover_tree.linked_vectors(frame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + ODD, SCHEMA)).collect()
    assert len(found) == len(vectors) + len(ODD)
    for r in found:
        if r.vec_id < 9000:
            assert (r.n_links, r.component_id) == (near[r.vec_id].sum() - 1, component[r.vec_id])
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)


def test_no_vectors(frame):
    assert cover_tree.linked_vectors(frame([], SCHEMA)).collect() == []
