"""Links between vectors against direct calculation; all vectors here are made up."""

import numpy as np
import pytest

from tillcast.llm import vector_links

SCHEMA = "vec_id long, embedding array<{}>, label int, k string, node string"


def direct(rows, threshold=0.95):
    good = {i: np.array(v, float) for i, v in rows if v and None not in v
            and np.isfinite(np.array(v, float)).all() and any(v)}
    links = {i: set() for i, _ in rows}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= threshold:
                links[i].add(j)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), i == min(seen))
    return out


def made_up(kind):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 16))
    data = [centres[rng.integers(12)] + rng.normal(0, 0.28, 16) for _ in range(300)]
    data += [data[0]] * 40 + [3.0 * data[1], -data[2]] + list(rng.standard_normal((40, 16)))
    data = np.array(data).astype(np.float32 if kind == "float" else float).tolist()
    data += [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf"), 1.0],
             [1.0, 2.0], [2.0, 4.1], [1e30, 0.0, 0.0], [1e-30, 0.0, 0.0]]
    return list(enumerate(data, 7))


@pytest.mark.parametrize("kind, block", [("float", 8192), ("double", 50)])
def test_links_match_direct_calculation(spark, monkeypatch, kind, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)  # small blocks give many cells
    rows = made_up(kind)
    df = spark.createDataFrame([(i, v, 0, "x", "y") for i, v in rows], SCHEMA.format(kind))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in vector_links.near_vectors(df.repartition(3)).collect()}
    assert got == direct(rows)
    assert vector_links.near_vectors(df.limit(0)).count() == 0


def test_bounds_hold_and_few_pairs_are_recomputed():
    rng = np.random.default_rng(6)
    a, b = (vector_links.Codes(x) for x in rng.standard_normal((2, 300, 1500)))
    exact = a.unit @ b.unit.T
    about = a.products(b) * a.scale[:, None] * b.scale
    assert np.all(np.abs(about - exact) <= a.error[:, None] * (1 + b.error) + b.error)
    assert a.error.max() < 0.02


def test_repeated_ids_keep_their_own_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted((str(r.vec_id), r.n_links) for r in vector_links.near_vectors(df).collect())
    assert got == [("1", 1), ("1", 1), ("2", 1), ("None", 1)]
