"""Vector codes against an exhaustive search. All vectors are made up for these tests."""

import math

import numpy as np
import pytest

from strata.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def made_up(n: int = 300):
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=16).round(1).tolist(), (None, 1, 2)[i % 3], "taken") for i in range(n)]
    rows[40] = (40, rows[3][1], 1, None)
    return rows + [(n, None, 1, None), (n + 1, [math.nan] * 16, 1, None), (n + 2, [None] + [0.0] * 15, 1, None),
                   (n + 3, [], 1, None), (n + 4, [1e30, -1e30] * 8, 5, None), (n + 5, [1.0] * 4, 1, None), rows[7]]


def test_orchard_search_finds_the_first_of_the_nearest_entries():
    draw = np.random.default_rng(9)
    for spread in (2, 5, 1000):
        points, book = draw.integers(-spread, spread, (2000, 3)), draw.integers(-spread, spread, (16, 3))
        distances = ((points[:, None] - book) ** 2).sum(axis=2)
        entry, distance = vector_codes.nearest_entries(points, book)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_codes_match_an_exhaustive_computation(spark):
    got = sorted((r.vec_id, r.code, r.error, r.label_error) for r in vector_codes.compressed(spark.createDataFrame(made_up(), SCHEMA).repartition(5)).collect())
    rows = sorted((r for r in made_up() if r[1] and len(r[1]) == 16 and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.array([[max(-(2**27), min(2**27, math.floor(4096 * float(np.float32(v))))) for v in r[1]] for r in rows]).reshape(len(rows), 8, 2)
    books = x[:16].transpose(1, 0, 2).copy()
    for turn in range(7):
        distances = ((x[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part in range(8 if turn < 6 else 0):
            for entry in range(16):
                own = x[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own) if len(own) else books[part, entry]
    errors = distances.min(axis=2).sum(axis=1)
    of_label = {r[2]: sum(int(e) for e, s in zip(errors, rows) if s[2] == r[2]) for r in rows}
    assert got == sorted((r[0], "".join(f"{c:02x}" for c in code), int(e), of_label[r[2]]) for r, code, e in zip(rows, codes, errors))


def test_few_and_unfit_vectors(spark):
    rows = spark.createDataFrame(made_up()[:3], SCHEMA)
    assert [(r.code[:2], r.error) for r in vector_codes.compressed(rows).orderBy("vec_id").collect()] == [("00", 0), ("01", 0), ("02", 0)]
    assert vector_codes.compressed(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes.compressed(spark.createDataFrame([(1, [0.0] * 9, 1, "")], SCHEMA))
