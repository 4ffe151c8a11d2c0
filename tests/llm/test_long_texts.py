import numpy as np

from orchard.llm.similar_texts import _folded, _parities


def test_bitmaps_tell_unrelated_long_sets_apart(spark):
    draw = np.random.default_rng(1)
    sets = [draw.integers(0, 1 << 62, n, dtype=np.uint64) for n in (4000, 5000)]  # bitmaps of two lengths
    longs, starts = _parities(np.concatenate(sets), np.array([0, 4000, 9000]))
    rows = spark.createDataFrame([(longs[: starts[1]].tolist(), longs[starts[1] :].tolist())], "a array<bigint>, b array<bigint>")
    differ = rows.selectExpr(f"aggregate(zip_with({_folded('a', '64')}, {_folded('b', '64')}, (p, q) -> bit_count(p ^ q)), 0, (t, n) -> t + n)").first()[0]
    assert 0.2 / 1.8 * 9000 < differ <= 9000  # more than sets that share four fifths may differ in
