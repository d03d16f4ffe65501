import math
import random

import pytest

from riskline.functions.percentiles import exact_percentiles

WANTED = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}


def nearest_rank(values, p):
    """Brute force: sort with nulls last and take rank ceil(p·n)."""
    ordered = sorted(values, key=lambda v: (v is None, v if v is not None else 0.0))
    k = max(1, math.ceil(round(p * len(ordered), 9)))
    return ordered[k - 1]


def rows_with_hot_group(seed):
    rnd = random.Random(seed)
    rows = []
    # one group holds most rows and many ties, so it spans several range partitions
    for _ in range(3000):
        rows.append(("hot", float(rnd.randint(0, 40))))
    for g in ("a", "b", "c"):
        for _ in range(rnd.randint(1, 30)):
            rows.append((g, rnd.uniform(-5, 5)))
    rows.append(("single", 7.5))
    # null values sort last; a null group is kept as its own group
    rows += [("nulls", None)] * 3 + [("nulls", 1.0)]
    rows += [(None, 2.0), (None, None), (None, 3.0)]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_matches_brute_force(spark, partitions):
    rows = rows_with_hot_group(partitions)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, "g", "v", WANTED, partitions=partitions).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, p in WANTED.items():
            assert got[g][name] == nearest_rank(values, p), (g, name)
