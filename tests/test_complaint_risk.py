"""Cross-fitted complaint risk and segments brought back to customers."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from statframe.operators import sampling
from statframe.plans import segments


def test_equal_rows_share_a_fold_and_folds_are_even(spark):
    rows = [(i, i % 7 == 0, None if i % 5 == 0 else i % 50, None if i % 3 == 0 else str(i % 50)) for i in range(400)]
    rows += [(1000 + i, False, 1, None) for i in range(300)] + [(2000 + i, False, None, "1") for i in range(3)]
    df = spark.createDataFrame(rows, "id int, label boolean, a int, b string")
    for order in (df, df.orderBy(F.desc("id")).repartition(7)):
        found = sampling.group_folds(order, ["label", "a", "b"], "label", 5, 1).collect()
        assert sorted(r[:4] for r in found) == sorted(rows, key=lambda r: r[0])
        folds, sizes = defaultdict(set), defaultdict(Counter)
        for r in found:
            folds[r[1:4]].add(r.fold)
        assert all(len(x) == 1 for x in folds.values())
        for (label, _, _), (fold,) in folds.items():
            sizes[label][fold] += 1
        assert all(max(c[k] for k in range(5)) - min(c[k] for k in range(5)) <= 1 for c in sizes.values())


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """A few hundred real customers and a copy of some under new ids."""
    path = str(tmp_path_factory.mktemp("customers"))
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "marketing_customers.parquet")).where("Complain = 1 or ID % 9 = 0")
    rows.unionByName(rows.where("ID % 4 = 0").withColumn("ID", F.col("ID") + 1_000_000)).write.parquet(f"{path}/marketing_customers.parquet")
    return path
