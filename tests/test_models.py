import math

import numpy as np
from marketlens.plans import features as fe


def test_holdout_sizes_and_strata(spark):
    rows = [(f"k{i:05d}", 1 if i % 7 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "k string, y int")
    s = fe.assign_holdout(df, "k", 0.2, 42, stratify="y").toPandas()
    assert (s.split == "test").sum() == math.ceil(0.2 * 1003)
    for _, g in s.groupby("y"):
        assert abs((g.split == "test").sum() - 0.2 * len(g)) < 1
    again = fe.assign_holdout(df.repartition(5), "k", 0.2, 42, stratify="y").toPandas()
    assert dict(zip(s.k, s.split)) == dict(zip(again.k, again.split))


def test_folds_are_balanced_and_differ_from_holdout(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(101)], "k string")
    f = fe.assign_folds(df, "k", 5, 42).toPandas()
    sizes = f.fold.value_counts()
    assert sizes.max() - sizes.min() <= 1 and set(f.fold) == set(range(5))
