"""Statistical operators: exact quantiles, moments, histograms, densities,
box statistics and correlation matrices.

All of them work on any table and any set of numeric columns.  Wide work is
done in "long" form, one row per (group..., column, value), so that one plan
serves every column of every table, and every heavy step is a grouped
aggregate that combines map-side.

Exact quantiles never gather a column into one task or onto the driver.
Values are first reduced to (value, count) pairs, then spread over
equal-width buckets of [min, max].  Bucket totals are small; their running
sums locate the bucket that holds each wanted order statistic, and only
those buckets are sorted, each in its own task.

Groups are few: columns of a schema, review scores, states.  Their ranges,
means, fences and grids are therefore broadcast to the values, which stay
spread over all tasks; a shuffle join on the group would gather each group in
one.  For groups that grow with the data, aggregate with ``percentile``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import percent
from marketlens.session import materialize

QUANTILE_BUCKETS = 1024
_G = "_grp"  # placeholder group column for ungrouped inputs


def _by(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def to_long(df: DataFrame, cols: list[str], value: str = "value", name: str = "column_name",
            keep: list[str] | None = None) -> DataFrame:
    """Unpivot numeric ``cols`` to (keep..., column_name, value double); nulls dropped."""
    keep = keep or []
    if not cols:
        raise ValueError("no columns to unpivot")
    arr = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    out = df.select(*keep, F.inline(arr))
    return out.where(F.col(value).isNotNull())


def value_counts(long_df: DataFrame, by, value: str = "value") -> DataFrame:
    """(by..., value, _c): distinct values with their multiplicity."""
    return long_df.groupBy(*_by(by), value).agg(F.count(F.lit(1)).alias("_c"))


def _bucket(v: Column, lo: Column, hi: Column, n: int) -> Column:
    raw = F.floor((v - lo) / (hi - lo) * F.lit(float(n))).cast("int")
    return F.when(hi > lo, F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1))).otherwise(F.lit(0))


def order_statistics(vc: DataFrame, by, ranks: DataFrame, value: str = "value",
                     buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Values at given zero-based ranks.

    ``vc`` holds (by..., value, _c) distinct values with counts; ``ranks``
    holds (by..., _k, ...) with the ranks wanted.  Returns the rows of
    ``ranks`` with the ``value`` at rank ``_k`` of its group.
    """
    by = _by(by)
    stats = vc.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    vb = vc.join(F.broadcast(stats), by).withColumn("_b", _bucket(F.col(value), F.col("_lo"), F.col("_hi"), buckets))
    bt = vb.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bt = bt.withColumn("_bend", F.sum("_bc").over(w)).withColumn("_bstart", F.col("_bend") - F.col("_bc"))
    # Which bucket holds each wanted rank (small: groups × buckets rows).
    tk = F.broadcast(ranks).join(bt, by).where((F.col("_k") >= F.col("_bstart")) & (F.col("_k") < F.col("_bend")))
    tk = tk.withColumn("_r", F.col("_k") - F.col("_bstart")).drop("_bc", "_bend", "_bstart")
    # Sort only the buckets that hold a wanted rank.
    wanted = tk.select(*by, "_b").distinct()
    inb = vb.join(F.broadcast(wanted), by + ["_b"], "left_semi")
    wi = Window.partitionBy(*by, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inb = (inb.withColumn("_end", F.sum("_c").over(wi))
              .withColumn("_start", F.col("_end") - F.col("_c"))
              .select(*by, "_b", value, "_start", "_end"))
    hit = F.broadcast(tk).join(inb, by + ["_b"]).where((F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end")))
    return hit.drop("_b", "_r", "_start", "_end")


def exact_quantiles(long_df: DataFrame, by, probs, value: str = "value",
                    buckets: int = QUANTILE_BUCKETS, bounded: bool = False) -> DataFrame:
    """Interpolated quantiles per group: (by..., prob, value).

    The quantile at ``p`` over n sorted values v_0..v_(n-1) is
    v_f + (pos − f)·(v_(f+1) − v_f) with pos = p·(n − 1), f = floor(pos):
    the linear rule of NumPy, pandas and Spark's ``percentile``.

    ``bounded=True`` is for columns whose distinct values per group are few
    by construction (whole days, scores, cent prices): Spark's ``percentile``
    keeps one count per distinct value and answers in one aggregate.  The
    default bucketed plan suits any column, however many distinct values.
    """
    by = _by(by)
    grouped = bool(by)
    if not grouped:
        long_df = long_df.withColumn(_G, F.lit(0))
        by = [_G]
    if not bounded:
        # The value counts feed several branches (sizes, ranges, bucket totals,
        # the sorted buckets): checkpointing them once means the source is read
        # once, and every branch reads the much smaller (value, count) table.
        out = quantiles_from_counts(materialize(value_counts(long_df, by, value)), by, probs, value, buckets)
        return out if grouped else out.drop(_G)
    if bounded:
        ps = [float(p) for p in probs]
        q = long_df.groupBy(*by).agg(F.percentile(F.col(value), F.array(*[F.lit(p) for p in ps])).alias("_qs"))
        out = q.select(*by, F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("prob"),
                                                  F.col("_qs").alias(value))))
        return out if grouped else out.drop(_G)
    raise AssertionError("unreachable")


def quantiles_from_counts(vc: DataFrame, by, probs, value: str = "value",
                          buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Interpolated quantiles from (by..., value, _c) value counts: (by..., prob, value)."""
    by = _by(by)
    n = vc.groupBy(*by).agg(F.sum("_c").alias("_n"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    t = (n.select(*by, "_n", F.explode(probs_arr).alias("prob"))
          .withColumn("_pos", F.col("prob") * (F.col("_n") - 1))
          .withColumn("_k0", F.floor("_pos").cast("bigint"))
          .withColumn("_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1)))
    ranks = t.select(*by, "prob", "_pos", "_k0",
                     F.explode(F.array(F.struct(F.lit(0).alias("_which"), F.col("_k0").alias("_k")),
                                       F.struct(F.lit(1).alias("_which"), F.col("_k1").alias("_k"))))
                     .alias("_t")).select(*by, "prob", "_pos", "_k0", "_t._which", "_t._k")
    got = order_statistics(vc, by, ranks.dropDuplicates(by + ["prob", "_which"]), value, buckets)
    res = got.groupBy(*by, "prob").agg(
        F.first("_pos").alias("_pos"), F.first("_k0").alias("_k0"),
        F.max(F.when(F.col("_which") == 0, F.col(value))).alias("_v0"),
        F.max(F.when(F.col("_which") == 1, F.col(value))).alias("_v1"))
    frac = F.col("_pos") - F.col("_k0")
    val = F.when(frac == 0, F.col("_v0")).otherwise(F.col("_v0") + frac * (F.col("_v1") - F.col("_v0")))
    return res.select(*by, "prob", val.alias(value))


def quantile_columns(long_df: DataFrame, by, probs: dict[str, float], value: str = "value",
                     bounded: bool = False) -> DataFrame:
    """Quantiles pivoted wide: one row per group, one column per name in ``probs``."""
    by = _by(by)
    q = exact_quantiles(long_df, by, sorted(set(probs.values())), value, bounded=bounded)
    aggs = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col(value))).alias(name) for name, p in probs.items()]
    if by:
        return q.groupBy(*by).agg(*aggs)
    return q.agg(*aggs)


def column_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """One wide pass: (column_name, count, mean, std, min, max) per column.

    ``std`` is the sample standard deviation, null below two values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                              F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def moments_from_counts(vc: DataFrame, by, value: str = "value") -> DataFrame:
    """(by..., count, mean, std, min, max) from (by..., value, _c) value counts.

    The mean comes first and the squared deviations are summed around it
    (no sum-of-squares cancellation); ``std`` is the sample standard
    deviation, null below two values.
    """
    by = _by(by)
    v, c = F.col(value), F.col("_c")
    first = vc.groupBy(*by).agg(F.sum("_c").alias("count"), (F.sum(c * v) / F.sum("_c")).alias("mean"),
                                F.min(value).alias("min"), F.max(value).alias("max"))
    dev = vc.join(F.broadcast(first.select(*by, "mean")), by).groupBy(*by).agg(
        F.sum(c * (v - F.col("mean")) * (v - F.col("mean"))).alias("_ss"))
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
    return first.join(dev, by).select(*by, F.col("count").cast("bigint"), "mean", std.alias("std"), "min", "max")


# ---------------------------------------------------------------- histograms

def bin_edge(i: Column, lo: Column, hi: Column, nb: Column) -> Column:
    """Edge i of nb equal bins over [lo, hi]; the last edge is exactly hi."""
    return F.when(i >= nb, hi).otherwise(lo + i.cast("double") * ((hi - lo) / nb.cast("double")))


def bin_index(v: Column, lo: Column, hi: Column, nb: Column) -> Column:
    """Bin of ``v`` among nb equal bins over [lo, hi], closed below, last bin closed.

    A first guess from the scaled offset is corrected against the computed
    edges, so values that sit on an edge land where the edges say.
    """
    raw = F.floor((v - lo) * (nb.cast("double") / (hi - lo))).cast("int")
    raw = F.least(F.greatest(raw, F.lit(0)), nb - 1)
    down = v < bin_edge(raw, lo, hi, nb)
    up = (v >= bin_edge(raw + 1, lo, hi, nb)) & (raw != nb - 1)
    return F.when(down, raw - 1).when(up, raw + 1).otherwise(raw)


def widen_zero_range(lo: Column, hi: Column) -> tuple[Column, Column]:
    return (F.when(hi > lo, lo).otherwise(lo - 0.5), F.when(hi > lo, hi).otherwise(hi + 0.5))


def histogram(long_df: DataFrame, by, bins: DataFrame | int, value: str = "value",
              weight: str | None = None) -> DataFrame:
    """Equal-width histogram per group over [min, max], empty bins kept.

    ``bins`` is a fixed count or a DataFrame (by..., _nb) with a count per
    group.  A zero range is widened to [min − 0.5, min + 0.5].  ``weight``
    names a multiplicity column (value counts as input).  Returns
    (by..., bin, lower, upper, count).
    """
    by = _by(by)
    grouped = bool(by)
    if not grouped:
        long_df = long_df.withColumn(_G, F.lit(0))
        by = [_G]
    rng = long_df.groupBy(*by).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"))
    lo, hi = widen_zero_range(F.col("_lo0"), F.col("_hi0"))
    rng = rng.select(*by, lo.alias("_lo"), hi.alias("_hi"))
    if isinstance(bins, int):
        rng = rng.withColumn("_nb", F.lit(int(bins)))
    else:
        rng = rng.join(bins.select(*by, F.col("_nb").cast("int").alias("_nb")), by)
    x = long_df.join(F.broadcast(rng), by)
    w = F.col(weight) if weight else F.lit(1)
    counts = (x.select(*by, bin_index(F.col(value), F.col("_lo"), F.col("_hi"), F.col("_nb")).alias("bin"),
                       w.alias("_w"))
               .groupBy(*by, "bin").agg(F.sum("_w").alias("count")))
    grid = rng.select(*by, "_lo", "_hi", "_nb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("bin"))
    out = (grid.join(F.broadcast(counts), by + ["bin"], "left")
               .select(*by, F.col("bin").cast("int").alias("bin"),
                       bin_edge(F.col("bin"), F.col("_lo"), F.col("_hi"), F.col("_nb")).alias("lower"),
                       bin_edge(F.col("bin") + 1, F.col("_lo"), F.col("_hi"), F.col("_nb")).alias("upper"),
                       F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
    return out if grouped else out.drop(_G)


def auto_bin_counts_from_counts(vc: DataFrame, by, value: str = "value") -> DataFrame:
    """Bin count per group from the smaller of the Sturges and Freedman–Diaconis widths.

    ``vc`` holds (by..., value, _c) value counts.  w = min(r / (log2(n) + 1),
    2·iqr·n^(−1/3)), the second only when iqr > 0; bins = ceil(r / w), at
    least 1.  Returns (by..., _nb).
    """
    by = _by(by)
    mom = vc.groupBy(*by).agg(F.sum("_c").alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    q = quantiles_from_counts(vc, by, [0.25, 0.75], value)
    q = q.groupBy(*by).agg(F.max(F.when(F.col("prob") == 0.25, F.col(value))).alias("_q1"),
                           F.max(F.when(F.col("prob") == 0.75, F.col(value))).alias("_q3"))
    r = F.col("_hi") - F.col("_lo")
    n = F.col("_n").cast("double")
    sturges = r / (F.log2(n) + 1.0)
    iqr = F.col("_q3") - F.col("_q1")
    fd = 2.0 * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    w = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    nb = F.when(r > 0, F.greatest(F.ceil(r / w), F.lit(1))).otherwise(F.lit(1))
    return mom.join(q, by).select(*by, nb.cast("int").alias("_nb"))


# ------------------------------------------------------------------- density

def kde(long_df: DataFrame, by, points: int = 200, value: str = "value") -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced points over [min, max].

    Bandwidth h = s·n^(−1/5), s the sample standard deviation.  Each distinct
    value meets each grid point once (value counts × points rows), and the
    sums combine map-side.  Groups with fewer than two values or zero spread
    give no rows.  Returns (by..., point, x, density).
    """
    by = _by(by)
    grouped = bool(by)
    if not grouped:
        long_df = long_df.withColumn(_G, F.lit(0))
        by = [_G]
    vc = materialize(value_counts(long_df, by, value))
    p = moments_from_counts(vc, by, value).select(
        *by, F.col("count").alias("_n"), F.col("std").alias("_s"), F.col("min").alias("_lo"),
        F.col("max").alias("_hi"))
    p = p.where((F.col("_n") >= 2) & (F.col("_s") > 0) & (F.col("_hi") > F.col("_lo")))
    p = p.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    grid = p.select(*by, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
                    "_lo", "_hi")
    grid = grid.withColumn("x", F.when(F.col("point") == points - 1, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("point") * ((F.col("_hi") - F.col("_lo")) / float(points - 1))))
    pairs = vc.join(F.broadcast(grid.select(*by, "point", "x", "_h", "_n")), by)
    z = (F.col("x") - F.col(value)) / F.col("_h")
    sums = pairs.groupBy(*by, "point").agg(
        F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"), F.first("x").alias("x"),
        F.first("_h").alias("_h"), F.first("_n").alias("_n"))
    dens = F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    out = sums.select(*by, F.col("point").cast("int").alias("point"), "x", dens.alias("density"))
    return out if grouped else out.drop(_G)


# ------------------------------------------------------------- box statistics

def box_stats(long_df: DataFrame, by, value: str = "value", k: float = 1.5, bounded: bool = False) -> DataFrame:
    """Per group: count, q1, median, q3, whiskers at the furthest values inside
    the 1.5·IQR fences, and the number of values beyond them."""
    by = _by(by)
    q = quantile_columns(long_df, by, {"q1": 0.25, "median": 0.5, "q3": 0.75}, value, bounded)
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("_lf", F.col("q1") - k * iqr).withColumn("_uf", F.col("q3") + k * iqr)
    x = long_df.join(F.broadcast(q.select(*by, "_lf", "_uf")), by)
    v = F.col(value)
    inside = (v >= F.col("_lf")) & (v <= F.col("_uf"))
    agg = x.groupBy(*by).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("whisker_high"),
        F.count(F.when(~inside, F.lit(1))).alias("outliers"))
    return agg.join(q.drop("_lf", "_uf"), by)


# --------------------------------------------------------------- correlation

def correlation_matrix(df: DataFrame, cols: list[str], listwise: bool = False) -> DataFrame:
    """Pearson correlation of every ordered pair, long form (col_a, col_b, corr).

    Pairwise deletion by default: each pair uses the rows where both values
    are present.  ``listwise=True`` first keeps only rows complete on every
    column.  A pair with fewer than two rows, or a constant side, is null.
    All pairs come from one aggregation pass.
    """
    if len(cols) < 2:
        raise ValueError("correlation needs at least two numeric columns")
    x = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if listwise:
        x = x.dropna()
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            ma, mb = F.when(both, F.col(a)), F.when(both, F.col(b))
            r = F.try_divide(F.covar_samp(ma, mb), F.stddev_samp(ma) * F.stddev_samp(mb))
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            # greatest/least skip nulls, so clamp only a present value.
            clamped = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
            aggs.append(clamped.alias(f"c_{i}_{j}"))
    wide = x.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.col(f"c_{lo}_{hi}").alias("corr")))
    return wide.select(F.inline(F.array(*rows)))


def correlation_extremes(matrix: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest and lowest off-diagonal correlations below 1.

    Ordered pairs are kept, so each unordered pair appears twice.  Ties break
    by (col_a, col_b) ascending.  Returns (kind, rank, col_a, col_b, corr).
    """
    kept = matrix.where((F.col("col_a") != F.col("col_b")) & F.col("corr").isNotNull() & (F.col("corr") < 1.0))
    hi = Window.orderBy(F.col("corr").desc(), "col_a", "col_b")
    lo = Window.orderBy(F.col("corr").asc(), "col_a", "col_b")
    # The matrix is k² rows for k columns, so a global order is cheap here.
    strong = kept.withColumn("rank", F.row_number().over(hi)).where(F.col("rank") <= top) \
                 .withColumn("kind", F.lit("strongest"))
    weak = kept.withColumn("rank", F.row_number().over(lo)).where(F.col("rank") <= top) \
               .withColumn("kind", F.lit("weakest"))
    return strong.unionByName(weak).select("kind", F.col("rank").cast("int"), "col_a", "col_b", "corr")


def iqr_fences(long_df: DataFrame, by, k: float = 1.5, value: str = "value", bounded: bool = False) -> DataFrame:
    """(by..., q1, q3, iqr, lower_fence, upper_fence) per group."""
    q = quantile_columns(long_df, by, {"q1": 0.25, "q3": 0.75}, value, bounded)
    iqr = F.col("q3") - F.col("q1")
    return q.select(*_by(by), "q1", "q3", iqr.alias("iqr"), (F.col("q1") - k * iqr).alias("lower_fence"),
                    (F.col("q3") + k * iqr).alias("upper_fence"))


__all__ = ["to_long", "value_counts", "order_statistics", "exact_quantiles", "quantile_columns",
           "column_moments", "histogram", "auto_bin_counts_from_counts", "kde", "box_stats", "correlation_matrix",
           "correlation_extremes", "iqr_fences", "percent", "bin_index", "bin_edge"]
