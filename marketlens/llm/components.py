"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import saved


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row (id, component_id) per id that occurs in a link between two different ids.

    ``component_id`` is the smallest id reachable over the links.  Each step
    points every neighbour of an id at the smallest id nearby (first the larger
    neighbours, then the smaller ones), which keeps components connected and
    ends in one star per component after about log(n) steps (Kiveris et al.,
    2014).  A step is two aggregations and two joins over the links, so an id
    with very many links is split like any skewed join key.  Links with a null
    end are ignored.
    """
    edges = saved(links.select(F.greatest(left, right).alias("v"), F.least(left, right).alias("u"))
                  .where(f"{left} != {right}").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(low, "u").where("v > u").select("v", F.col("m").alias("u"))
                 .where("u != v").distinct())
        # Every edge now runs from v down to u; the smallest u of each v becomes the centre of its others.
        low = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(low, "v")
        edges = saved(small.select("v", F.col("m").alias("u"))
                      .unionAll(small.where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u")))
                      .distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component_id")) \
                .unionAll(edges.select(F.col("u").alias("id"), F.col("u").alias("component_id")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A digest of the edge set that changes whenever the set does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.bit_xor(F.xxhash64("v", "u"))).first())
