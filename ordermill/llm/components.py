"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step preserves connectivity and never increases the edge count. After a few steps, each component converges to a
star centred on its smallest node. Edges are salted to spread high-degree nodes across all tasks and avoid skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ordermill.llm.salting import salted_aggregate, replicate_by_salt, with_salt
from ordermill.sources.scratch import materialise


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest node in it. That node itself is omitted."""
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    links = materialise(oriented_edges.filter(col("high") != col("low")).distinct())
    step, next_step = _small_star, _large_star
    while not _is_star_forest(links):
        links = materialise(step(links).distinct())
        step, next_step = next_step, step
    return links.select(col("high").alias("node"), col("low").alias("component"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check for convergence: every node that has a smaller neighbour has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("neighbours"), F.sum("is_high").alias("smaller")
    )
    return not degrees.filter((col("smaller") > 0) & (col("neighbours") > 1)).count()


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    salted = with_salt(links, "high")
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    joined = salted.join(
        replicate_by_salt(min_neighbours, salted, "low"), ["low", "salt"], "left"
    )
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them, replacing the original edges."""
    salted = with_salt(links, "low")
    joined = salted.join(
        salted_aggregate(salted, "high", smallest=(F.min, col("low"))), ["high", "salt"]
    )
    high = when(col("low") != col("smallest"), col("low")).otherwise(col("high"))
    return joined.select(high.alias("high"), col("smallest").alias("low"))
