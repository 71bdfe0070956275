"""Connected components on Spark, for repost clusters and employer groups.

The algorithm is the alternating *large-star* / *small-star* scheme of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is one aggregation and one join over the edge list, the number of
rounds grows with the logarithm of the component size, and no node's
neighbourhood is ever collected into one place.  Lineage is cut with
``checkpoint()`` after every round.

Links from shared values are turned into star edges (every member to the
smallest member of its group) rather than all pairs, so a group of m members
yields m - 1 edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import ensure_checkpoint_dir


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.filter(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    oriented = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = oriented.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = oriented.join(low, "u")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        joined.select(F.col("u"), F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node of an undirected edge list (u, v);
    the component is the smallest node of the node's component.  Node values
    only need to be comparable (numbers or strings)."""
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select("u", "v").distinct().checkpoint()
    e = given.filter(F.col("u") != F.col("v"))
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        # Converged when every node has one parent and every parent is a root
        # (has no parent itself): the edges then form one star per component,
        # centred on its smallest node.
        sources = e.select(F.col("u").alias("v")).distinct()
        deep = e.join(sources, "v", "left_semi").limit(1).count()
        forked = e.groupBy("u").count().filter(F.col("count") > 1).limit(1).count()
        if not deep and not forked:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    nodes = given.select(F.col("u").alias("node")).unionByName(given.select(F.col("v").alias("node"))).distinct()
    parent = e.groupBy("u").agg(F.min("v").alias("_p"))
    return (nodes.join(parent, nodes["node"] == parent["u"], "left")
            .select("node", F.least(F.col("node"), F.coalesce(F.col("_p"), F.col("node"))).alias("component")))


def star_edges(members: DataFrame, group_cols: list[str], node: str) -> DataFrame:
    """Edges from each member of a group to the group's smallest member."""
    distinct = members.select(*group_cols, node).distinct()
    low = distinct.groupBy(*group_cols).agg(F.min(node).alias("_low"))
    return (distinct.join(low, group_cols)
            .filter(F.col(node) != F.col("_low"))
            .select(F.col(node).alias("u"), F.col("_low").alias("v")))


def repost_clusters(records: DataFrame, min_description: int = 200) -> DataFrame:
    """Clusters of job ids linked by a shared long description or a shared
    (company, title, city), taken transitively."""
    ensure_checkpoint_dir(records.sparkSession)
    ided = (records.filter(F.col("job_id").isNotNull())
            .select("job_id", "job_description", "company_name", "job_title", "city").checkpoint())
    by_text = star_edges(ided.filter(F.length("job_description") >= min_description), ["job_description"], "job_id")
    nonblank = (F.col("company_name").isNotNull() & (F.col("company_name") != "")
                & F.col("job_title").isNotNull() & (F.col("job_title") != "")
                & F.col("city").isNotNull() & (F.col("city") != ""))
    by_role = star_edges(ided.filter(nonblank), ["company_name", "job_title", "city"], "job_id")
    jobs = ided.select(F.col("job_id").alias("u"), F.col("job_id").alias("v")).distinct()
    comp = connected_components(by_text.unionByName(by_role).unionByName(jobs)).checkpoint()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("job_id"), F.col("component").alias("cluster_id"), "cluster_size")


def employer_hirer_components(records: DataFrame) -> DataFrame:
    """Companies connected through shared named hiring-team members."""
    named = (F.col("company_name").isNotNull() & (F.col("company_name") != "")
             & ~F.col("hiring_team_name").isin("", "Unknown", "Not Available")
             & F.col("hiring_team_name").isNotNull())
    pairs = records.filter(named).select("company_name", "hiring_team_name").distinct()
    edges = pairs.select(F.concat(F.lit("c:"), "company_name").alias("u"),
                         F.concat(F.lit("h:"), "hiring_team_name").alias("v"))
    comp = connected_components(edges).checkpoint()
    tagged = comp.select(
        "component",
        F.when(F.col("node").startswith("c:"), F.expr("substring(node, 3)")).alias("company_name"),
        F.when(F.col("node").startswith("h:"), F.expr("substring(node, 3)")).alias("hiring_team_name"))
    per = tagged.groupBy("component").agg(
        F.min("company_name").alias("_first"),
        F.count("company_name").alias("companies"),
        F.count("hiring_team_name").alias("hirers"))
    return (tagged.filter(F.col("company_name").isNotNull()).join(per, "component")
            .select("company_name", F.col("_first").alias("component"), "companies", "hirers"))
