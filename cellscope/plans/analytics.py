"""Approximate summaries, movement-graph analytics and the failure-risk model over ``conn_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.operators import graph, risk, sketches
from cellscope.plans import mobility
from cellscope.plans._inputs import conn_log


def approx_station_hour_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct subscribers starting sessions per station, local day and hour."""
    return sketches.approx_station_hour_users(conn_log(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of session length per station."""
    return sketches.approx_session_length_quantiles(conn_log(spark, data_dir))


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of response time per station and hour of day."""
    return sketches.approx_response_quantiles(conn_log(spark, data_dir))


def _graph_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility.hops(spark, data_dir)


def movement_components(spark: SparkSession, data_dir: str, min_hops: int = 5) -> DataFrame:
    """Groups of stations linked by at least ``min_hops`` hops between them (both directions together)."""
    links = graph.undirected_weights(_graph_hops(spark, data_dir)).where(F.col("weight") >= F.lit(min_hops))
    comps = graph.connected_components(links)
    return comps.select(F.col("v").alias("station_id"), F.col("label").alias("component"))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of stations in the movement graph (damping 0.85)."""
    hops = _graph_hops(spark, data_dir)
    nodes = hops.select(F.col("src").alias("v")).unionByName(hops.select(F.col("dst").alias("v"))).distinct()
    ranks = graph.pagerank(nodes, graph.directed_weights(hops))
    return ranks.select(F.col("v").alias("station_id"), F.col("rank").alias("pagerank"))


def movement_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of stations that subscribers move among, by modularity of the hops between them.

    One row per station with at least one hop to another station: its
    community label (a member station id) and the community's size.
    """
    labels = graph.communities(graph.undirected_weights(_graph_hops(spark, data_dir)))
    size = Window.partitionBy("label")
    return labels.select(
        F.col("v").alias("station_id"),
        F.col("label").alias("community"),
        F.count(F.lit(1)).over(size).alias("n_stations"),
    )


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection's predicted chance of failure from station, hour and load."""
    return risk.failure_risk(conn_log(spark, data_dir))
