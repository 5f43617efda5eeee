"""Zone importance in the trip-flow network (PageRank over pickup-to-dropoff trips).

Nodes are the zones of the lookup; an edge's weight is the number of fact
trips from its pickup zone to its dropoff zone.  The edge list is one
partially aggregated count over the fact table, bounded by the square of the
zone count however many trips there are; the iterations then run on that
bounded graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.graph import pagerank
from ridelake.plans.warehouse import fact_table
from ridelake.sources.tables import read_zones


def trip_flow_edges(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def zone_flow_rank(zones: DataFrame, fact: DataFrame, damping: float = 0.85) -> DataFrame:
    ranks = pagerank(zones.select(F.col("LocationID").alias("id")), trip_flow_edges(fact), damping)
    return ranks.select(F.col("id").alias("locationid"), "rank")


def run_zone_flow_rank(spark, source_dir):
    """PageRank of the zones in the pickup-to-dropoff flow of fact trips."""
    return zone_flow_rank(read_zones(spark, source_dir), fact_table(spark, source_dir))
