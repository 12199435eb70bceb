"""civiclake: a Spark-native lakehouse for city service requests.

Raw JSON records arrive as landed extract lines and as pages of a paged API.
They are fingerprinted into an append-only bronze layer, deduplicated, cleaned
into a typed silver table, and published as a gold star schema (five
dimensions, one request-grain fact) with marts, report measures, quality
gates and cross-layer reconciliation.  Every operator is a plain DataFrame
function; the package needs nothing beyond Apache Spark.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
