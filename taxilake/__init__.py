"""taxilake: trip-record analytics on Spark.

Raw monthly taxi files become typed staging tables, a deduplicated star schema
and revenue marts; an interval pipeline keeps cleaned tables and a daily report
current; a monthly loader merges files by row hash; stream jobs window a ride
topic; checks report data-quality violations. Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["session"]
