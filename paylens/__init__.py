"""paylens: revenue analytics for in-game payments on Apache Spark.

The library turns a raw payment feed and a table of paying users into
validated current payments, monthly revenue series, revenue-change factor
tables, MRR movement ledgers, cohort and KPI reports, data audits and
streaming versions of the main tables.  Everything is expressed as Spark
DataFrame operations so that it scales with the cluster.
"""

__version__ = "0.1.0"
