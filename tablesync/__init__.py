"""Table replication and reconciliation on Spark.

Copies tables from a source database into a warehouse, applies change feeds
(update files and delete files) to the warehouse copies, exports and bulk-loads
delimited files, derives keys and schemas from the source dictionary and
reconciles source and warehouse copies.  Every step is a DataFrame plan: row
data never passes through the Spark driver.
"""

__version__ = "0.1.0"
