"""tillflow: retail extracts from many store branches, processed on Spark.

Landed comma-separated extracts of sales, products, customers and inventory
go through Bronze (text as landed), Silver (typed and cleaned) and Gold
(daily branch sales, enriched inventory) tables, are loaded into warehouse
tables by full refresh or deduplicating append, and are checked by quality
and validation reports. Jobs live in ``tillflow.jobs``.
"""

__version__ = "0.1.0"
