"""gesso: load and maintain an online shop's dimensional warehouse on Spark.

The library stages wide CSV feeds as text, validates and types them, normalises
them into operational tables, builds dimensions and facts with repeatable
surrogate keys, syncs new rows from an operational source, checks key and column
constraints, and keeps product history as a type 2 slowly changing dimension.
Everything is expressed as DataFrame transformations so that Catalyst plans it
and the work spreads over the cluster.

Packages:
    functions   column expressions: parsing, width cuts, calendar parts, hashing
    operators   reusable DataFrame operators: keys, joins, checks, history
    sources     readers and writers: CSV staging, source tables, committed appends
    plans       the shop's loads, syncs, audits, reports and models
    streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
