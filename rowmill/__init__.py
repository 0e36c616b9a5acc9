"""rowmill: batch and streaming analytics over raw text lines and delimited records, on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame API, so Catalyst plans, prunes and pushes down as usual. Readers and
writers sit at the edges (``rowmill.sources``), exact text rules are Column
expressions (``rowmill.functions``), and ``rowmill.plans`` wires operators to
named tables for end-to-end jobs.
"""

__version__ = "0.1.0"
