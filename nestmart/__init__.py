"""nestmart: turn crawled catalogues of nested JSON documents into a star schema and marts.

The library is a set of ``DataFrame -> DataFrame`` building blocks (``functions``,
``operators``), readers and writers (``sources``), whole jobs over the raw crawl tables
(``plans``) and Structured Streaming jobs (``streaming``).  Every job is declared with the
DataFrame API so that Catalyst and adaptive execution choose the physical plan.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "workspace"]
