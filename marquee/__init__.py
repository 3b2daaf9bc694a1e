"""Catalog analytics on Spark.

Clean raw film and series records, discover facet values, filter and search titles, summarise
a selection (trend, distributions, top lists, leaders) and compare it with the whole catalog.
Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from Spark's own
expressions, so Catalyst plans, prunes and pipelines the work and it scales with the cluster.
"""

from marquee.operators.selection import Filters

__all__ = ["Filters"]
