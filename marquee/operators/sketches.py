"""Approximate distinct counts of primary countries (HyperLogLog++ sketches).

``approx_count_distinct`` keeps a fixed-size sketch per group and merges sketches across
partitions, so memory does not grow with the number of titles or countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.selection import is_known_country

# Relative standard deviation of the sketch; well inside a 5% error allowance.
SKETCH_RSD = 0.01


def _known_country():
    c = F.col("country_primary")
    return F.when(is_known_country(c), c)


def approx_country_count(cat: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """One row: estimated number of distinct known primary countries."""
    return cat.agg(F.approx_count_distinct(_known_country(), rsd).alias("countries"))


def approx_countries_per_year(cat: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct known primary countries per catalog year (0 when none is known)."""
    return (
        cat.where(F.col("catalog_year").isNotNull())
        .groupBy("catalog_year")
        .agg(F.approx_count_distinct(_known_country(), rsd).alias("countries"))
    )
