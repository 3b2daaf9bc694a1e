"""Facet values offered by the sidebar menus, computed on the whole catalog.

Each facet is a ``distinct`` (a partial aggregate on every executor, then one small shuffle of
the distinct values) followed by a sort, so its cost is one pass over a single column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.cleaning import UNKNOWN, explode_genres
from marquee.operators.selection import is_known_country


def distinct_types(cat: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL types."""
    return cat.select("type").where(F.col("type").isNotNull()).distinct().orderBy("type")


def distinct_countries(cat: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Sorted distinct primary countries, without NULL or the ``Unknown`` sentinel."""
    c = F.col("country_primary")
    return (
        cat.select(c.alias("country"))
        .where(is_known_country(F.col("country"), unknown))
        .distinct()
        .orderBy("country")
    )


def distinct_ratings(cat: DataFrame) -> DataFrame:
    """Sorted distinct cleaned ratings, ``Unknown`` included."""
    return cat.select("rating").where(F.col("rating").isNotNull()).distinct().orderBy("rating")


def distinct_genres(cat: DataFrame) -> DataFrame:
    """Sorted distinct genre tokens; the empty token is a value."""
    return explode_genres(cat.select("listed_in")).select("genre").distinct().orderBy("genre")


def sidebar_facets(cat: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """All menu choices in one pass over the catalog: (facet, value) for type, country, rating.

    The three columns are tagged and stacked before one ``distinct``, so the catalog is read
    once and the shuffle carries only distinct (facet, value) pairs.
    """
    country = F.col("country_primary")
    stacked = cat.select(
        F.explode(
            F.array(
                F.struct(F.lit("type").alias("facet"), F.col("type").alias("value")),
                F.struct(
                    F.lit("country").alias("facet"),
                    F.when(is_known_country(country, unknown), country).alias("value"),
                ),
                F.struct(F.lit("rating").alias("facet"), F.col("rating").alias("value")),
            )
        ).alias("f")
    ).select("f.facet", "f.value")
    return stacked.where(F.col("value").isNotNull()).distinct().orderBy("facet", "value")
