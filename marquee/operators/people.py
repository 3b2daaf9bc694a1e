"""Profiles of the people who direct or appear in titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import strip
from marquee.operators.cleaning import LIST_SEPARATOR


def _pieces(column: str) -> Column:
    return F.coalesce(F.split(column, LIST_SEPARATOR, -1), F.array().cast("array<string>"))


def _names(column: str) -> Column:
    return F.array_distinct(F.filter(F.transform(_pieces(column), strip), lambda name: name != ""))


def people_profiles(titles: DataFrame) -> DataFrame:
    """One row per person named in ``director`` or ``cast_members`` of ``titles``.

    ``directed`` and ``acted`` count titles, ``first_year`` and ``last_year`` span their catalog
    years. ``main_genre`` is the genre mentioned most on the person's titles, ``main_partner``
    whoever is named on most of them too; ties go to the lowest by code point. Names are
    compared exactly, once stripped. Titles must be unique by ``show_id``.

    Each title goes once to each of its people, with its genres and those of its people whose
    names come later, listed in one string. Only there are the lists taken apart and counted, so that
    what moves is short. Counts are added up as rows pass, so prolific people need no more memory.
    """
    named = titles.select("catalog_year", _names("director").alias("directors"), _names("cast_members").alias("actors"), "listed_in")
    named = named.withColumn("people", F.array_union("directors", "actors"))
    named = named.withColumn("genres", F.array_join(F.transform(F.split("listed_in", LIST_SEPARATOR, -1), strip), LIST_SEPARATOR))
    later = F.filter("people", lambda other: other > F.col("person"))
    each = named.select("*", F.explode("people").alias("person")).select(
        "person", "catalog_year", "genres", F.when(F.size(later) > 0, F.array_join(later, LIST_SEPARATOR)).alias("partners"),
        F.array_contains("directors", F.col("person")).alias("directs"), F.array_contains("actors", F.col("person")).alias("acts"),
    ).repartition("person")
    cell = lambda kind: lambda value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    cells = F.concat(
        F.array(cell("title")(F.lit(None).cast("string"))), F.transform(_pieces("genres"), cell("genre")),
        F.transform(_pieces("partners"), cell("partner")),
    )
    counts = each.select("person", "catalog_year", "directs", "acts", F.explode(cells).alias("cell")).groupBy("person", "cell.kind", "cell.value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("directs").alias("directed"), F.count_if("acts").alias("acted"),
        F.min("catalog_year").alias("first_year"), F.max("catalog_year").alias("last_year"),
    )
    both = F.array(F.struct("person", "value"), F.when(F.col("kind") == "partner", F.struct(F.col("value").alias("person"), F.col("person").alias("value"))))
    counts = counts.withColumn("end", F.explode(F.array_compact(both))).select(
        "end.person", "end.value", "kind", "n", "directed", "acted", "first_year", "last_year"
    )
    own = lambda column: F.max(F.when(F.col("kind") == "title", F.col(column))).alias(column)
    most = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("n"), "value")))
    profiles = counts.groupBy("person").agg(
        *map(own, ("directed", "acted", "first_year", "last_year")), most("genre").alias("genre"), most("partner").alias("partner")
    )
    return profiles.select(
        "person", "directed", "acted", "first_year", "last_year", F.col("genre.value").alias("main_genre"),
        F.col("partner.value").alias("main_partner"), F.coalesce(-F.col("partner.n"), F.lit(0)).cast("bigint").alias("shared_titles"),
    )
