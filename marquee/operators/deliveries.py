"""What deliveries bring: values to clean, corrections of earlier ones, and titles that come late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import round1
from marquee.functions.text import strip
from marquee.operators.cleaning import LIST_SEPARATOR, RATINGS, coerce_year, parse_date_added, prepare_catalog
from marquee.sources.csv_files import file_headers, read_catalog_csv


def delivery_quality(files: DataFrame) -> DataFrame:
    """Per delivered file its records, and those whose date, year, rating or country is bad.

    ``files`` has ``(file_name, body)`` rows. A date or year is bad if it is stated but cannot be
    read, a rating if it is no standard code or missing, a country if its first name is padded.
    A count is NULL if the file has no such column. Files without records keep their row.
    """
    records = read_catalog_csv(files, keep_source=True)
    records = coerce_year(parse_date_added(records.withColumn("stated_date", F.col("date_added"))))
    first_country = F.substring_index("country", LIST_SEPARATOR, 1)
    bad = {
        "bad_dates": ("date_added", F.col("stated_date").isNotNull() & F.col("date_added").isNull()),
        "bad_years": ("year_added", F.col("year_added").isNotNull() & F.col("catalog_year").isNull()),
        "bad_ratings": ("rating", ~F.coalesce(F.col("rating").isin(*RATINGS), F.lit(False))),
        "bad_countries": ("country", first_country != strip(first_country)),
    }
    counts = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), *(F.count_if(test).alias(name) for name, (_, test) in bad.items())
    )
    found = file_headers(files).join(counts, "file_name", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0).cast("bigint"))
    return found.select(
        "file_name",
        count("records").alias("records"),
        *(F.when(F.array_contains("header", column), count(name)).alias(name) for name, (column, _) in bad.items()),
    )


def title_corrections(raw: DataFrame) -> DataFrame:
    """What each later delivery of a title changed: one row per changed column, as delivered.

    A title's records are compared in order of ``ingested_at``. Of several with the same time only
    the one counts that is lowest column by column, nulls last, as in the current catalog.
    NULL equals NULL and nothing else. Applying a title's corrections in order of time to its
    first record gives its latest.
    """
    fields = [c for c in raw.columns if c not in ("show_id", "ingested_at")]
    title = Window.partitionBy("show_id")
    ranked = title.orderBy("ingested_at", *(F.col(c).asc_nulls_last() for c in fields))
    time = F.struct("ingested_at")
    records = raw.withColumn("_new_time", ~time.eqNullSafe(F.lag(time).over(ranked))).where("_new_time")
    pairs = records.withColumn("_before", F.lag(F.struct(*fields)).over(title.orderBy("ingested_at"))).where("_before IS NOT NULL")
    change = lambda c: F.when(
        ~F.col(c).eqNullSafe(F.col("_before")[c]),
        F.struct(F.lit(c).alias("field"), F.col("_before")[c].cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value")),
    )
    changes = F.explode(F.array_compact(F.array(*map(change, fields)))).alias("change")
    return pairs.select("show_id", F.col("ingested_at").alias("corrected_at"), changes).select("show_id", "corrected_at", "change.*")


def trend_as_reported(raw: DataFrame) -> DataFrame:
    """Titles per catalog year as they were known at the end of each year of receipt.

    Tells a real decline from records that are still to come: ``pct_of_latest`` compares what was
    known by the end of ``as_of_year`` with what is known now. Each time counts what the current
    catalog would have held then; years without deliveries repeat the counts before them.

    A title counts from the year of one record to that of the next that replaces it. So records
    become additions and removals of a few year pairs, and running sums replace a catalog for each year.
    """
    received = F.year("ingested_at")
    fields = [F.col(c).desc_nulls_first() for c in raw.columns if c not in ("show_id", "ingested_at")]
    title = Window.partitionBy("show_id").orderBy("ingested_at", *fields)
    versions = raw.withColumns({"_from": received, "_until": F.lead(received).over(title)})
    versions = prepare_catalog(versions.where("_until IS NULL OR _until > _from"))
    change = lambda year, n: F.when(F.col(year).isNotNull(), F.struct(F.col(year).alias("as_of_year"), F.lit(n).alias("n")))
    changes = versions.select("catalog_year", F.explode(F.array_compact(F.array(change("_from", 1), change("_until", -1)))).alias("change"))
    sums = changes.groupBy("catalog_year", "change.as_of_year").agg(F.sum("change.n").alias("n"))

    year = Window.partitionBy("catalog_year").orderBy("as_of_year")
    known = sums.withColumn("last_year", F.max("as_of_year").over(Window.partitionBy()))  # one row per pair of years
    known = known.where("catalog_year IS NOT NULL").withColumns({
        "titles": F.sum("n").over(year), "next_year": F.coalesce(F.lead("as_of_year").over(year), F.col("last_year") + 1)
    })
    latest = F.last("titles").over(Window.partitionBy("catalog_year").orderBy("as_of_year").rowsBetween(0, Window.unboundedFollowing))
    known = known.withColumn("share", F.col("titles") / F.nullif(latest, F.lit(0)) * 100.0).where("titles > 0")
    each = known.withColumn("as_of_year", F.explode(F.sequence("as_of_year", F.col("next_year") - 1)))
    return each.select("as_of_year", "catalog_year", "titles", round1("share").alias("pct_of_latest"))
