"""The golden catalog: eleven invented titles whose results were worked out by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.cleaning import prepare_catalog
from marquee.sources.csv_files import read_catalog_csv

# Made up for the tests: every row exercises one cleaning rule (see the comments).
GOLDEN_CSV = '''show_id,type,title,country,date_added,year_added,release_year,rating,duration,listed_in,description
1,Movie,Alpha,United States,2014-03-01,2014,2010,PG-13,90 min,"Dramas, Comedies",A quiet town.
2,Movie,Bravo,"United States, India",2019-07-15,2019.0,2018,R,101 min,"Dramas, Thrillers","They said ""run"", twice."
3,TV Show,Élite Club," Spain , France",2019-11-02,,2019,TV-MA,2 Seasons,"TV Dramas, Teen TV",School secrets.
4,Movie,Delta,India,2018-01-05,2020,2017,74 min,,"Comedies, Comedies",An élite squad.
5,TV Show,Echo,Unknown,2020-05-20,abc,2020,TV-MA,1 Season,Docuseries,
6,Movie,Foxtrot,,2021-02-10,2021,2021,,88 min,,Dr. Vale returns.
7,Movie,Golf,", France",2021-09-25,2021,1999,pg,95 min,"Comedies,",Dry humour.
8,TV Show,Hotel,Japan,not a date,,2016,TV-14,3 Seasons,Dramas,No year at all.
9,Movie,Ink,India,,2019,2015,TV-14,120 min,"Dramas, Thrillers","Two
lines."
10,Special,NA,United States,2015-12-31,2015,2015,TV-MA,60 min,Stand-Up,Live set.
11,Movie,Kilo,Brazil,2008-01-01,2008,2007,G,80 min,Dramas,Oldest entry.
'''


def golden_raw(spark: SparkSession, drop: tuple[str, ...] = (), rows: tuple[int, ...] = ()) -> DataFrame:
    """The golden file read as raw records, optionally without some columns or rows."""
    files = spark.createDataFrame([("golden.csv", GOLDEN_CSV)], "file_name string, body string")
    raw = read_catalog_csv(files)
    header = GOLDEN_CSV.splitlines()[0].split(",")
    raw = raw.select("show_id", *[c for c in header if c != "show_id" and c not in drop])
    if rows:
        raw = raw.where(raw.show_id.isin(*rows))
    return raw


def golden_catalog(spark: SparkSession, **kwargs) -> DataFrame:
    return prepare_catalog(golden_raw(spark, **kwargs))
