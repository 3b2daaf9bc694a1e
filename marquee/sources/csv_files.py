"""Reading delivered CSV files into raw catalog rows.

Each delivered file arrives whole, as one row of ``(file_name, body)``: a table of bodies, or
a folder read with ``wholetext``. Files differ in their headers, so values are bound to columns
by each file's own header. Parsing uses Spark's regular-expression and array functions only:
records are split at line ends outside quotes, fields at commas outside quotes, and the file's
header gives each field its column. One task splits a file into records; all tasks share the
work of reading their fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.cleaning import REQUIRED_COLUMNS

# Raw catalog columns in output order, with the type each is read as.
CATALOG_COLUMNS = (
    ("show_id", "bigint"),
    ("type", "string"),
    ("title", "string"),
    ("director", "string"),
    ("cast_members", "string"),
    ("country", "string"),
    ("date_added", "string"),
    ("year_added", "string"),
    ("release_year", "int"),
    ("rating", "string"),
    ("duration", "string"),
    ("listed_in", "string"),
    ("description", "string"),
)
# Field values read as missing, besides the empty field (the default missing-value markers of
# common CSV readers).
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A byte-order mark at the start of a file (a regex escape, read by Java's regex engine).
_BOM = r"^\uFEFF"
# A quoted chunk: it may hold commas, line ends and doubled quotes, and ends with the file at the
# latest. Possessive quantifiers keep matching linear.
_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
# A field opens with a quoted chunk or not at all; later quotes are plain text, as is a carriage
# return without a line feed.
_UNTIL_END = rf'(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+'
# One record that is not blank, up to a line end outside quotes.
_RECORD = rf'(?:(?!\r?\n|\z){_UNTIL_END}(?:,{_UNTIL_END})*+)'
# One field of a record, starting after a comma or at the start of the record.
_FIELD = rf'(?<=^|,)((?:{_QUOTED})?+[^,]*+)'
# The quoted chunk of a field, without its quotes, and what follows it.
_CHUNK = r'(?s)^"((?:[^"]++|"")*+)"?+(.*)$'


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, _CHUNK, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _CHUNK, 2))).otherwise(field)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(record, F.lit(_FIELD), 1), _unquote)


def _records(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per data record: ``file_name``, ``keep``, the file's ``header`` names and the ``fields``.

    Records are dealt out over all tasks before their fields are read, so a large file does not
    stay with one task.
    """
    body = F.regexp_replace(F.col("body"), _BOM, "")
    per_file = files.select("file_name", *keep, F.regexp_extract_all(body, F.lit(_RECORD), 0).alias("_rows"))
    data = F.slice("_rows", 2, F.greatest(F.size("_rows") - 1, F.lit(0)))
    records = per_file.select("file_name", *keep, F.get("_rows", F.lit(0)).alias("_head"), F.posexplode(data).alias("record", "_text"))
    dealt = records.repartition("file_name", "record")
    return dealt.select("file_name", *keep, _fields(F.col("_head")).alias("header"), "record", _fields(F.col("_text")).alias("fields"))


def _value(name: str) -> Column:
    raw = F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)) - 1)
    return F.when((raw == "") | raw.isin(*MISSING_TOKENS), F.lit(None)).otherwise(raw)


def read_catalog_csv(
    files: DataFrame, columns: Sequence[tuple[str, str]] = CATALOG_COLUMNS, keep_source: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw catalog rows from ``(file_name, body)`` rows, one per data record of every file.

    Values bind to columns by the file's header; a column the file lacks is NULL. Values are
    not trimmed. The empty field and ``MISSING_TOKENS`` become NULL. Whole-number columns hold
    the number written, else NULL. ``keep_source`` adds ``file_name`` and ``record`` (0-based); ``keep`` names further columns of
    ``files`` to add.
    """
    rec = _records(files, keep)
    out = []
    for name, dtype in columns:
        v = _value(name)
        out.append((v if dtype == "string" else v.try_cast(dtype)).alias(name))
    source = [F.col("file_name"), F.col("record")] if keep_source else []
    return rec.select(*out, *source, *keep)


def file_headers(files: DataFrame) -> DataFrame:
    """``(file_name, header)``: the column names of each file."""
    body = F.regexp_replace(F.col("body"), _BOM, "")
    first = F.regexp_extract(body, _RECORD, 0)
    return files.select("file_name", _fields(first).alias("header"))


def missing_columns(body: Column, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """The names among ``required`` that the header of a file's ``body`` lacks."""
    header = _fields(F.regexp_extract(F.regexp_replace(body, _BOM, ""), _RECORD, 0))
    return F.array_except(F.array(*map(F.lit, required)), header)


def missing_required_columns(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> list[str]:
    """Required columns that no file's header names (one small aggregate over the headers)."""
    headers = file_headers(files)
    row = headers.agg(
        *[F.max(F.array_contains("header", name)).alias(name) for name in required]
    ).first()
    return [name for name in required if not (row and row[name])]


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files under ``path`` as ``(file_name, body)`` rows, one per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body")
    )
