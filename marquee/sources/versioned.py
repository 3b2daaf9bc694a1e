"""Stored tables that are updated by key, in versions.

A folder holds ``parts`` (Parquet folders that never change once written) and ``versions``
(small files that name the parts of each table). An update writes new parts and then publishes a
version that names them. Until then readers see the version before, whole, and what a stopped
run has left is never read. Several tables published together always agree.

A table's newest parts are merged into one as soon as they have half as many rows as the part
before them. So a table has few parts, and about twice as many rows as keys at most,
however many updates it has had; and an update rarely rewrites the large, old parts. Parts that
only earlier versions name stay, so those versions can be read until their owner deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def latest_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The last row of each key by the columns ``order``; null is a key like any other.

    An entry of ``order`` may also be a sort expression, by which the row to keep comes first.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*(F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order))
    return rows.withColumn("_place", F.row_number().over(newest_first)).where("_place = 1").drop("_place")


class VersionedTables:
    """The tables stored in ``folder``, which all executors must see. One writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def version(self) -> int:
        """The number of the latest version; 0 if nothing is stored yet."""
        versions = self._path(f"{self.folder}/versions")
        names = [f.getPath().getName() for f in self._files.listStatus(versions)] if self._files.exists(versions) else []
        return max((int(n) for n in names if n.isdigit()), default=0)

    def parts(self, table: str, version: int | None = None) -> list[list]:
        """``[name, rows]`` of each part of ``table``, the oldest first."""
        version = self.version() if version is None else version
        if not version:
            return []
        return json.loads(self.spark.read.text(f"{self.folder}/versions/{version}", wholetext=True).first()[0]).get(table, [])

    def read_parts(self, parts: Sequence[Sequence]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/parts/{name}" for name, _ in parts))

    def read(self, table: str, keys: Sequence[str], order: Sequence[str | Column], version: int | None = None) -> DataFrame | None:
        """The latest row of every key of ``table``; ``None`` if it has no parts."""
        parts = self.parts(table, version)
        if not parts:
            return None
        rows = self.read_parts(parts)
        return rows if len(parts) == 1 else latest_rows(rows, keys, order)

    def write_part(self, rows: DataFrame) -> list:
        """Store ``rows`` as a part that no version names yet."""
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.folder}/parts/{name}")
        return [name, self.spark.read.parquet(f"{self.folder}/parts/{name}").count()]

    def merged(self, table: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> list[list]:
        """The parts of ``table`` once ``rows`` have replaced earlier ones of their keys, ready to be published.

        A row that is older by ``order`` than the stored one of its key changes nothing, so
        updates may come in any order and more than once.
        """
        parts, new = self.parts(table), self.write_part(latest_rows(rows, keys, order))
        if parts and not new[1]:
            return parts
        small, size = [], new[1]
        while parts and parts[-1][1] <= 2 * size:
            small.insert(0, parts.pop())
            size += small[0][1]
        if small:
            new = self.write_part(latest_rows(self.read_parts([*small, new]), keys, order))
        return [*parts, new]

    def publish(self, changed: dict[str, list[list]]) -> int:
        """Make the parts in ``changed`` the latest version of their tables; other tables stay as they are."""
        before = self.version()
        tables = json.loads(self.spark.read.text(f"{self.folder}/versions/{before}", wholetext=True).first()[0]) if before else {}
        written, final = (self._path(f"{self.folder}/versions/{name}") for name in (f"new-{uuid.uuid4().hex}", before + 1))
        out = self._files.create(written)
        out.write(bytearray(json.dumps(tables | changed), "utf-8"))
        out.close()
        if self._files.exists(final) or not self._files.rename(written, final):
            raise RuntimeError(f"another job has updated {self.folder}")
        return before + 1
