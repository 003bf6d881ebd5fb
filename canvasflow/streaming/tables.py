"""Result tables kept up to date from micro-batches.

Plain Parquet has no row-level update, so a table is divided into *parts* (an
hour, a date, a hash bucket of the key) and a batch rewrites only the parts it
touches: ``<path>/v=<batch>/part=<part>``.  A small index names the batch that
wrote each part last, so neither a batch nor a reader lists the folders of
earlier batches.  A batch that is replayed after a failure starts from the
index before it and writes the same files again, so every line counts once.

Superseded versions are deleted once two newer ones of the part exist, so a
reader that has just read the index still finds its files.  Only versions
written by the running job are deleted; those of earlier runs stay.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from canvasflow.sources.sinks import PARQUET_CODEC

PART = "part"
_HELD = "_held"
#: The index before the last batch and the one after it; the older is overwritten, so one is always whole.
_INDEXES = ("_index-0.json", "_index-1.json")


class PartedTable:
    """A table at ``path`` whose rows belong to the part that ``part`` computes from their columns."""

    def __init__(self, path: str, schema: StructType, part: Column) -> None:
        self.path, self.schema, self.part = path.rstrip("/"), schema, part.cast("string")
        #: What this job wrote and has not deleted: the batches of each part, oldest first.
        self._written: dict[str, list[int]] = {}
        self._parts_left: Counter[int] = Counter()

    def _file(self, spark: SparkSession, name: str) -> tuple:
        """The file system and path of ``name`` below the table; any file system of the cluster works."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _index(self, spark: SparkSession, name: str) -> tuple[int, dict[str, int]]:
        """(batch, the last batch of every part); batch -1 where there is no whole index."""
        files, path = self._file(spark, name)
        if not files.exists(path):
            return -1, {}
        stream = files.open(path)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            index = json.loads(text)
        except json.JSONDecodeError:  # a job was stopped while writing it
            return -1, {}
        return index["batch"], index["parts"]

    def _newest(self, spark: SparkSession, before: int | None) -> tuple[int, dict[str, int], str]:
        """The newest index before batch ``before``, and the name of the other one."""
        found = [(*self._index(spark, name), other) for name, other in zip(_INDEXES, reversed(_INDEXES))]
        known = [index for index in found if before is None or index[0] < before]
        if not known:
            raise ValueError(f"{self.path} is more than one batch ahead of batch {before}; does it belong to another checkpoint?")
        return max(known, key=lambda index: index[0])

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch that changed the table; -1 for none."""
        return self._newest(spark, None)[0]

    def versions(self, spark: SparkSession, before: int | None = None) -> dict[str, int]:
        """The batch that wrote each part last, as the table stood before batch ``before``, at most one batch back."""
        return self._newest(spark, before)[1]

    def _folder(self, version: int, part: str = "") -> str:
        return f"v={version:012d}" + (f"/{PART}={part}" if part else "")

    def read(self, spark: SparkSession, before: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The newest rows of all parts, or of ``parts``, as they stood before batch ``before``."""
        known = self.versions(spark, before)
        wanted = known if parts is None else [p for p in parts if p in known]
        folders = [f"{self.path}/{self._folder(known[p], p)}" for p in wanted]
        if not folders:
            return spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField(_HELD, BooleanType())])
        return spark.read.schema(stored).parquet(*folders).where(_HELD).drop(_HELD)

    def parts_of(self, rows: DataFrame) -> list[str]:
        return [row[0] for row in rows.select(self.part).distinct().collect()]

    def write(self, rows: DataFrame, batch: int, parts: list[str], gathered: bool = False) -> None:
        """Replaces ``parts``, which hold all of ``rows``, by version ``batch``; a part may become empty.

        Rows are sent to the tasks of their parts first, unless they are ``gathered`` there already.
        """
        spark = rows.sparkSession
        fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        held = rows.select(*fields, F.lit(True).alias(_HELD), self.part.alias(PART))
        # One row without content marks each part as written, also when it has no other row.
        marks = spark.createDataFrame([(p,) for p in parts], StructType([StructField(PART, StringType())]))
        marks = marks.withColumn(_HELD, F.lit(False))
        both = held.unionByName(marks.coalesce(1), allowMissingColumns=True)
        ((both if gathered else both.hint("rebalance", PART))
         .write.mode("overwrite").option("compression", PARQUET_CODEC).partitionBy(PART).parquet(f"{self.path}/{self._folder(batch)}"))
        _, known, older = self._newest(spark, batch)
        files, path = self._file(spark, older)
        stream = files.create(path, True)
        try:
            stream.write(bytearray(json.dumps({"batch": batch, "parts": known | dict.fromkeys(parts, batch)}), "utf-8"))
        finally:
            stream.close()
        self._delete_superseded(spark, batch, parts)

    def update(self, rows: DataFrame, batch: int, combine: Callable[[DataFrame], DataFrame],
               gathered: bool = False) -> list[str]:
        """Rewrites the parts that ``rows`` touch from their old and new rows; returns the parts.

        ``gathered`` says that ``combine`` has sent the rows to the tasks of their parts.
        """
        rows = rows.persist()
        try:
            parts = self.parts_of(rows)
            old = self.read(rows.sparkSession, batch, parts)
            self.write(combine(old.unionByName(rows.select(*self.schema.names))), batch, parts, gathered)
        finally:
            rows.unpersist()
        return parts

    def _delete_superseded(self, spark: SparkSession, batch: int, parts: list[str]) -> None:
        for part in parts:
            written = self._written.setdefault(part, [])
            if batch not in written:
                written.append(batch)
                self._parts_left[batch] += 1
            while len(written) > 2:
                version = written.pop(0)
                files, folder = self._file(spark, self._folder(version, part))
                files.delete(folder, True)
                self._parts_left[version] -= 1
                if not self._parts_left[version]:
                    files.delete(folder.getParent(), True)
                    del self._parts_left[version]


def hashed(count: int, *keys: str) -> Column:
    """One of ``count`` parts by the hash of the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(count))


def summed(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    """Combines old and new rows by adding up ``value`` for each key."""
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).alias(value))

