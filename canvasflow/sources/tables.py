"""Table readers.

``read_placements`` reads the columnar copy of the log; ``read_placements_csv``
reads delivered CSV files, whose columns are bound by each file's own header.
"""

from __future__ import annotations

import csv
import os
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from canvasflow.sources.schemas import RAW_COLUMNS, RAW_PLACEMENT_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_placements(spark: SparkSession, folder: str) -> DataFrame:
    """The raw placement log (four strings) from ``folder/placements.parquet``."""
    return spark.read.schema(RAW_PLACEMENT_SCHEMA).parquet(table_path(folder, "placements"))


def read_live_placements(spark: SparkSession, folder: str) -> DataFrame:
    """The log as received live: the four text columns, the delivery number and the time of receipt."""
    return spark.read.parquet(table_path(folder, "live_placements"))


def read_regions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "regions"))


def read_palette(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "palette"))


def read_canvas_phases(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "canvas_phases"))


def exact_path(path: str) -> str:
    """``path`` with the characters escaped that Spark would read as a pattern of names."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _header(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """The column names in a CSV file's first line with text; None for a file without one."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = codec.createInputStream(stream) if codec is not None else stream
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8"))
        line = lines.readLine()
        while line is not None and not line.strip():
            line = lines.readLine()
    finally:
        stream.close()
    return None if line is None else tuple(next(csv.reader([line.removeprefix("\ufeff")])))


def read_placements_csv(spark: SparkSession, path: str | list[str], null_value: str | None = None) -> DataFrame:
    """Headed CSV files under ``path`` (files, folders or name patterns), all columns as text.

    Files of one folder may order their columns differently and carry further
    ones: those with equal headers are read together, by a declared schema.  A
    file that lacks a column, or has it twice, is an error.  Only the first line
    of each file is read for this, several files at a time.

    By default an empty field reads as null (CSV has no other null); files
    written with an explicit null token (``null_value``) keep empty strings and
    nulls apart.
    """
    jvm = spark.sparkContext._jvm
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(32) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header is None:
            continue
        wrong = [c for c in RAW_COLUMNS if header.count(c) != 1]
        if wrong:
            raise ValueError(f"{file} must have each of these columns once: {', '.join(wrong)}")
        groups.setdefault(header, []).append(file)
    reader = spark.read.option("header", "true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    parts = []
    for header, members in groups.items():
        names = [c if c in RAW_COLUMNS else f"_other{i}" for i, c in enumerate(header)]
        schema = StructType([StructField(c, StringType()) for c in names])
        source = path if len(groups) == 1 else [exact_path(file) for file in members]
        parts.append(reader.schema(schema).csv(source).select(*RAW_COLUMNS))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], RAW_PLACEMENT_SCHEMA)
