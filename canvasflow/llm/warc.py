"""Deterministic WARC writer in shards, and its reader.

Pages are ordered by id and cut into shards of equal payload with exact running
totals, so the same table always gives the same files.  A task sorts its shard,
writes gzip members and begins a new file whenever the compressed size reaches
the limit.  Record headers, HTTP headers and digests are made anew from the
payload.

A file is written under a temporary name and then renamed, and only the
manifest, which Spark commits last, says which files belong to the archive.  A
task that runs twice writes the same bytes under the same final name.

A page whose payload of at least ``REVISIT_BYTES`` bytes another page with a
smaller id already has becomes a revisit record, which refers to that page.  Null
html is an empty payload.  Pages with a null id come first, and are always
responses.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import IO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvasflow.llm.common import read_table, running_total, stored, whole_text
from canvasflow.llm.exact_dedup import mark_copies
from canvasflow.session import scratch_path

REVISIT_BYTES = 100
#: An archive has at most so many shards, each of at least ``SHARD_BYTES`` of payload.
MOST_SHARDS = 20_000
SHARD_BYTES = 32 << 20
#: A file ends at this part of a shard's payload, by compressed size: a few files make a shard.
FILES = 16
#: Pages carry no time of capture.
DATE = "1970-01-01T00:00:00Z"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "file string, shard long, part long, records long, bytes long, sha256 string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, " \
          "payload binary"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit when it refers to another page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            ).encode()
    block = http if refers_to is not None else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{url}") if page_id is None else page_urn(page_id)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name.urn if isinstance(name, uuid.UUID) else name}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{page_urn(refers_to)}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def page_urn(page_id: int) -> str:
    return f"urn:page:{page_id}"


def _page_of(urn: str | None) -> int | None:
    return int(urn[len("<urn:page:"):-1]) if urn and urn.startswith("<urn:page:") else None


def _headers(stream: IO[bytes]) -> dict[str, str]:
    """Header fields up to the blank line; none at the end of the file."""
    fields = {}
    for line in iter(stream.readline, b""):
        if line == b"\r\n":
            break
        name, _, value = line.decode("utf-8").rstrip("\r\n").partition(": ")
        fields[name] = value
    return fields


def records(stream: IO[bytes]) -> Iterator[tuple]:
    """(page_id, url, payload_bytes, payload_digest, type, refers_to, payload) of every record; checks block digests."""
    while fields := _headers(stream):
        block = stream.read(int(fields["Content-Length"]))
        if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        stream.read(4)
        content = io.BytesIO(block)
        size = int(_headers(content)["Content-Length"])
        payload = content.read() if fields["WARC-Type"] == "response" else None
        yield (_page_of(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size,
               fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"],
               _page_of(fields.get("WARC-Refers-To")), payload)


class ShardFiles:
    """Writes the records of one shard to files that end at a compressed size."""

    def __init__(self, folder: str, shard: int, most: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.most, self.part = shard, most, 0
        self.done: list[tuple] = []
        self.out = None

    def add(self, data: bytes) -> None:
        member = gzip.compress(data, compresslevel=6, mtime=0)
        if self.out and self.bytes + len(member) > self.most:
            self.close()
        if not self.out:
            self.temporary = f"{self.folder}/_temporary/{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
            self.digest, self.records, self.bytes = hashlib.sha256(), 0, 0
        self.out.write(member)
        self.digest.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def close(self) -> None:
        if not self.out:
            return
        self.out.close()
        self.out = None
        name = f"pages-{self.shard:07d}-{self.part:04d}.warc.gz"
        if self.store.get_file_info(f"{self.folder}/{name}").type == fs.FileType.NotFound:
            self.store.move(self.temporary, f"{self.folder}/{name}")
        else:  # an earlier attempt of this task has written the same file
            self.store.delete_file(self.temporary)
        self.done.append((name, self.shard, self.part, self.records, self.bytes, self.digest.hexdigest()))
        self.part += 1


def _writer(folder: str, most: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, current, copied, written = None, None, {}, []
        for batch in batches:
            for row in zip(*batch.columns):
                shard, page_id, is_page, referred, url, html = (v.as_py() for v in row)
                if files is None or files.shard != shard:
                    if files:
                        files.close()
                        written += files.done
                    files = ShardFiles(folder, shard, most)
                if page_id != current:
                    current, copied = page_id, {}
                if not is_page:  # comes before the page and says which page has the payload of this digest
                    copied[html] = referred
                    continue
                payload = html.encode("utf-8", "replace")
                files.add(record(page_id, url, payload, copied.get(hashlib.sha256(payload).hexdigest()) if copied else None))
        if files:
            files.close()
            written += files.done
        if written:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*written)],
                                             names=["file", "shard", "part", "records", "bytes", "sha256"])

    return write


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  shard_bytes: int | None = None, file_bytes: int | None = None) -> DataFrame:
    """Writes ``pages`` to WARC files in the new ``folder`` and returns the committed manifest.

    ``folder`` is a path or URI that all executors reach and that pyarrow's file
    systems open.  Columns of other names are left out.  The sizes of shards and files
    follow from the pages' payload unless given.
    """
    spark = pages.sparkSession
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds an archive")
    store.create_dir(f"{path}/_temporary")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        whole_text(html).alias("html"))
    sizes = stored(rows.select("page_id", F.octet_length("html").cast("long").alias("size"),
                               F.sha2("html", 256).alias("digest")), "page-sizes")
    if shard_bytes is None:
        payload = sizes.agg(F.sum("size")).first()[0] or 0
        shard_bytes = max(SHARD_BYTES, -(-payload // MOST_SHARDS))
    file_bytes = file_bytes or shard_bytes // FILES
    placed = running_total(sizes, "size", [F.col("page_id").asc_nulls_first(), F.col("digest")], [], "before",
                           "page-order")
    shards = placed.groupBy(F.floor(F.col("before") / shard_bytes).alias("shard")).agg(F.min("page_id").alias("first"))
    # One number for each shard_bytes of payload; a page id lies in the last shard that starts at or before it.
    starts = np.sort(shards.where("first IS NOT NULL").select("first").toPandas()["first"].to_numpy(np.int64))

    @F.pandas_udf("long")
    def shard_of(ids: pd.Series) -> pd.Series:
        found = np.searchsorted(starts, ids.fillna(np.iinfo(np.int64).min).astype("int64"), side="right")
        return pd.Series(np.maximum(found - 1, 0), dtype="int64")

    large = stored(sizes.where((F.col("size") >= REVISIT_BYTES) & F.col("page_id").isNotNull()), "large-pages")
    copies = (mark_copies(large, "digest", "page_id").where(F.col("page_id") != F.col("keep_id"))
              .select("page_id", F.lit(False).alias("is_page"), F.col("keep_id").alias("referred"),
                      F.lit(None).cast("string").alias("url"), F.col("digest").alias("html")))
    both = copies.unionByName(rows.select("page_id", F.lit(True).alias("is_page"),
                                          F.lit(None).cast("long").alias("referred"), "url", "html"))
    ranged = (both.withColumn("shard", shard_of("page_id").cast("int")).repartitionById(max(len(starts), 1), F.col("shard"))
              .sortWithinPartitions("shard", F.col("page_id").asc_nulls_first(), "is_page", "url", "html"))
    written = ranged.select(F.col("shard").cast("long").alias("shard"), "page_id", "is_page", "referred", "url", "html").mapInArrow(
        _writer(folder, file_bytes), _MANIFEST)
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files in the manifest, payloads included."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        names = [f.split(" ")[0] for f in _RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for row in records(stream):
                        rows.append(row)
                        size += row[2]
                        if size > 4 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return manifest.repartition(max(manifest.count(), 1), "file").mapInArrow(read, _RECORD)


def run_page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to a new archive under the checkpoint folder and lists the records read back from it."""
    archive = scratch_path(spark, "warc")
    write_archive(read_table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
