"""Writes pages as sharded WARC files and reads them back.

Records are sorted by page over the whole table and cut into shards where the hash of a page
says so, whatever the number of tasks; each shard is written to files that roll at a
compressed size. Headers and digests are made anew from the page alone. So the same table
always gives the same files. Files get temporary names first. A manifest lists those of the
tasks that succeeded, and only these are renamed; it is stored beside them as the last step.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.session import checkpointed

#: Where an archive's folder keeps its manifest.
MANIFEST = "manifest"

_MANIFEST = "temporary string, file string, records long, bytes long"
_RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", roll_bytes: int = 64 << 20, shard_records: int = 2000,
                  least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row to the new folder; returns the manifest, which it also holds.

    Of rows with equal payloads of least_bytes or more, the one with the smallest id is a
    response and the others revisit it. Null html is an empty payload. Rows with a null id
    are responses; so is every row that repeats the id of its payload's response."""
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(html_column), F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    first = checkpointed(rows.filter(F.length("payload") >= least_bytes).groupBy(digest.alias("digest"))
                         .agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    records = rows.withColumn("digest", digest).join(bounded_broadcast(first), "digest", "left").select(
        "id", "url", "payload", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to"))
    folder = _full_uri(pages.sparkSession, folder)
    written = checkpointed(records.withColumn("shard", _shard_of(rows, shard_records))
                           .repartition("shard").sortWithinPartitions("shard", "id", "payload", "url")
                           .mapInArrow(_write(folder, roll_bytes, date), _MANIFEST))
    written.mapInArrow(_commit, _MANIFEST).write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(pages.sparkSession, folder)


def _shard_of(rows: DataFrame, shard_records: int) -> Column:
    """The number of the shard that holds a record.

    About one page in shard_records begins a shard, chosen by the hash of its id and URL, so
    only so few of them reach the driver."""
    place = F.coalesce("id", F.lit(-(2**63))), F.xxhash64("url")
    begins = F.pmod(F.xxhash64(*place), F.lit(shard_records)) == 0
    borders = sorted(map(tuple, rows.filter(begins).select(*place).distinct().collect()))

    @F.pandas_udf("int")
    def shard(ids: pd.Series, urls: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, at) for at in zip(ids.tolist(), urls.tolist())], dtype="int32")

    return shard(*place)


def _full_uri(spark: SparkSession, folder: str) -> str:
    """The folder with the scheme of its store, the cluster's default one if it names none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return full.replace("file:/", "file:///", 1) if not full.startswith("file://") else full


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the complete archive in folder."""
    return spark.read.schema(_MANIFEST).parquet(f"{folder}/{MANIFEST}")


def read_archive(manifest: DataFrame) -> DataFrame:
    """One row per record of the files that a manifest lists; revisits have no payload."""
    # A fixed number of tasks, as the few bytes of the manifest would otherwise go to one.
    tasks = min(max(manifest.count(), 1), 100_000)
    return manifest.repartition(tasks, "file").mapInArrow(_read, _RECORD)


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = lambda id_: uuid.uuid5(uuid.NAMESPACE_URL, f"page:{id_}:{digest}")
    url = "".join((row["url"] or "").split()) or f"urn:page:{row['id']}"
    block = _HTTP + (payload if row["refers_to"] is None else b"")
    headers = ["WARC/1.1", f"WARC-Type: {'response' if row['refers_to'] is None else 'revisit'}",
               f"WARC-Record-ID: <urn:uuid:{name(row['id'])}>", f"WARC-Date: {date}",
               f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
               f"X-Payload-Length: {len(payload)}"]
    if row["id"] is not None:
        headers.append(f"X-Page-ID: {row['id']}")
    if row["refers_to"] is not None:
        headers += [f"WARC-Refers-To: <urn:uuid:{name(row['refers_to'])}>", f"X-Refers-To-Page: {row['refers_to']}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str, roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, listed, shard, rolled = None, [], None, 0
        for batch in batches:
            for k, own in enumerate(batch["shard"].to_pylist()):
                if own != shard:
                    if out is not None:
                        out.close()
                    out, shard, rolled = None, own, 0
                if out is None:
                    file = f"pages-{shard:06d}-{rolled:05d}.warc.gz"
                    rolled += 1
                    listed.append({"temporary": f"{folder}/.{file}.{task.taskAttemptId()}",
                                   "file": f"{folder}/{file}", "records": 0, "bytes": 0})
                    out = store.open_output_stream(f"{path}/.{file}.{task.taskAttemptId()}", compression=None)
                packed = gzip.compress(_record(batch.slice(k, 1).to_pylist()[0], date), 6, mtime=0)
                out.write(packed)
                listed[-1]["records"] += 1
                listed[-1]["bytes"] += len(packed)
                if listed[-1]["bytes"] >= roll_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(listed, schema=_MANIFEST_ARROW)
    return write


_MANIFEST_ARROW = pa.schema([("temporary", pa.string()), ("file", pa.string()),
                             ("records", pa.int64()), ("bytes", pa.int64())])


def _commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives files their names; a repeated task finds them renamed."""
    for batch in batches:
        for row in batch.to_pylist():
            store, temporary = fs.FileSystem.from_uri(row["temporary"])
            if store.get_file_info(temporary).type != fs.FileType.NotFound:
                store.move(temporary, fs.FileSystem.from_uri(row["file"])[1])
        yield batch


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_stream(path, compression=None) as raw:
                yield from _batched(_records(io.BufferedReader(gzip.GzipFile(fileobj=raw))))


def _records(stream) -> Iterator[dict]:
    while stream.readline():
        headers = {}
        while (line := stream.readline().decode().rstrip("\r\n")):
            key, _, value = line.partition(": ")
            headers[key] = value
        payload = stream.read(int(headers["Content-Length"]))[len(_HTTP):]
        stream.read(4)
        number = lambda key: int(headers[key]) if key in headers else None
        kind = headers["WARC-Type"]
        yield {"page_id": number("X-Page-ID"), "payload_bytes": number("X-Payload-Length"),
               "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": kind,
               "refers_to": number("X-Refers-To-Page"), "payload": payload if kind == "response" else None}


def _batched(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    held, size = [], 0
    for record in records:
        held.append(record)
        size += record["payload_bytes"]
        if size > 4 << 20:
            yield pa.RecordBatch.from_pylist(held, schema=kinds)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=kinds)
