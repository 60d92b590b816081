"""WARC archives with an index: write the index first, then read selected records by byte range.

Each task writes its pages to archive files of its own, one gzip member for each record, and
returns an index row with the record's file, offset, length, URL and digest.  Readers sort the
index rows they want, join neighbouring byte ranges into one read and cut the records from it.
Only files named in the index count, so what a lost task wrote is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscope.session import materialize, run_folder

#: Equal payloads from this size on are written once and revisited.
LEAST_REVISIT = 1000
ARCHIVE_BYTES = 1 << 30
#: Ranges with a smaller gap are read together, up to so many bytes at a time.
GAP, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of the archives that one task reads.
TASK_BYTES = 16 << 20
_INDEX = "page_id long, url string, path string, offset long, length long, payload_digest string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    revisit = refers_to is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload),
    }
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    body = b"" if revisit else payload
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Type": "text/html", "Content-Length": len(body)}).items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page (page_id, url, html) and return the index.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one of the largest
    id is a response and the others revisit it.  A null page has an empty payload.
    """
    known = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    known = known.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = known.where(F.octet_length("html") >= LEAST_REVISIT)
    copied = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    typed = known.join(copied, "digest", "left").withColumn("refers_to", F.when(F.col("kept") != F.col("page_id"), F.col("kept"))).drop("kept")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, text, digest, refers_to in batch[["page_id", "url", "html", "digest", "refers_to"]].itertuples(index=False):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    path, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                record = _record(page_id, url, text.encode(), digest, None if pd.isna(refers_to) else int(refers_to))
                out.write(record)
                rows.append((page_id, url, path, offset, len(record), digest))
                offset += len(record)
            yield pd.DataFrame(rows, columns=["page_id", "url", "path", "offset", "length", "payload_digest"])
        if out is not None:
            out.close()

    return materialize(typed.mapInPandas(write, _INDEX), "warc_index")


def _parsed(member: bytes) -> tuple:
    head, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name].rpartition(":")[2].rstrip(">")) if name in fields else None
    payload, digest = body[: int(fields["Content-Length"])], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    text = payload.decode() if fields["WARC-Type"] == "response" else None
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], number("WARC-Payload-Length"), digest, fields["WARC-Type"], number("WARC-Refers-To"), text


def read_records(index: DataFrame, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records of the given index rows; revisits have no ``html`` of their own.

    The number of tasks follows from the bytes to read, not from the size of the index.
    A response whose payload doesn't match its digest is an error.
    """

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            batch = batch.sort_values(["path", "offset"])
            ends = batch["offset"] + batch["length"]
            apart = (batch["path"] != batch["path"].shift()) | (batch["offset"] - ends.shift() > GAP)
            part = batch["length"].cumsum() // READ_BYTES
            for _, run in batch.groupby([apart.cumsum(), part], sort=False):
                start = int(run["offset"].iloc[0])
                with store.open_input_file(run["path"].iloc[0]) as file:
                    data = file.read_at(int((run["offset"] + run["length"]).max()) - start, start)
                rows = [_parsed(data[o - start : o - start + n]) for o, n in zip(run["offset"], run["length"])]
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in _RECORD.split(", ")]).astype({"refers_to": "Int64"})

    places = index.select("path", "offset", "length")
    tasks = max(1, -(-(index.agg(F.sum("length")).first()[0] or 0) // task_bytes))
    return places.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset").mapInPandas(read, _RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record's payload and type."""
    folder = run_folder(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_records(index, folder).drop("html")
