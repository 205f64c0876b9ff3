"""WARC archives of web pages, written with an index and read by byte ranges.

Each writing task stores its pages as one archive of gzip members, a member per
record, and returns an index row per record: file, offset, length, URL and
payload digest. Readers select records in the index first. The selected records
are then dealt out by stretches of their files and sorted, and neighbours are
fetched with one read.

Pages with equal payloads are stored once: the one with the largest ``page_id``
is a response record, the others are revisit records that name it.

Results: a null payload is stored as an empty one, a null URL leaves out the
record's URL; rows that share the largest ``page_id`` of a payload are all
responses; a null ``page_id`` ranks lowest. Folders are paths or URIs that pyarrow
can open on every executor.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.llm.staging import staged

INDEX_SCHEMA = ("page_id bigint, url string, file string, offset bigint, length bigint, "
                "payload_digest string, record_type string")
RECORD_SCHEMA = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
                 "payload_digest string, payload binary")
HEAD_END = b"\r\n\r\n"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the HTTP head but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + HEAD_END
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.insert(4, "WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + HEAD_END + block + HEAD_END


def parse_record(record: bytes) -> tuple[int | None, int, str, bytes | None]:
    """The page a revisit refers to, the payload's full size and digest, and the payload of a response."""
    head, _, block = record.partition(HEAD_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(HEAD_END)
    if fields["WARC-Type"] == "response":
        return None, len(payload), hashlib.sha1(payload).hexdigest(), payload
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    return int(fields["WARC-Refers-To"][10:-1]), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), None


def write_archives(pages: DataFrame, folder: str, least_shared: int = 1000) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the stored index.

    Payloads of fewer than ``least_shared`` bytes are always stored in full. A retried task
    writes a file of its own, and the index names only files of tasks that ended well.
    """
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("payload_digest", F.sha1("html"))
    shared = (rows.where(F.octet_length("html") >= least_shared).groupBy("payload_digest")
                  .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    planned = (rows.join(staged(shared, "shared-payloads"), "payload_digest", "left")
                   .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")))
                   .select("page_id", "url", "html", "payload_digest", "refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        at = 0
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    member = gzip.compress(warc_record(page_id, url, html.encode(), digest, refers_to), 5, mtime=0)
                    out.write(member)
                    index.append((page_id, url, name, at, len(member), digest, "response" if refers_to is None else "revisit"))
                    at += len(member)
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), INDEX_TYPES)], INDEX_NAMES)

    return staged(planned.mapInArrow(write, INDEX_SCHEMA), "warc-index")


INDEX_NAMES = ["page_id", "url", "file", "offset", "length", "payload_digest", "record_type"]
INDEX_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
RECORD_NAMES = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
RECORD_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]


def read_records(selected: DataFrame, folder: str, stretch: int = 4 << 20, gap: int = 64 << 10) -> DataFrame:
    """The records that ``selected`` rows of an index point at, with their payloads.

    A read covers neighbouring records up to ``gap`` bytes apart, within ``stretch`` bytes of a file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            waiting: list[dict] = []
            for row in [*batch.to_pylist(), None]:
                if waiting and (row is None or (row["file"], row["part"]) != (waiting[-1]["file"], waiting[-1]["part"])
                                or row["offset"] > waiting[-1]["offset"] + waiting[-1]["length"] + gap):
                    first, end = waiting[0]["offset"], waiting[-1]["offset"] + waiting[-1]["length"]
                    with files.open_input_file(f"{base}/{waiting[0]['file']}") as source:
                        data = memoryview(source.read_at(end - first, first))
                    records = []
                    for r in waiting:
                        at = r["offset"] - first
                        refers_to, size, digest, payload = parse_record(gzip.decompress(data[at:at + r["length"]]))
                        records.append((r["page_id"], r["url"], r["record_type"], refers_to, size, digest, payload))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*records), RECORD_TYPES)], RECORD_NAMES)
                    waiting = []
                if row is not None:
                    waiting.append(row)

    part = F.floor(F.col("offset") / stretch).alias("part")
    wanted = selected.select("page_id", "url", "record_type", "file", "offset", "length", part)
    return (wanted.repartition("file", "part").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA))
