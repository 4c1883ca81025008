"""Web archives packaged in ZIP files: written per task, read by ranges.

A package holds ``archive/data.warc.gz``, one gzip member per record, and
``indexes/index.jsonl``, which tells where each record lies.  The reader finds
both through the ZIP directory, also in ZIP64 form, and then reads single
records from the package; nothing is unpacked.  Paths may lie in any store that
pyarrow opens.
"""

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.storage import stored
from prodtrack.llm.text import narrow
from prodtrack.session import ship_package

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 256 << 20
SLICE_BYTES = 4 << 20


# --- ZIP ---------------------------------------------------------------------

def members(file) -> dict[str, tuple[int, int]]:
    """Start and size of every stored (uncompressed) member of an open ZIP file."""
    size = file.size()

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, at = struct.unpack("<12xII", tail[end:end + 20])
    locator = tail[end - 20:end] if end >= 20 else b""
    if locator.startswith(b"PK\x06\x07"):
        length, at = struct.unpack("<40xQQ", read(struct.unpack("<8xQ", locator[:16])[0], 56))
    directory, found, i = read(at, length), {}, 0
    while i < len(directory):
        method, packed, full, name_n, extra_n, note_n, start = struct.unpack("<10xH8xIIHHH8xI", directory[i:i + 46])
        name = directory[i + 46:i + 46 + name_n].decode()
        extra = directory[i + 46 + name_n:i + 46 + name_n + extra_n]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                full, packed, start = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, start))
            extra = extra[4 + n:]
        if method == 0:
            found[name] = (start, packed)
        i += 46 + name_n + extra_n + note_n
    # The data begin behind the local header, whose lengths may differ from the directory's.
    wanted = {n: found[n] for n in (DATA, INDEX) if n in found} or found
    return {n: (start + 30 + sum(struct.unpack("<HH", read(start + 26, 4))), packed) for n, (start, packed) in wanted.items()}


# --- WARC --------------------------------------------------------------------

def record(page: dict, payload: bytes, date: str) -> bytes:
    """One WARC record.  A revisit has the HTTP header of the page but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    url = "".join(c if c.isprintable() else "%20" for c in page["url"] or "urn:unknown")
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id'] or 0}>",
            "WARC-Date": date, "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
    if revisit:
        head |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Type, references, length and digest of a record's payload; a response's are taken from the payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
    number = {k: int(fields[k].strip("<>").rpartition(":")[2]) for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    response = fields["WARC-Type"] == "response"
    return {"page_id": number["WARC-Record-ID"], "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number.get("WARC-Refers-To"), "payload_bytes": len(payload) if response else declared,
            "payload_digest": hashlib.sha256(payload).hexdigest() if response else fields["WARC-Payload-Digest"].partition(":")[2],
            "payload": payload if response else None}


# --- Spark -------------------------------------------------------------------

def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, url, html and ``refers_to``: the lowest page_id with the same long payload, if another."""
    pages = narrow(pages, "page_id", "url", "html")
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    long = pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.sha2(payload, 256).alias("digest"))
    first = long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = long.join(first, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    return pages.join(later, "page_id", "left")


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write marked pages to packages under ``folder``; returns their ``path``.

    Each attempt of a task writes files of its own, and only the paths of the
    attempt that counts are returned.  A package is closed at about 256 MB.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for i in range(0, b.num_rows, 256) for r in b.slice(i, 256).to_pylist())
        page = next(rows, None)
        while page is not None:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            store, place = fs.FileSystem.from_uri(path)
            store.create_dir(place.rpartition("/")[0])
            with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w") as package:
                at, index = 0, []
                with package.open(DATA, "w", force_zip64=True) as data:
                    while page is not None and at < PACKAGE_BYTES:
                        packed = gzip.compress(record(page, (page["html"] or "").encode(), date), 5, mtime=0)
                        data.write(packed)
                        index.append(json.dumps({"url": page["url"], "offset": at, "length": len(packed)}))
                        at += len(packed)
                        page = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(pages.mapInArrow(run, "path string"), "packages")


def read_packages(paths: DataFrame) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    The index of each package is cut into slices of a few megabytes, which are
    dealt out and read by range.  The payload of a revisit is null.
    """
    ship_package(paths.sparkSession)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as file:
                found = members(file)
                file.seek(found[INDEX][0])
                lines = [json.loads(x) for x in file.read(found[INDEX][1]).splitlines()]
            slices: dict[int, list] = {}
            for x in lines:
                slices.setdefault(x["offset"] // SLICE_BYTES, []).append((found[DATA][0] + x["offset"], x["length"]))
            yield pd.DataFrame({"path": path, "at": [s[0][0] for s in slices.values()],
                                "lengths": [[n for _, n in s] for s in slices.values()]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, at, lengths in zip(b["path"], b["at"], b["lengths"]):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    file.seek(at)
                    yield pd.DataFrame([parse(gzip.decompress(file.read(int(n)))) for n in lengths]).astype({"refers_to": "Int64"})

    # A row is small but stands for megabytes, so the number of tasks is set here
    # and not left to be merged by row size.
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (paths.mapInPandas(locate, "path string, at long, lengths array<int>").repartition(tasks, "path", "at")
            .mapInPandas(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                               "payload_digest string, payload binary"))
