"""Web archives (WARC): writing pages, normalising monolithic gzip archives, reading by offset.

Crawlers often gzip an archive as one stream, which can only be read from its
start.  The normaliser inflates such a stream once, writes every record as a
gzip member of its own and an index of offsets beside it; any record can then
be read alone.  Pages that repeat an earlier payload become revisit records.

Archives are reached through ``pyarrow.fs``, so ``folder`` may lie on any file
system that it knows (a shared mount, S3, GCS, HDFS with libhdfs).
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes after which a new archive is begun.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
GZIP = 31  # zlib's window setting for the gzip format

_WRITTEN = "page_id long, payload_digest string, archive string, position long"
_ARCHIVE = "archive string, records long"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _record(kind: str, page_id: int | None, url: str | None, digest: str, size: int, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record; ``size`` is that of the full payload, which a revisit leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": "1970-01-01T00:00:00Z"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http + payload + b"\r\n\r\n"


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record in a stream of inflated bytes; holds one record at a time."""
    held = bytearray()

    def fill(size: int) -> None:
        while len(held) < size:
            held.extend(next(chunks))

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0:
            more = next(chunks, None)
            if more is None:
                if held.strip():
                    raise ValueError("the archive ends within a record")
                return
            held.extend(more)
        fields = _fields(bytes(held[:end]))
        size = end + 4 + int(fields["Content-Length"])
        try:
            fill(size + 4)
        except StopIteration:
            raise ValueError("the archive ends within a record") from None
        yield fields, bytes(held[end + 4 : size])
        del held[: size + 4]


def _inflate(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip stream of one member or several."""
    member = zlib.decompressobj(GZIP)
    while block := stream.read(READ_BYTES):
        while block:
            if content := member.decompress(block):
                yield content
            block = member.unused_data
            if member.eof:
                member = zlib.decompressobj(GZIP)


def write_pages(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as response records into monolithic gzip archives below ``folder``.

    Returns where each page went.  The rows name the archives of the attempt
    that made them, so store them: each evaluation writes archives anew, and
    what a lost task had written is named by no row.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, stream, packer, held, position = "", None, None, 0, 0

        def finish() -> None:
            stream.write(packer.flush())
            stream.close()

        for batch in batches:
            digests, archives, positions = [], [], []
            for page_id, url, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                payload = (html or "").encode()
                if stream is None or held >= archive_bytes:
                    if stream is not None:
                        finish()
                    name, held, position = f"crawl-{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream, packer = system.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(3, wbits=GZIP)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                stream.write(packer.compress(_record("response", page_id, url, digest, len(payload), payload)))
                digests.append(digest)
                archives.append(name)
                positions.append(position)
                held, position = held + len(payload), position + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.string()), pa.array(archives, pa.string()), pa.array(positions, pa.int64())],
                ["page_id", "payload_digest", "archive", "position"],
            )
        if stream is not None:
            finish()

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(write, _WRITTEN)


def revisits(written: DataFrame) -> DataFrame:
    """For each written page ``refers_to``: the smallest page with the same payload, null for that page itself."""
    first = written.groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    own = F.col("page_id").eqNullSafe(F.col("first"))
    return written.join(first, "payload_digest").select("archive", "position", F.when(~own, F.col("first")).alias("refers_to"))


def normalise_archives(roles: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite monolithic archives record by record, with an index of offsets beside each.

    ``roles`` has one row per record: ``archive`` (in folder ``source``),
    ``position`` in it and ``refers_to``; records that refer to another are
    written as revisits without payload.  Returns the archives in ``target``;
    store the rows, as each evaluation writes anew.
    """

    def rewrite(key: tuple[pa.Scalar], own: pa.Table) -> pa.Table:
        own = own.sort_by("position")
        (read, source_root), (write, root) = _open(source), _open(target)
        write.create_dir(root, recursive=True)
        name, offset, lines = f"pages-{uuid.uuid4().hex}", 0, []
        with (
            read.open_input_stream(f"{source_root}/{key[0].as_py()}", compression=None) as stream,
            write.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as out,
        ):
            for (fields, block), refers_to in zip(parse_records(_inflate(stream)), own["refers_to"].to_pylist(), strict=True):
                payload = block[block.index(b"\r\n\r\n") + 4 :]
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                kind = "response" if refers_to is None else "revisit"
                record = _record(
                    kind, _page(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), digest, len(payload), b"" if refers_to is not None else payload, refers_to
                )
                packer = zlib.compressobj(6, wbits=GZIP)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                lines.append(json.dumps({"id": fields["WARC-Record-ID"], "type": kind, "offset": offset, "length": len(member)}))
                offset += len(member)
        with write.open_output_stream(f"{root}/{name}.index.jsonl", compression=None) as out:
            out.write("".join(line + "\n" for line in lines).encode())
        return pa.table({"archive": [name], "records": pa.array([len(lines)], pa.int64())})

    return roles.select("archive", "position", "refers_to").groupBy("archive").applyInArrow(rewrite, _ARCHIVE)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the normalised ``archives``, found through their indexes.

    ``payload_bytes`` and ``payload_digest`` describe the full payload also
    for revisits; those of responses are computed from what was read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{root}/{name}.index.jsonl", compression=None) as stream:
                    index = [json.loads(line) for line in stream.read().splitlines()]
                rows = []
                with system.open_input_file(f"{root}/{name}.warc.gz") as archive:
                    for entry in index:
                        archive.seek(entry["offset"])
                        record = zlib.decompress(archive.read(entry["length"]), wbits=GZIP)
                        head, _, block = record.partition(b"\r\n\r\n")
                        http, _, rest = block.partition(b"\r\n\r\n")
                        fields, payload = _fields(head), rest[:-4]
                        whole = fields["WARC-Type"] == "response"
                        rows.append({
                            "page_id": _page(fields["WARC-Record-ID"]),
                            "payload_bytes": len(payload) if whole else int(_fields(http)["Content-Length"]),
                            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else fields["WARC-Payload-Digest"][5:],
                            "record_type": fields["WARC-Type"],
                            "refers_to": _page(fields.get("WARC-Refers-To")),
                            "url": fields.get("WARC-Target-URI"),
                        })
                columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string()}
                yield from pa.Table.from_pylist(rows, pa.schema(columns)).to_batches(max_chunksize=10_000)

    return archives.select("archive").mapInArrow(read, _RECORD)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as archives below ``folder``, normalise them and read every record back.

    One row per page.  Null html is an empty payload; of equal payloads the
    smallest ``page_id`` is the response and the others revisit it; rows that
    repeat a page are responses both; no pages give no rows.
    """
    write_pages(pages, f"{folder}/crawl").write.parquet(f"{folder}/written")
    written = spark.read.schema(_WRITTEN).parquet(f"{folder}/written")
    # one task for each archive: the rows are few, but each stands for a record to be rewritten
    count = max(1, written.select("archive").distinct().count())
    normalise_archives(revisits(written).repartition(count, "archive"), f"{folder}/crawl", f"{folder}/pages").write.parquet(f"{folder}/archives")
    archives = spark.read.schema(_ARCHIVE).parquet(f"{folder}/archives")
    return read_archives(archives.repartition(count, "archive"), f"{folder}/pages")
