"""WARC archives written and read by Spark, in chunks.

A payload goes through as rows of (record, chunk number, bytes), none larger than
``CHUNK`` bytes.  In the archive each chunk is a record of its own: the first a
response, the others its continuations, as the format has it for segmented records.
So neither side ever needs a whole large payload in one piece, and a reader carries
the digest from chunk to chunk.

Archives are compressed.  They are written through Spark's text writer, which puts bytes
down as they are, so they can lie on any file system that Spark knows, and unpacked as a
stream while they are read.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from io import BufferedReader, BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, written
from kestrel.session import scratch_dir, ship_library

CHUNK = 1 << 20
ARCHIVE = 32 << 20
#: Bytes of a header, more than most have.
HEADER = 600
LEAST_SHARED = 1000
DATE = "2000-01-01T00:00:00Z"
#: How a revisit says that only its payload equals that of the record it names.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = ("record string, page_id bigint, record_type string, refers_to bigint, chunk int, last boolean, "
          "payload_bytes bigint, digest string, data binary")


def warc_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 chunk_bytes: int = CHUNK, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Chunk rows of the records for ``pages``: header (without its length), data.

    Of pages with equal payloads of at least ``least_shared`` bytes, those with the
    largest page_id are responses and the others revisit it, with no payload; a page
    without an id is always a response.  Null payloads are empty.
    """
    def urn(*parts: Column) -> Column:
        """The id of a record, or null if it has no parts to make one of."""
        return F.concat(F.lit("<urn:uuid:"), uuid(*parts), F.lit(">"))

    def uuid(*parts: Column) -> Column:
        return F.regexp_replace(F.md5(F.concat_ws(" ", *parts)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")

    rows = pages.select(F.monotonically_increasing_id().alias("row"), F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload")) \
        .withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")})
    # Only payloads that occur twice; the join keeps all rows of a common one apart.
    shared = written(rows.where(F.col("bytes") >= least_shared).groupBy("digest", "bytes")
                     .agg(F.max("page_id").alias("first"), F.max_by("row", "page_id").alias("first_row"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "payloads")
    typed = (rows.join(shared, ["digest", "bytes"], "left")
             .withColumn("refers_to", F.when(F.col("page_id") < F.col("first"), F.col("first")))
             .withColumn("record", uuid(F.col("row").cast("string"), F.col("digest"))))
    revisit = F.col("refers_to").isNotNull()
    last = F.when(revisit, F.lit(0)).otherwise(F.greatest(F.ceil(F.col("bytes") / chunk_bytes) - 1, F.lit(0))).cast("int")
    chunks = typed.withColumn("last", last).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("last"))))
    line = F.lit("\r\n")

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, line), F.lit(""))

    first, many = F.col("chunk") == 0, F.col("last") > 0
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").when(first, "response").otherwise("continuation")),
        field("WARC-Record-ID", F.when(first, F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">")))
              .otherwise(urn(F.col("record"), F.col("chunk").cast("string")))),
        field("WARC-Date", F.lit(DATE)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        field("WARC-Payload-Digest", F.when(first & (revisit | ~many), F.concat(F.lit("sha1:"), F.col("digest")))),
        field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        field("WARC-Refers-To", F.when(revisit, urn(F.col("first_row").cast("string"), F.col("digest")))),
        field("Refers-To-Page-ID", F.col("refers_to").cast("string")),
        field("WARC-Segment-Number", F.when(many, (F.col("chunk") + 1).cast("string"))),
        field("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">")))),
        field("WARC-Segment-Total-Length", F.when(many & (F.col("chunk") == F.col("last")), F.col("bytes").cast("string"))),
        field("Page-ID", F.col("page_id").cast("string")),
        field("Payload-Length", F.when(revisit, F.col("bytes").cast("string"))))
    data = F.when(revisit, F.lit(b"")).otherwise(F.substring("payload", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes)))
    return chunks.select("record", "chunk", header.alias("header"), data.alias("data"))


def write_archives(records: DataFrame, folder: str, total_bytes: int, archive_bytes: int = ARCHIVE) -> None:
    """Write chunk rows to archives of about ``archive_bytes`` each in the new ``folder``."""
    archives = max(1, -(-total_bytes // archive_bytes))
    whole = F.concat(F.col("header").cast("binary"), F.lit(b"Content-Length: "),
                     F.octet_length("data").cast("string").cast("binary"), F.lit(b"\r\n\r\n"),
                     F.col("data"), F.lit(b"\r\n\r"))
    records.repartition(archives, "record", "chunk").select(whole.cast("string").alias("value")) \
        .write.option("lineSep", "\n").text(folder, compression="gzip")


def _parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header, block) of each record, unpacked one after the other."""
    with BufferedReader(gzip.GzipFile(fileobj=BytesIO(archive)), 1 << 16) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record begins with {line[:40]!r}")
            header = {}
            while line := stream.readline().decode().rstrip("\r\n"):
                name, value = line.split(": ", 1)
                header[name] = value
            block = stream.read(int(header["Content-Length"]))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {header['WARC-Record-ID']} is cut off")
            yield header, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of the archives in ``folder``.

    A payload in one chunk has its digest and length there and leaves no data to move;
    of larger ones each chunk carries its bytes.
    """
    ship_library(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (x for b in batches for x in b.column(0)):
            rows, held = [], 0
            for header, block in _parse(archive.as_py()):
                number = int(header.get("WARC-Segment-Number", 0))
                ends = number == 0 or "WARC-Segment-Total-Length" in header
                revisit = header["WARC-Type"] == "revisit"
                origin = header.get("WARC-Segment-Origin-ID", header["WARC-Record-ID"])
                digest = None if number else header["WARC-Payload-Digest"].removeprefix("sha1:") if revisit \
                    else hashlib.sha1(block).hexdigest()
                page, refers = header.get("Page-ID"), header.get("Refers-To-Page-ID")
                rows.append((origin, page and int(page), "revisit" if revisit else "response", refers and int(refers),
                             max(number - 1, 0), ends, int(header["Payload-Length"]) if revisit else len(block), digest,
                             block if number else None))
                held += len(block) if number else 0
                if held > CHUNK or len(rows) >= 5000:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content") \
        .mapInArrow(parse, CHUNKS)


TYPES = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary())
NAMES = [x.split()[0] for x in CHUNKS.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), TYPES, strict=True)], names=NAMES)


def whole_records(chunks: DataFrame) -> DataFrame:
    """One row for each record of a chunk table: page_id, payload_bytes, payload_digest,
    record_type, refers_to.

    The chunks of a record come to one task in order; it keeps one running digest and
    never more than a batch of chunks.  A missing chunk raises an error.
    """
    ship_library(chunks.sparkSession)
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    done = chunks.where("digest is not null").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected, size, digest = 0, 0, hashlib.sha1()
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] != expected:
                    raise ValueError(f"chunk {expected} of record {row['record']} is missing")
                digest.update(row["data"])
                size, expected = size + len(row["data"]), expected + 1
                if row["last"]:
                    yield pa.RecordBatch.from_pylist([{
                        "page_id": row["page_id"], "payload_bytes": size, "payload_digest": digest.hexdigest(),
                        "record_type": row["record_type"], "refers_to": row["refers_to"]}],
                        schema=pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                                          ("record_type", pa.string()), ("refers_to", pa.int64())]))
                    expected, size, digest = 0, 0, hashlib.sha1()
        if expected:
            raise ValueError("the last chunk of a record is missing")

    joined = chunks.where("digest is null").repartition("record").sortWithinPartitions("record", "chunk").mapInArrow(join, schema)
    return done.unionByName(joined)


def archive_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to archives, read them back and report their records."""
    pages = read_table(spark, base_dir, "pages")
    folder = scratch_dir(spark, "archives")
    total = pages.agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + HEADER)).first()[0] or 0
    write_archives(warc_records(pages), folder, total)
    return whole_records(written(read_archives(spark, folder), "chunks"))
