"""Read and write WARC archives as a table keyed by ``(record_id, chunk_no)``.

A record can exceed a task's memory or Spark's maximum value size, so payloads are streamed
between Spark and the files in chunks. Each chunk read includes the cumulative size and digest of
its record's payload. The last chunk therefore describes the full record, and payloads can be
validated or compared without being reassembled.

Tasks stream the files through Arrow file systems: local or mounted folders, HDFS, S3 and GCS.
"""

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter

from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    first,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)

from obsflow.llm.batches import map_rows
from obsflow.llm.frames import byte_chunks, materialize, text_bytes, workspace
from obsflow.llm.warc_format import Header, decode_records, encode_record
from obsflow.operators.reuse import PersistFn
from obsflow.operators.skew import salted_join
from obsflow.sources import files

_CHUNKS = (
    "archive string, record_id string, record_type string, page_id long, url string, "
    "refers_to string, stated_bytes long, stated_digest string, chunk_no long, is_last boolean, "
    "bytes_so_far long, digest_so_far string, data binary"
)


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _encode_records(chunks: Iterator[tuple], date: str) -> Iterator[Iterator[bytes]]:
    for (*fields, sha1), record_chunks in groupby(
        chunks, itemgetter(slice(len(Header._fields)))
    ):
        header = Header(*fields, b32encode(bytes.fromhex(sha1)).decode())
        yield encode_record(header, date, map(itemgetter(-1), record_chunks))


def _write_partition(
    chunks: Iterator[tuple], folder: str, date: str, archive_bytes: int
) -> Iterator[tuple]:
    """Write archives to hidden temp files and rename them, so task retries replace whole files."""
    (file_system, root), task_context = _resolve_path(folder), TaskContext.get()
    records = _encode_records(chunks, date)
    for archive_index, first_record in zip(count(), records):
        name = f"part-{task_context.partitionId():06d}-{archive_index:03d}.warc.gz"
        temp_path = f"{root}/.{name}.{task_context.taskAttemptId()}"
        n_records = 0
        n_bytes = 0
        try:
            with file_system.open_output_stream(
                temp_path, None, buffer_size=2**20
            ) as stream:
                for record in chain([first_record], records):
                    n_records, n_bytes = n_records + 1, n_bytes + sum(
                        map(stream.write, record)
                    )
                    if n_bytes >= archive_bytes:
                        break
            file_system.move(temp_path, f"{root}/{name}")
        finally:
            if file_system.get_file_info(temp_path).type == FileType.File:
                file_system.delete_file(temp_path)
        yield f"{folder}/{name}", n_records, n_bytes


def _record_id(page_col: str, copy_no: Column) -> Column:
    """Build a deterministic, name-based UUID so that referencing records can recompute the ID."""
    md5 = F.md5(
        to_json(struct("content", col(page_col).alias("page"), copy_no.alias("copy")))
    )
    return regexp_replace(
        md5, "^(.{8})(.{4}).(.{3}).(.{3})(.*)$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record_columns(record_type: str, refers_to: Column) -> list[Column]:
    return [
        _record_id("page", col("copy")).alias("record_id"),
        lit(record_type).alias("record_type"),
        col("page.page_id"),
        make_valid_utf8("page.url").alias("url"),
        refers_to.cast("string").alias("refers_to"),
        col("content.size"),
        col("content.sha1"),
    ]


def _build_response_chunks(
    pages: DataFrame, is_small: Column, chunk_bytes: int
) -> DataFrame:
    """Build one chunked response record per distinct payload, or per row for small payloads.

    Duplicates are combined map-side, before the shuffle.
    """
    groups = pages.groupBy("content", when(is_small, col("page")).alias("own")).agg(
        F.max("page").alias("page"),
        first("payload").alias("payload"),
        F.count("*").alias("n_rows"),
    )
    copies = sequence(lit(1), when(is_small, col("n_rows")).otherwise(1))
    records = groups.sortWithinPartitions("content", "own").withColumn(
        "copy", explode(copies)
    )
    chunks = posexplode(byte_chunks(col("payload"), chunk_bytes)).alias(
        "chunk_no", "data"
    )
    return records.select(*_record_columns("response", lit(None)), chunks)


def _build_revisit_chunks(pages: DataFrame, persist: PersistFn) -> DataFrame:
    """Build a revisit record for each row that duplicates a response, without shuffling payloads."""
    page_counts = persist(pages.groupBy("content", "page").count())
    originals = page_counts.groupBy("content").agg(
        F.max("page").alias("original"),
        F.count("*").alias("n_rows"),
        F.sum("count").alias("total"),
    )
    records = (
        salted_join(page_counts, persist(originals.filter("total > 1")), "content")
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .filter("copy > 1 OR page != original")
        .select(*_record_columns("revisit", _record_id("original", lit(1))))
    )
    empty_chunk = {"chunk_no": lit(0), "data": lit(b"")}
    return (
        records.repartition("record_id")
        .sortWithinPartitions("record_id")
        .withColumns(empty_chunk)
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = 2**16,
    archive_bytes: int = 2**27,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    ID becomes the response record and the rest become revisit records. The folder must be new or
    empty. Each archive is committed atomically and rolls over once it reaches ``archive_bytes``.

    Null pages are written as empty payloads, and large pages are written in chunks. Null IDs sort
    lowest, and ties are broken by the largest URL. Duplicate rows each get their own record. Empty
    URLs are read back as null, and spaces and control characters in URLs are percent-encoded.
    Empty input produces no archives.
    """
    spark = pages.sparkSession
    payload = text_bytes("html")
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    # WARC headers use SHA-1, but it is vulnerable to collisions, so deduplicate on SHA-256.
    digests = sha2(payload, 256).alias("sha256"), F.sha1(payload).alias("sha1")
    hashed_pages = pages.select(
        struct(*digests, length(payload).cast("long").alias("size")).alias("content"),
        struct(col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
    )
    write_partition = partial(
        _write_partition,
        folder=files.qualified_uri(spark, folder),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    is_small = col("content.size") < min_revisit_bytes
    with workspace(spark, "warc") as persist:
        revisits = _build_revisit_chunks(hashed_pages.filter(~is_small), persist)
        chunks = _build_response_chunks(
            hashed_pages, is_small, chunk_bytes
        ).unionByName(revisits)
        archives = map_rows(
            chunks, write_partition, "archive string, n_records long, n_bytes long"
        )
        return materialize(archives, "archive-list")


def _read_archives(paths: Iterator[tuple], chunk_bytes: int) -> Iterator[tuple]:
    for (uri,) in paths:
        file_system, path = _resolve_path(uri)
        with io.BufferedReader(file_system.open_input_stream(path, None), 2**20) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw, mode="rb") if path.endswith(".gz") else raw
            )
            try:
                yield from (
                    (uri, *chunk) for chunk in decode_records(stream, chunk_bytes)
                )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{uri} is damaged: {error}") from error


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = 2**16
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder into a DataFrame of chunks.

    Each row contains its record's header fields, ``chunk_no``, ``is_last``, ``bytes_so_far``,
    ``digest_so_far`` (base32 SHA-1) and at most ``chunk_bytes`` of ``data``. An empty payload
    yields one empty chunk. Payloads are not decoded, and a corrupt archive fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be positive")
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    paths = spark.read.load(folder, "binaryFile", **options).select(
        "_metadata.file_path"
    )
    return map_rows(paths, partial(_read_archives, chunk_bytes=chunk_bytes), _CHUNKS)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its computed ``payload_bytes`` and ``payload_digest``.

    Revisit records take both values, plus ``original_page_id``, from the record they reference;
    all three are null if that record is missing. ``intact`` indicates whether the computed digest
    matches the one in the header.
    """
    spark = chunks.sparkSession
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_exprs = ["bytes_so_far AS payload_bytes", "digest_so_far AS payload_digest"]
    header_cols = ["archive", *Header._fields]
    with workspace(spark, "warc-records") as persist:
        records = persist(
            chunks.filter("is_last").selectExpr(*header_cols, *payload_exprs)
        )
        revisits = records.filter(is_revisit).select(*header_cols)
        non_revisits = records.filter(~is_revisit)
        originals = non_revisits.selectExpr(
            "record_id AS refers_to",
            "payload_bytes",
            "payload_digest",
            "page_id AS original_page_id",
        ).join(
            revisits.groupBy("refers_to").agg(F.count("*").alias("n_rows")), "refers_to"
        )
        resolved = salted_join(
            revisits,
            persist(originals.dropDuplicates(["refers_to"])),
            "refers_to",
            "left",
        )
        all_records = non_revisits.unionByName(
            resolved.drop("n_rows"), allowMissingColumns=True
        )
        is_intact = col("payload_digest") == col("stated_digest")
        return materialize(all_records.withColumn("intact", is_intact), "records")
