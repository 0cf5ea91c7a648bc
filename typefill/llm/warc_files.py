"""Writing and reading WARC 1.1 files, with one gzip member for each record."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typefill.execution import filesystem
from typefill.llm.shared_files import create_file, open_file
from typefill.llm.workers import MIB, map_batches

MAX_FILE_BYTES = 256 * MIB
PAGE_ID_FIELD = "WARC-Page-ID"

_MANIFEST = "manifest"
_BATCH_BYTES = 8 * MIB
# Maps record columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": PAGE_ID_FIELD,
    "stated_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
}
_RECORD_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _HEADER_COLUMNS), ("payload", pa.binary())]
)


def write_records(
    records: DataFrame, output_dir: str, max_file_bytes: int = MAX_FILE_BYTES
) -> None:
    """Write a column of serialised records to a new directory, rolling files at `max_file_bytes`.

    Tasks stream to uniquely named files, and Spark commits a manifest of those files. Orphan files
    from failed or duplicate task attempts are not in the manifest and are never read.
    """
    output_dir = filesystem.qualify_path(records.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (record.as_buffer() for batch in batches for record in batch[0])
        for first_record in pending:
            name = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            n_bytes = 0
            with create_file(f"{output_dir}/{name}") as file:
                for record in chain([first_record], pending):
                    n_records += 1
                    n_bytes += file.write(
                        gzip.compress(record, compresslevel=4, mtime=0)
                    )
                    if n_bytes >= max_file_bytes:
                        break
            yield pa.record_batch(
                {"file": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    manifest = map_batches(
        records, write_partition, "file string, n_records long, n_bytes long"
    )
    manifest.write.parquet(f"{output_dir}/{_MANIFEST}")


def _list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    if filesystem.exists(spark, f"{input_dir}/{_MANIFEST}"):
        if not filesystem.is_committed(spark, f"{input_dir}/{_MANIFEST}"):
            raise ValueError(f"The job that wrote {input_dir} did not finish.")
        manifest = spark.read.schema("file string").parquet(f"{input_dir}/{_MANIFEST}")
        return manifest.select(
            F.concat(F.lit(f"{filesystem.qualify_path(spark, input_dir)}/"), "file")
        )
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(input_dir).select("path")


def _parse_records(stream: io.BufferedIOBase, path: str) -> Iterator[dict]:
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} holds something else where a record should begin."
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"{path} has a record that is cut short.")
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        header = {
            column: fields.get(name.lower()) for column, name in _HEADER_COLUMNS.items()
        }
        yield header | {"payload": block}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch[0].to_pylist()):
        records, n_bytes = [], 0
        with open_file(path) as file:
            stream = (
                pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file
            )
            for record in _parse_records(io.BufferedReader(stream, MIB), path):
                records.append(record)
                n_bytes += len(record["payload"]) + 1024
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read records from the output of `write_records` or from any directory of WARC files.

    Files are streamed, one per task. A corrupt file raises an error. `payload` has no HTTP header.
    """
    files = _list_files(spark, input_dir)
    schema = ", ".join(
        [*(f"{name} string" for name in _HEADER_COLUMNS), "payload binary"]
    )
    records = map_batches(files.repartition(max(files.count(), 1)), _read, schema)
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))
