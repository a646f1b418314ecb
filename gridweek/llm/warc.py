"""A deterministic, sharded WARC writer. Output is independent of partitioning, task retries and wall-clock time."""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from gridweek.llm.support.frames import StagingArea, deduplicate_by_id
from gridweek.llm.support.ordering import (
    MAX_RANGES,
    compute_balanced_ranges,
    lookup_range,
)
from gridweek.llm.support.ragged import ddl_to_arrow_schema, iter_chunks
from gridweek.llm.warc_records import RECORD_SCHEMA, format_record, parse_records
from gridweek.storage.paths import Location
from gridweek.storage.versions import (
    Version,
    begin_version,
    commit_version,
    get_current_version,
)

_MANIFEST_SCHEMA = "file string, shard int, n_records long, n_bytes long, sha256 string, first_url string, last_url string"
_HEADER_BYTES = 500
_RECORDS_PER_BATCH = 128


@dataclass(frozen=True)
class WarcLayout:
    """Sharding and file size settings for an archive.

    A shard is a URL range of about ``shard_bytes`` before compression, written by a single task.
    Files roll over before exceeding ``max_file_bytes``; only a single oversized record can exceed the limit.
    Payloads under ``min_revisit_bytes`` are never deduplicated. Every record is dated ``crawl_date``.
    """

    shard_bytes: int = 1 << 30
    min_shards: int = 32
    max_file_bytes: int = 100 << 20
    min_revisit_bytes: int = 0
    crawl_date: str = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class WarcArchive:
    """A committed set of ``.warc.gz`` files, with a gzip member per record, and the manifest that lists them."""

    version: Version

    @classmethod
    def write(
        cls, pages: DataFrame, path: str, layout: WarcLayout = WarcLayout()
    ) -> Self:
        """Write one record per page from ``page_id``, ``url`` and ``html``, sorted by URL and id.

        Among pages with the same payload, the largest id becomes the response record and the rest become revisit
        records. Tasks write to a temporary file and rename it when done; retries produce identical bytes. The
        archive becomes visible when its manifest is committed, and files not in the manifest are never read.

        Null ``html`` becomes an empty payload, payloads are never truncated, and a missing URL becomes
        ``urn:page:<id>``. Rows with a null id are dropped and the rest are deduplicated by id. Other columns are
        ignored, and empty input commits an archive with no files.
        """
        spark = pages.sparkSession
        payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
        pages = deduplicate_by_id(pages, "page_id").select(
            make_valid_utf8("url").alias("url"), "page_id", payload
        )
        version = Version(
            begin_version(Location(spark, path)), {"crawl_date": layout.crawl_date}
        )
        with StagingArea(spark, "warc") as staging:
            digest = unhex(sha2("payload", 256)).alias("digest")
            index_df = staging.stage(
                pages.select("url", "page_id", length("payload").alias("size"), digest)
            )
            n_shards, shard_col = _plan_shards(index_df, layout, staging)
            # Union the revisit markers with the pages instead of joining them, so payloads are shuffled only once.
            records_df = (
                pages.unionByName(
                    _find_revisits(index_df, layout, staging), allowMissingColumns=True
                )
                .withColumn("shard", shard_col)
                .repartitionById(n_shards, "shard")
                .groupBy("shard", "url", "page_id")
                .agg(
                    F.max("payload").alias("payload"),
                    F.max("original").alias("original"),
                )
                .sortWithinPartitions("shard", "url", "page_id")
            )
            writer = _ShardWriter(
                version.folder.uri, layout, ddl_to_arrow_schema(_MANIFEST_SCHEMA)
            )
            version.write_table(
                "files", records_df.mapInArrow(writer.write, _MANIFEST_SCHEMA)
            )
        commit_version(version.folder, version.manifest)
        return cls(version)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        version = get_current_version(Location(spark, folder))
        if version is None:
            raise FileNotFoundError(f"No archive was committed in {folder}")
        return cls(version)

    def files(self) -> DataFrame:
        """Return the manifest: one row per file with its shard, record and byte counts, checksum and URL range."""
        return self.version.read_table("files")

    def read(self) -> DataFrame:
        """Stream all records and verify their digests. Revisits have the payload size and digest but no payload."""
        folder = self.version.folder.uri
        schema = ddl_to_arrow_schema(RECORD_SCHEMA)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(folder)
            for name in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                with file_system.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as raw, gzip.open(raw) as stream:
                    for records in batched(parse_records(stream), _RECORDS_PER_BATCH):
                        yield pa.record_batch(list(zip(*records)), schema=schema)

        files_df = self.files().select("file")
        return files_df.repartition(max(files_df.count(), 1)).mapInArrow(
            read_files, RECORD_SCHEMA
        )


def _find_revisits(
    index_df: DataFrame, layout: WarcLayout, staging: StagingArea
) -> DataFrame:
    eligible_df = index_df.where(col("size") >= layout.min_revisit_bytes)
    original = F.max(struct("page_id", "url")).alias("original")
    digest_groups_df = eligible_df.groupBy("digest").agg(
        original, count("*").alias("n")
    )
    duplicates_df = eligible_df.join(
        staging.stage(digest_groups_df.where("n > 1")), "digest"
    )
    return duplicates_df.where("page_id != original.page_id").select(
        "url", "page_id", "original"
    )


def _plan_shards(
    index_df: DataFrame, layout: WarcLayout, staging: StagingArea
) -> tuple[int, Column]:
    """Return the shard count and a column with each page's shard id.

    The shard id is also the partition id, since hash partitioning would assign several shards to some tasks.
    """
    keys_df = index_df.select(
        "url", "page_id", (col("size").cast("long") + _HEADER_BYTES).alias("weight")
    )
    required_shards = math.ceil(
        (keys_df.agg(F.sum("weight")).first()[0] or 0) / layout.shard_bytes
    )
    n_shards = min(max(required_shards, layout.min_shards), MAX_RANGES)
    return n_shards, lookup_range(
        compute_balanced_ranges(keys_df, ["url", "page_id"], n_shards, staging),
        "url",
        "page_id",
    )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    layout: WarcLayout
    schema: pa.Schema

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        for shard, pages in groupby(rows, itemgetter("shard")):
            for file_index, members in groupby(self._rolled(pages), itemgetter(0)):
                entry = self._write_file(
                    f"pages-{shard:05d}-{file_index:05d}.warc.gz", members
                )
                yield pa.RecordBatch.from_pylist(
                    [entry | {"shard": shard}], self.schema
                )

    def _rolled(self, pages: Iterable[dict]) -> Iterator[tuple[int, str, bytes]]:
        """Yield each page's file index, URL and compressed record, rolling over to a new file at the size limit."""
        file_index = file_bytes = 0
        for page in pages:
            record = format_record(
                page["page_id"],
                page["url"],
                page["payload"],
                self.layout.crawl_date,
                page["original"],
            )
            member = gzip.compress(record, compresslevel=6, mtime=0)
            if file_bytes and file_bytes + len(member) > self.layout.max_file_bytes:
                file_index, file_bytes = file_index + 1, 0
            file_bytes += len(member)
            yield file_index, page["url"], member

    def _write_file(self, name: str, members: Iterable[tuple[int, str, bytes]]) -> dict:
        file_system, root = FileSystem.from_uri(self.folder)
        temp_path = f"{root}/_{name}.{uuid.uuid4().hex}.open"
        entry = {"file": name, "n_records": 0, "n_bytes": 0}
        checksum = hashlib.sha256()
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for _, url, member in members:
                stream.write(member)
                checksum.update(member)
                entry.setdefault("first_url", url)
                entry.update(
                    n_records=entry["n_records"] + 1,
                    n_bytes=entry["n_bytes"] + len(member),
                    last_url=url,
                )
        file_system.move(temp_path, f"{root}/{name}")
        return entry | {"sha256": checksum.hexdigest()}
