"""Web pages in WARC files, found again through a two-level index of captures.

Tasks write pages as compressed records, a file for each task or gigabyte. The
index lists every capture by a key that starts with the reversed host of its
URL, so that pages of one site lie together. Sorted keys are cut into
compressed blocks; a sparse directory at the end of each index file names the
first key of each block. A search finds the file, then the block, by binary
search, reads that block's range alone, and with what it says the record's range.

Files are written under names of their own, and an index only names those of
tasks that succeeded, so a repeated task leaves no double captures.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.batching import use_small_batches
from ledgerloom.llm.rows import repeat_number, row_key
from ledgerloom.llm.warc_records import read_record, write_record
from ledgerloom.operators.shipping import ship_by_value
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table

LEAST_REVISIT_BYTES = 1000  # a smaller payload is cheaper to store again than to look up
FILE_BYTES = 1 << 30
CAPTURES_A_BLOCK = 3000
READ_STRETCH = 64 << 20  # bytes of one file that a task reads in order


def site_key(url: str = "url") -> Column:
    """A URL with its host reversed, as in ``com,example,www)/path?query``; without port, user and fragment."""
    address = F.coalesce(F.col(url), F.lit(""))
    parts = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)(?::\d*)?([^#]*).*$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(address, parts, 1)), r"\.")), ",")
    key = F.when(address.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(address, parts, 2))).otherwise(address)
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def capture_key(url: str = "url", page_id: str = "page_id") -> Column:
    """The key of one capture: its site key, then its page number in a form that sorts as text."""
    number = F.expr(f"lpad(CAST(CAST({page_id} AS DECIMAL(20, 0)) + 9223372036854775808 AS STRING), 20, '0')")
    return F.concat(site_key(url), F.lit(" "), F.coalesce(number, F.lit("-" * 20)))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with ``keep_id``, the page that holds an equal payload for all, and whether each is a ``revisit``.

    Payloads of at least :data:`LEAST_REVISIT_BYTES` are stored once, with the largest ``page_id``.
    """
    slim = pages.select(row_key("page_id", "html").alias("row_key"), "page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size"))
    large = slim.where(F.col("size") >= LEAST_REVISIT_BYTES)
    shared = large.groupBy("digest").agg(F.max("page_id").alias("keep_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = large.join(shared, "digest").select("row_key", "keep_id", F.lit(True).alias("shared")).distinct()
    holds = F.col("page_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return (
        pages.withColumn("row_key", row_key("page_id", "html")).join(kept, "row_key", "left")
        .withColumn("repeat", repeat_number())
        .withColumn("revisit", F.col("shared").isNotNull() & ~holds)
    )


def _file_writer(folder: str, name: str):
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path)
    return system.open_output_stream(f"{path}/{name}", compression=None)  # not by the name's ending: records are compressed


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files with their index to a new ``folder``.

    A null html is an empty payload and a null URL an empty one; a page whose
    ``page_id`` is null has a record without a number. Repeated rows have a record each.
    ``folder`` must be on storage that all executors see.
    """
    use_small_batches(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, name = None, ""
        for batch in batches:
            found = []
            for key, page_id, url, html, keep_id, revisit in batch.itertuples(index=False):
                if file is None or file.tell() > FILE_BYTES:
                    if file is not None:
                        file.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = _file_writer(f"{folder}/records", name)
                record = write_record(page_id, url, html, date, keep_id, revisit)
                found.append((key, name, file.tell(), len(record)))
                file.write(record)
            yield pd.DataFrame(found, columns=["key", "file", "offset", "length"])
        if file is not None:
            file.close()

    plain = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    captures = with_revisits(plain).select(
        capture_key().alias("key"), F.col("page_id").cast("string"), "url", F.col("html").cast("binary"),
        F.col("keep_id").cast("string"), "revisit",
    ).mapInPandas(write, "key string, file string, offset bigint, length bigint")
    captures.write.parquet(f"{folder}/captures")
    spark = pages.sparkSession
    index = spark.read.parquet(f"{folder}/captures").repartitionByRange("key").sortWithinPartitions("key")
    index.mapInPandas(_index_writer(folder), "first string, file string").write.parquet(f"{folder}/index_files")


def _index_writer(folder: str):
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Write one index file: blocks of captures, their directory, and the directory's length in eight bytes."""
        lines = chain.from_iterable(b[["key", "file", "offset", "length"]].itertuples(index=False, name=None) for b in batches)
        file, directory, name = None, [], f"{uuid.uuid4().hex}.idx"
        for captures in batched(lines, CAPTURES_A_BLOCK):
            file = file or _file_writer(f"{folder}/index", name)
            block = zlib.compress("\n".join("\t".join(map(str, c)) for c in captures).encode())
            directory.append((captures[0][0], file.tell(), len(block)))
            file.write(block)
        if file is not None:
            last = zlib.compress(json.dumps(directory).encode())
            file.write(last + len(last).to_bytes(8))
            file.close()
            yield pd.DataFrame([(directory[0][0], name)], columns=["first", "file"])

    return write


class IndexFile:
    """One index file; holds its directory and the block it read last."""

    def __init__(self, folder: str, name: str):
        system, path = FileSystem.from_uri(f"{folder}/index/{name}")
        self.file = system.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self._range(size - 8, 8))
        self.directory = json.loads(zlib.decompress(self._range(size - 8 - length, length)))
        self.firsts = [first for first, _, _ in self.directory]
        self.held: tuple[int, list] = (-1, [])

    def _range(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def block(self, number: int) -> list[list[str]]:
        if self.held[0] != number:
            _, offset, length = self.directory[number]
            self.held = number, [line.split("\t") for line in zlib.decompress(self._range(offset, length)).decode().split("\n")]
        return self.held[1]

    def captures(self, prefix: str) -> Iterator[list[str]]:
        """Key, file, offset and length of all captures whose key starts with ``prefix``."""
        for number in range(max(bisect_left(self.firsts, prefix) - 1, 0), len(self.firsts)):
            block = self.block(number)
            for at in range(bisect_left(block, prefix, key=lambda c: c[0]), len(block)):
                if not block[at][0].startswith(prefix):
                    return
                yield block[at]


def find_captures(keys: DataFrame, folder: str) -> DataFrame:
    """``key``, ``file``, ``offset`` and ``length`` of every capture whose key starts with one in column ``key``.

    A whole :func:`capture_key` finds one page; a :func:`site_key` and a space
    finds all captures of a URL; ``com,example,`` finds a site with its sub-domains. Equal keys count once.
    """
    listed = keys.sparkSession.read.parquet(f"{folder}/index_files").orderBy("first").collect()  # a row for each index task
    firsts, names = [r["first"] for r in listed], [r["file"] for r in listed]

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, last = (-1, None), None
        for batch in batches:
            found = []
            for prefix in batch["key"]:
                if prefix == last:
                    continue
                last = prefix
                for number in range(max(bisect_left(firsts, prefix) - 1, 0), len(names)):
                    if firsts[number] > prefix and not firsts[number].startswith(prefix):
                        break
                    if opened[0] != number:
                        opened = number, IndexFile(folder, names[number])
                    found += opened[1].captures(prefix)
            yield pd.DataFrame(found, columns=["key", "file", "offset", "length"]).astype({"offset": int, "length": int})

    ranged = keys.select("key").repartitionByRange("key").sortWithinPartitions("key")
    return ranged.mapInPandas(search, "key string, file string, offset bigint, length bigint")


def read_captures(captures: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The pages of ``captures``, each read by its range from its file; without their payload if not wanted.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page that
    holds the payload of a revisit), ``payload_bytes``, ``payload_digest`` (SHA-1) and ``payload``.
    """
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for batch in batches:
            found = []
            for wanted, offset, length in batch.itertuples(index=False):
                if wanted != name:
                    system, path = FileSystem.from_uri(f"{folder}/records/{wanted}")
                    name, file = wanted, system.open_input_file(path)
                file.seek(offset)
                record = read_record(file.read(length))
                found.append(record if payload else record._replace(payload=None))
            yield pd.DataFrame(found, columns=columns)

    together = captures.select("file", "offset", "length").repartition("file", F.expr(f"offset DIV {READ_STRETCH}"))
    text = "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"
    pages = together.sortWithinPartitions("file", "offset").mapInPandas(read, f"{text}, payload binary")
    return pages.withColumns({c: F.col(c).cast("bigint") for c in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to an archive, look each of them up again, and say how it is stored."""
    pages = read_table(spark, data_dir, "pages")
    folder = f"{run_dir(spark, 'web_archive')}/archive"
    write_archive(pages, folder)
    found = find_captures(pages.select(capture_key().alias("key")), folder)
    return read_captures(found, folder, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ship_by_value(__name__)
