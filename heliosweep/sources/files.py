"""Raw file I/O: unpacking an archive table, discovering files, and reading them whole or in splits."""

import logging
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from heliosweep.functions.sql import named, text
from heliosweep.runtime import (
    WHOLE_FILE_BYTES,
    materialise,
    parallelism,
    ship_package,
    ensure_min_partitions,
    estimate_scan_tasks,
)
from heliosweep.sources.filesystem import Location, literal_path
from heliosweep.sources.splits import read_pieces, scan_pieces

# Columns that identify a row's source file.
FILE_KEYS = ("path", "modificationTime")

_FILES_PER_FOLDER = 10_000
_WATCHED_FILES_PER_TASK = 1_000
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
# Names that Spark skips as hidden. It treats underscore-prefixed names containing "=" as partitions instead.
_HIDDEN_NAME_PATTERN = "/([.]|_[^/=]*(/|$))"
_ENTRY_SCHEMA = "root string, prefix string, below string, is_folder boolean, modified bigint, length bigint"

# Extracts the ID from the name of a file written by ``unpack_archive``.
UNPACKED_ID_EXPR = r"try_cast(regexp_extract(path, r'/(-?\d+)\.[^./]*\z') AS BIGINT)"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileSet:
    """A set of input files to be read whole or in splits.

    ``frame`` has one row per file with the ``FILE_KEYS`` columns, ``length`` and, unless ``is_large``, ``content``.
    Large files are rescanned by matching ``pattern`` recursively under ``roots``. A streaming micro-batch has no roots,
    but its file count is bounded, so its paths are listed explicitly. ``uri`` is set for files that Spark's readers skip.
    """

    frame: DataFrame
    roots: Sequence[str] | None = None
    pattern: str = "*"

    @property
    def whole(self) -> DataFrame:
        return self.frame.filter("NOT is_large").select(*FILE_KEYS, "content")

    def pieces(self, separator: str) -> DataFrame | None:
        """Split the large files on ``separator`` as input for `number_pieces`, or return None if there are none."""
        large_files = self.frame.filter("is_large")
        piece_dfs = []
        min_length, n_hidden = large_files.selectExpr(
            "min(if(uri IS NULL, length, NULL))", "count(uri)"
        ).first()
        if min_length is not None:
            paths = self.roots or [
                file.path
                for file in large_files.filter("uri IS NULL").select("path").collect()
            ]
            piece_dfs.append(
                scan_pieces(
                    large_files.sparkSession,
                    paths,
                    self.pattern,
                    min_length - 1,
                    separator,
                )
            )
        if n_hidden:
            piece_dfs.append(
                read_pieces(
                    large_files.filter("uri IS NOT NULL"),
                    max(WHOLE_FILE_BYTES.of(large_files), 1),
                    separator,
                )
            )
        return materialise(reduce(DataFrame.union, piece_dfs)) if piece_dfs else None


def unpack_archive(
    archive: DataFrame, file_id: str, extension: str, out_dir: str
) -> int:
    """Write each row's ``content`` to a file ``<id><extension>`` under ``out_dir`` and return the file count.

    Executors write each file atomically, so retries are idempotent and a file stream can safely watch the directory.
    Files are named by ID because the original names may be duplicated or invalid on the file system.
    """
    target = Location(archive.sparkSession, out_dir)
    target.make_folder()
    uri = _to_arrow_uri(target)
    n_shards = max(1, math.ceil(archive.count() / _FILES_PER_FOLDER))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for shard, name, content in zip(*batch.columns):
                fs.create_dir(f"{root}/{shard}")
                temp_path = f"{root}/{shard}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{shard}/{name}")
            yield batch.select(["name"])

    file_columns = named(
        shard=f"pmod(xxhash64({file_id}), {n_shards})",
        name=f"concat({file_id}, {extension})",
        content="binary(content)",
    )
    return (
        ensure_min_partitions(
            archive.filter("content IS NOT NULL").select(*file_columns)
        )
        .mapInArrow(write_files, "name string")
        .count()
    )


def read_files(
    spark: SparkSession,
    paths: list[str],
    pattern: str,
    largest_whole: int | None = None,
) -> FileSet:
    """Recursively read the non-empty files under ``paths`` whose names match the glob pattern.

    Like all Spark readers, this skips files and directories whose names start with a dot or an underscore.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    scan = reader.schema(_FILE_SCHEMA).load([literal_path(path) for path in paths])
    return FileSet(
        _split_scan_by_size(scan, estimate_scan_tasks(scan), largest_whole),
        paths,
        pattern,
    )


def read_all_files(spark: SparkSession, paths: list[str], extension: str) -> FileSet:
    """Recursively read all files with the given extension under ``paths``, including hidden and empty ones."""
    files = read_files(spark, paths, f"*{extension}")
    return replace(
        files, frame=files.frame.union(find_skipped_files(spark, paths, extension))
    )


def find_skipped_files(
    spark: SparkSession,
    paths: list[str],
    extension: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """Find the files that ``read_files`` skips, excluding ``known`` ones. Executors list directories breadth-first."""
    ship_package(spark)
    roots = [Location(spark, path) for path in paths]
    root_entries = [
        (_to_arrow_uri(root), root.spelling(), "", True, 0, 0)
        for root in roots
        if _is_reachable(root)
    ]
    level = spark.createDataFrame(root_entries, _ENTRY_SCHEMA)
    all_files = level.limit(0)
    while not (folders := level.filter("is_folder")).isEmpty():
        level = materialise(
            folders.repartition(parallelism(folders)).mapInArrow(
                _list_folders, _ENTRY_SCHEMA
            )
        )
        all_files = all_files.union(level.filter("NOT is_folder"))
    is_hidden = f"if(below = '', concat('/', substring_index(prefix, '/', -1)), below) RLIKE '{_HIDDEN_NAME_PATTERN}'"
    skipped = all_files.filter(
        f"{has_extension('concat(prefix, below)', extension)} AND (length = 0 OR {is_hidden})"
    )
    key_columns = named(
        path="concat(prefix, below)", modificationTime="timestamp_millis(modified)"
    )
    if known is not None:
        skipped = (
            skipped.select("*", *key_columns)
            .join(known, known.columns, "left_anti")
            .select(*skipped.columns)
        )
    read_fn = partial(_read_entries, largest_whole=WHOLE_FILE_BYTES.of(skipped))
    contents = skipped.repartition(parallelism(skipped)).mapInArrow(
        read_fn, f"{_ENTRY_SCHEMA}, content binary, uri string"
    )
    return materialise(
        contents.select(
            *key_columns, "length", "content", *named(is_large="content IS NULL"), "uri"
        )
    )


def _split_scan_by_size(
    scan: DataFrame, n_tasks: int, largest_whole: int | None = None
) -> DataFrame:
    """Flag large files and load content only for small ones, relying on filter pushdown and column pruning.

    Spark estimates the cost of opening a file at several megabytes and would plan one task per handful of small files,
    so the scan is coalesced to ``n_tasks``.
    """
    scan = scan.coalesce(n_tasks)
    max_bytes = WHOLE_FILE_BYTES.of(scan) if largest_whole is None else largest_whole
    large_files = scan.filter(f"length > {max_bytes}").selectExpr(
        *FILE_KEYS, "length", "binary(NULL)", "true"
    )
    small_files = scan.filter(f"length <= {max_bytes}").selectExpr(
        "*", "false AS is_large"
    )
    return small_files.union(large_files).selectExpr("*", "string(NULL) AS uri")


def _to_arrow_uri(location: Location) -> str:
    """Return the location's URI for Arrow, which expects ``s3://`` instead of Hadoop's ``s3a://``."""
    return location.uri().replace("s3a://", "s3://", 1)


def _is_reachable(location: Location) -> bool:
    try:
        pyarrow.fs.FileSystem.from_uri(_to_arrow_uri(location))
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "Cannot look for empty files or names with a leading . or _ in %s: %s",
            location.uri(),
            error,
        )
        return False
    return True


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the entries of each directory. If a path is a file, yield just that file."""
    for batch in batches:
        for folder in batch.to_pylist():
            fs, root = pyarrow.fs.FileSystem.from_uri(folder["root"])
            info = fs.get_file_info(root + folder["below"])
            entries = (
                [info]
                if info.is_file
                else fs.get_file_info(pyarrow.fs.FileSelector(info.path))
            )
            entries = [
                entry
                for entry in entries
                if entry.is_file or entry.type == pyarrow.fs.FileType.Directory
            ]
            metadata = (
                (e.path[len(root) :], not e.is_file, (e.mtime_ns or 0) // 10**6, e.size)
                for e in entries
            )
            rows = [
                folder | dict(zip(("below", "is_folder", "modified", "length"), values))
                for values in metadata
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _read_entries(
    batches: Iterator[pa.RecordBatch], largest_whole: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, entry in enumerate(batch.to_pylist()):
            uri = entry["root"] + quote(entry["below"])
            content = None
            if entry["length"] <= largest_whole:
                fs, path = pyarrow.fs.FileSystem.from_uri(uri)
                with fs.open_input_file(path) as stream:
                    content = stream.read()
            with_content = batch.slice(i, 1).append_column(
                "content", pa.array([content], pa.binary())
            )
            yield with_content.append_column("uri", pa.array([uri]))


def watch_files(
    spark: SparkSession, folder: str, pattern: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files arriving under a directory. Each micro-batch can be wrapped in a `FileSet`."""
    reader = file_stream_reader(spark, files_per_batch).options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    scan = reader.format("binaryFile").schema(_FILE_SCHEMA).load(literal_path(folder))
    return _split_scan_by_size(
        scan, 2 * parallelism(scan) + files_per_batch // _WATCHED_FILES_PER_TASK
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap listing parallelism while a file stream runs, unless already set. Spark defaults to one task per file."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark ignores files a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def has_extension(path: str, extension: str) -> str:
    return f"endswith({path}, {text(extension)})"
