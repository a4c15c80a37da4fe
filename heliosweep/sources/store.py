"""Versioned, crash-safe storage for named job outputs.

Each write goes to a new version directory, such as ``clean/v000002``, and is committed by a metadata file recording its
format and schema. Readers use the latest committed version, so a rerun replaces an output without deleting anything and
a job can overwrite a table it is reading. Appended rows are stored in numbered partitions under the version they
extend. Each output supports only one writer at a time.
"""

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from heliosweep.runtime import new_scratch_path
from heliosweep.sources.filesystem import Location, literal_path

# Sequence number of the append that added a row, or 0 for the initial write.
BATCH_COLUMN = "_batch"

_METADATA_FILE = "_output.json"
_APPENDED_MARKER = "_appended"

# RFC 4180 CSV, with string values preserved exactly.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "lineSep": "\n",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False},
}


class MissingOutputError(FileNotFoundError):
    """Raised when a stage requires an output that no upstream stage has written."""


class Store:
    """Reads and writes named outputs under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "outputs")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options,
    ) -> DataFrame:
        """Write a new version of an output and return it as read back from storage."""
        folder = self._unused(self.path(name), "v")
        df.write.save(
            folder,
            format,
            partitionBy=list(partition_by) or None,
            **_FORMAT_OPTIONS[format],
            **options,
        )
        self._publish(folder, format, df.schema)
        return self._load([folder]).drop(BATCH_COLUMN)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append to a Parquet output and return the full table. Partitioning must match; new columns are allowed."""
        if not (folders := self.folders(name)):
            return self.write(name, df, partition_by=partition_by)
        schema = (
            self._load(folders)
            .drop(BATCH_COLUMN)
            .unionByName(df, allowMissingColumns=True)
            .schema
        )
        folder = self._unused(f"{folders[0]}/{_APPENDED_MARKER}", f"{BATCH_COLUMN}=")
        df.write.parquet(folder, partitionBy=list(partition_by) or None)
        self._publish(folder, "parquet", schema)
        return self._load([*folders, folder]).drop(BATCH_COLUMN)

    def find(self, name: str) -> DataFrame | None:
        """Read an output, or return None if it has no committed version."""
        folders = self.folders(name)
        return self._load(folders).drop(BATCH_COLUMN) if folders else None

    def read(self, name: str) -> DataFrame:
        return self.read_batches(name).drop(BATCH_COLUMN)

    def read_batches(self, name: str) -> DataFrame:
        """Read an output, including its ``BATCH_COLUMN``."""
        return self._load(self._required(name))

    def write_pipeline(self, name: str, pipeline: PipelineModel) -> PipelineModel:
        """Save a new version of a Spark ML pipeline and return the reloaded model."""
        folder = self._unused(self.path(name), "v")
        pipeline.save(folder)
        self._publish(folder, "pipeline", StructType())
        return self.read_pipeline(name)

    def read_pipeline(self, name: str) -> PipelineModel:
        return PipelineModel.load(literal_path(*self._required(name)))

    def folders(self, name: str) -> list[str]:
        """Return the directories of the latest committed version and its appends, for tools that read them directly."""
        version = next(
            filter(
                self._is_whole, reversed(self._numbered(self.path(name), "v").values())
            ),
            None,
        )
        if version is None:
            return []
        return [
            version,
            *filter(
                self._is_whole,
                self._numbered(
                    f"{version}/{_APPENDED_MARKER}", f"{BATCH_COLUMN}="
                ).values(),
            ),
        ]

    def _required(self, name: str) -> list[str]:
        if folders := self.folders(name):
            return folders
        raise MissingOutputError(
            f"There is no '{name}' in {self.root}; run the stage that writes it first"
        )

    def _numbered(self, parent: str, prefix: str) -> dict[int, str]:
        children = Location(self.spark, parent).children()
        suffixes = (
            child.removeprefix(prefix) for child in children if child.startswith(prefix)
        )
        return {
            int(suffix): f"{parent}/{prefix}{suffix}"
            for suffix in sorted(filter(str.isdecimal, suffixes), key=int)
        }

    def _unused(self, parent: str, prefix: str) -> str:
        return (
            f"{parent}/{prefix}{max(self._numbered(parent, prefix), default=0) + 1:06d}"
        )

    def _is_whole(self, folder: str) -> bool:
        return Location(self.spark, f"{folder}/{_METADATA_FILE}").exists()

    def _publish(self, folder: str, format: str, schema: StructType) -> None:
        metadata = json.dumps(
            {"format": format, "schema": schema.toNullable().jsonValue()}
        )
        Location(self.spark, f"{folder}/{_METADATA_FILE}").publish(metadata.encode())

    def _load(self, folders: list[str]) -> DataFrame:
        metadata = json.loads(
            Location(self.spark, f"{folders[-1]}/{_METADATA_FILE}").read()
        )
        schema = StructType.fromJson(metadata["schema"])
        format = metadata["format"]
        schema_with_batch = StructType(schema.fields.copy()).add(
            BATCH_COLUMN, "integer"
        )
        version_path, *append_paths = map(literal_path, folders)
        df = self.spark.read.load(
            version_path, format, schema, **_FORMAT_OPTIONS[format]
        ).selectExpr("*", f"0 AS {BATCH_COLUMN}")
        if append_paths:
            appended_df = self.spark.read.load(
                append_paths,
                format,
                schema_with_batch,
                basePath=f"{folders[0]}/{_APPENDED_MARKER}",
            )
            df = df.unionByName(appended_df)
        return df if df.columns == schema_with_batch.names else df.to(schema_with_batch)
