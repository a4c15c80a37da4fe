"""Ingestion and export queries for raw result files, CSV exports and the stored runs table."""

from pyspark.sql import DataFrame, SparkSession

from heliosweep.jobs import ingest
from heliosweep.operators import merging
from heliosweep.operators.validation import audit_files
from heliosweep.runtime import (
    run_concurrently,
    materialise,
    new_scratch_path,
    ensure_min_partitions,
)
from heliosweep.schema import METRICS, PARAMETERS, RUN_VALUE_COLUMNS
from heliosweep.sources import csv, deliveries, iv
from heliosweep.sources.store import Store
from heliosweep.sources.tables import has_table, read_raw_table, read_table

_MEASURED_COLUMNS = (*PARAMETERS, *METRICS, "simulation_failed")


def ingest_iv_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack the raw result files into a directory and parse them into one row per converged step."""
    delivery = deliveries.through_folder(
        read_table(spark, data_dir, "iv_files"), new_scratch_path(spark, "inbox")
    )
    return ingest.ingest(delivery, Store(spark, out_dir)).select(
        "file_id", "block_no", *RUN_VALUE_COLUMNS
    )


def iv_blocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every block of the raw files with its metrics or the reason it was quarantined."""
    return _get_block_statuses(_load_delivery(spark, data_dir), Store(spark, out_dir))


def iv_blocks_from_splits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like ``iv_blocks``, but read every file from a directory in input splits, so no task holds a whole file."""
    archive = read_table(spark, data_dir, "iv_files")
    staging_dir = new_scratch_path(spark, "inbox")
    return _get_block_statuses(
        deliveries.through_folder(archive, staging_dir, largest_whole=0),
        Store(spark, out_dir),
    )


def iv_parameter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every swept parameter of the raw files in long format, regardless of which parameters a file has."""
    return iv.parameter_values(_load_delivery(spark, data_dir).blocks)


def iv_parameter_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all parameter labels in the raw files and the column name that each maps to."""
    return iv.parameter_names(_load_delivery(spark, data_dir).blocks)


def iv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report declared versus actual step counts, rejected blocks and unphysical efficiencies for each raw file."""
    return audit_files(_load_delivery(spark, data_dir)).drop("file_path")


def merge_new_sweeps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the runs from the raw files into the stored runs, deduplicating identical rows."""
    return ingest.merge(*_prepare_rows_and_store(spark, data_dir, out_dir)).select(
        *RUN_VALUE_COLUMNS
    )


def upsert_corrected_sweeps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert to one current row per simulation step: new steps are inserted and re-sent files replace stored rows."""
    current_df = ingest.upsert(*_prepare_rows_and_store(spark, data_dir, out_dir))
    return current_df.select(
        *merging.IDENTITY, "origin", "absorber", *_MEASURED_COLUMNS
    )


def distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each group of stored runs with identical values, return the run to keep, the last run and the row count."""
    duplicate_groups = merging.copies(read_raw_table(spark, data_dir, "sweep_runs"))
    return duplicate_groups.select("run_id", "study_id", "last_run_id", "n_copies")


def load_csv_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load other teams' CSV exports, whose headers differ, into one typed sweep table."""
    loaded_df = ingest.load_csv_archive(
        read_table(spark, data_dir, "csv_exports"), Store(spark, out_dir)
    )
    return loaded_df.select(
        "export_id", "row_no", "study_id", "source_file", "step", *_MEASURED_COLUMNS
    )


def infer_csv_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Infer each CSV column's type, both per file and across all files. Also store the files as one table."""
    profile = ingest.infer_csv_archive(
        read_table(spark, data_dir, "csv_exports"), Store(spark, out_dir)
    )
    return profile.drop("place", "has_numbers")


def export_sweeps_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all runs as CSV, one directory per study, and return the rows read back from the export."""
    runs = read_table(spark, data_dir, "sweep_runs").select(
        "run_id", *RUN_VALUE_COLUMNS
    )
    return csv.export_by_study(
        runs, Store(spark, out_dir), "export", ["source_file", "step", "run_id"]
    )


def _load_delivery(spark: SparkSession, data_dir: str) -> deliveries.Delivery:
    return deliveries.from_archive(read_table(spark, data_dir, "iv_files"))


def _get_block_statuses(delivery: deliveries.Delivery, store: Store) -> DataFrame:
    blocks = materialise(delivery.blocks.drop("parameters", "declared_steps"))
    store.write("quarantine", iv.rejected_blocks(blocks))
    return blocks.select("file_id", "block_no", "step", "status", *METRICS)


def _prepare_rows_and_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, Store]:
    """Return the rows parsed from the raw files and a store whose ``runs`` table is initialised from the input table."""
    store = Store(spark, out_dir)

    def parse_raw_files() -> DataFrame:
        return iv.sweep_rows(
            materialise(
                _load_delivery(spark, data_dir).blocks.drop("text", "declared_steps")
            )
        )

    def copy_runs() -> None:
        if store.find("runs") is None and has_table(spark, data_dir, "sweep_runs"):
            store.write(
                "runs",
                ensure_min_partitions(read_raw_table(spark, data_dir, "sweep_runs")),
            )

    return run_concurrently(spark, [parse_raw_files, copy_runs])[0], store
