"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from heliosweep.schema import METRICS, PARAMETERS
from heliosweep.sources.filesystem import Location, literal_path

_PARAMETERS_DDL = ", ".join(f"{name} double" for name in PARAMETERS)
_METRICS_DDL = ", ".join(f"{name} double" for name in METRICS)

SCHEMAS = {
    "sweep_runs": f"""
        run_id bigint, study_id bigint, absorber string, source_file string, step bigint,
        {_PARAMETERS_DDL}, {_METRICS_DDL}, simulation_failed boolean, simulated_at timestamp""",
    "iv_files": """
        file_id bigint, study_id bigint, absorber string, file_path string, written_at timestamp,
        content binary""",
    "csv_exports": "export_id bigint, study_id bigint, written_at timestamp, content string",
    "sweep_plans": """
        plan_id bigint, study_id bigint, source_file string,
        axes array<struct<param_name string, min_value double, max_value double, n_points int,
                          spacing string>>""",
    "evaluations": "study_id bigint, n_eval bigint, run_id bigint, pce_pct double, evaluated_at timestamp",
    "recipes": f"recipe_id bigint, study_id bigint, {_PARAMETERS_DDL}, submitted_at timestamp",
    "absorbers": "absorber string, bandgap_ev double, electron_affinity_ev double, sq_limit_pct double",
    "param_bounds": "absorber string, feature string, lo double, hi double",
    "model_trees": """
        tree_id bigint, target string, family string, weight double,
        nodes array<struct<feature string, threshold double, left_child int, right_child int,
                           cover bigint, leaf_value double>>""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema inferred from its files, for jobs that inspect the schema."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in the form Spark readers accept. Raise ``FileNotFoundError`` if it is missing."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"There is no table '{name}' in {data_dir}")
    return literal_path(f"{data_dir}/{name}.parquet")
