"""Column groups and schema helpers for sweep tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from heliosweep.functions.sql import quoted

PARAMETERS = (
    "absorber_thickness_um",
    "absorber_shallow_acceptor_density_1percm3",
    "buffer_thickness_um",
    "buffer_shallow_donor_density_1percm3",
    "absorber_bandgap_ev",
    "absorber_defect_density_1percm3",
    "htl_thickness_um",
)
TARGETS = ("voc_v", "jsc_ma", "ff_pct", "pce_pct")
METRICS = (*TARGETS, "vmpp_v", "jmpp_ma")

# The data columns of a run, excluding ingestion metadata.
RUN_VALUE_COLUMNS = (
    "study_id",
    "absorber",
    "source_file",
    "step",
    *PARAMETERS,
    *METRICS,
    "simulation_failed",
)
# Partition column for tables that a streaming job buckets by study.
STUDY_BUCKET = "study_bucket"
_ID_COLUMNS = ("run_id", "file_id", "block_no", "export_id", "row_no")
LINEAGE_COLUMNS = (
    *_ID_COLUMNS,
    "simulated_at",
    "written_at",
    "is_watched",
    STUDY_BUCKET,
)

# Column names reserved by the library. Any other numeric column is treated as a swept parameter.
_DERIVED_COLUMNS = (
    "path",
    "status",
    "line",
    "origin",
    "sq_limit_pct",
    "limit_pct",
    "verdict",
    "split",
    "study",
    "point",
)
RESERVED_COLUMNS = frozenset(
    (*RUN_VALUE_COLUMNS, *LINEAGE_COLUMNS, *_DERIVED_COLUMNS)
) - set(PARAMETERS)

# Sanity limit: files with more distinct parameters than this are assumed not to form a single table.
MAX_COLUMNS = 5_000


def detect_parameters(runs: DataFrame) -> list[str]:
    """Return the swept parameters in schema order: numeric columns other than reserved ones (IDs, step, metrics)."""
    parameters = [
        f.name
        for f in runs.schema
        if isinstance(f.dataType, NumericType) and f.name not in RESERVED_COLUMNS
    ]
    if not parameters:
        raise ValueError(f"No parameter columns among {runs.columns}")
    return parameters


def get_populated_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the subset of ``columns`` with at least one non-null value."""
    counts = df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in columns)
    ).first()[1:]
    return [name for name, count in zip(columns, counts) if count]


def get_target_columns(df: DataFrame) -> list[str]:
    """Return the target columns present in the DataFrame."""
    return [target for target in TARGETS if target in df.columns]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail fast with a ValueError that lists all missing columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")


def numbered_columns(prefix: str, count: int) -> list[str]:
    """Return positional column names for the parameters, such as x1, x2, x3."""
    return [f"{prefix}{i}" for i in range(1, count + 1)]
