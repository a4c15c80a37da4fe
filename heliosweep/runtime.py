"""Spark session utilities: configurable size limits, shared scratch storage and reliable checkpoints."""

import atexit
import gc
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_JOBS = 8
_FILE_BYTES_PER_TASK = 16 << 20
# Just below the upper limit of glibc's dynamic mmap threshold.
_REUSED_BLOCK_BYTES = 31 << 20
_setup_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()


@dataclass(frozen=True)
class ConfigLimit:
    """A size threshold at which a job switches strategy, configurable like any other Spark option."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum rows of one group that a task processes at once. Larger groups are split into slices.
SLICE_ROWS = ConfigLimit("spark.heliosweep.sliceRows", 20_000)
# Maximum rows in a broadcast lookup table. Larger tables use a salted join.
BROADCAST_ROWS = ConfigLimit("spark.heliosweep.broadcastRows", 200_000)
# Maximum observations for fitting a Gaussian process in one task. Larger kernel matrices are distributed as tiles.
OBSERVED_RUNS = ConfigLimit("spark.heliosweep.observedRuns", 2_048)
# Maximum size in bytes of a file read by a single task. Larger files are read in splits.
WHOLE_FILE_BYTES = ConfigLimit("spark.heliosweep.wholeFileBytes", 4 << 20)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If none is configured, only local mode falls back to a temporary one."""
    context = spark.sparkContext
    with _setup_lock:
        root = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not root:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach"
                )
            root = tempfile.mkdtemp(prefix="heliosweep-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if not context.getCheckpointDir():
            context.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to Python workers, so executors only need NumPy, pandas and Arrow installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        # Spark serves the archive from the application's own directory, as it does for --py-files.
        archive_dir = Path(SparkFiles.getRootDirectory()) / f"{package_dir.name}-source"
        archive_dir.mkdir(exist_ok=True)
        with zipfile.ZipFile(
            archive_dir / f"{package_dir.name}-{uuid.uuid4().hex}.zip", "w"
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        context.addPyFile(archive.filename)
        _shipped_contexts.add(context)


@cache
def settle_worker() -> None:
    """Reduce a Python worker's garbage collection and allocation overhead, which can exceed its compute time.

    Workers run the garbage collector after every task, traversing all imported objects unless they are frozen. Also,
    glibc returns the memory of temporary arrays to the OS, causing page faults on each reallocation, unless freeing a
    larger block has already raised its mmap threshold.
    """
    gc.freeze()
    bytes(_REUSED_BLOCK_BYTES)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    spark = df.sparkSession
    get_checkpoint_root(spark)
    checkpointed = df.checkpoint()
    plan = checkpointed._jdf.queryExecution().logical()
    if int(plan.stats().sizeInBytes()) < 2**63:
        return checkpointed
    # A checkpoint inherits the plan's size estimate, which every join multiplies. In a loop, its digit count would grow
    # exponentially and dominate planning time, so drop the statistics once the estimate is too large to be meaningful.
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def delete_materialised(df: DataFrame) -> None:
    """Delete the checkpoint files written by `materialise`. The DataFrame must not be read afterwards."""
    spark = df.sparkSession
    checkpoint_dir = df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(
    scan: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition a scan only if it has fewer than ``min_partitions`` partitions (by default, one per core)."""
    n_partitions = min_partitions or parallelism(scan)
    return (
        scan.repartition(n_partitions)
        if scan.rdd.getNumPartitions() < n_partitions
        else scan
    )


def estimate_scan_tasks(scan: DataFrame) -> int:
    """Estimate the task count for a plain scan from its size in bytes, regardless of its file count."""
    n_bytes = int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return max(2 * parallelism(scan), n_bytes // _FILE_BYTES_PER_TASK)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
