"""Command-line interface: ``python -m heliosweep --help``, or ``spark-submit heliosweep/__main__.py`` on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from heliosweep.functions.acquisition import ACQUISITION_FUNCTIONS, AcquisitionConfig
from heliosweep.jobs import analysis, ingest, search
from heliosweep.operators.search import STARTS
from heliosweep.operators.splits import TEST_FRACTION
from heliosweep.plans.catalog import QUERIES
from heliosweep.schema import TARGETS, detect_parameters, get_populated_columns
from heliosweep.sources.store import Store
from heliosweep.sources.tables import SCHEMAS
from heliosweep.streaming.ingest import watch_folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("heliosweep").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("heliosweep").getOrCreate()
    try:
        args.run(spark, args)
    except FileNotFoundError as error:
        parser.exit(1, f"{error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "heliosweep", description="Analyse parametric sweeps of solar-cell simulations."
    )
    subparsers = parser.add_subparsers(required=True)
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--out", required=True, help="the folder for all outputs"
    )
    common_parser.add_argument(
        "--absorber", help="the material, which sets the physical efficiency limit"
    )

    analyse_parser = subparsers.add_parser(
        "analyse", parents=[common_parser], help="go from raw result files to a report"
    )
    analyse_parser.add_argument(
        "paths", nargs="*", help="*.iv files, or folders to look for them in"
    )
    analyse_parser.add_argument(
        "--absorbers", help="a Parquet table of materials and their limits"
    )
    analyse_parser.add_argument("--test-share", type=float, default=TEST_FRACTION)
    analyse_parser.add_argument(
        "--merge", action="store_true", help="add to the runs already stored in --out"
    )
    analyse_parser.add_argument(
        "--stages", nargs="+", choices=analysis.STAGES, default=analysis.STAGES
    )
    analyse_parser.set_defaults(run=_run_analyse)

    import_parser = subparsers.add_parser(
        "import-csv",
        parents=[common_parser],
        help="merge CSV tables into the stored runs",
    )
    import_parser.add_argument(
        "paths", nargs="+", help="*.csv files, or folders to look for them in"
    )
    import_parser.set_defaults(run=_run_import_csv)

    watch_parser = subparsers.add_parser(
        "watch",
        parents=[common_parser],
        help="merge files into the stored runs as they arrive",
    )
    watch_parser.add_argument("folder")
    watch_parser.add_argument(
        "--every",
        help="how often to look, such as '1 minute'; by default, stop when caught up",
    )
    watch_parser.set_defaults(run=_run_watch)

    search_parser = subparsers.add_parser(
        "search", help="find the best device among the clean runs of an analysis"
    )
    search_parser.add_argument(
        "--out", required=True, help="the folder that 'analyse' wrote to"
    )
    search_parser.add_argument(
        "--bounds", help="a Parquet table of physical bounds per material"
    )
    search_parser.add_argument(
        "--target", choices=TARGETS, default="pce_pct", help="what to maximise"
    )
    search_parser.add_argument(
        "--margin",
        type=float,
        default=AcquisitionConfig.margin,
        help="the least gain that counts",
    )
    search_parser.add_argument(
        "--confidence",
        type=float,
        default=AcquisitionConfig.confidence,
        help="deviations that 'ucb' adds",
    )
    search_parser.add_argument(
        "--noise",
        type=float,
        default=AcquisitionConfig.noise,
        help="the variance of an observation",
    )
    search_parser.add_argument("--rule", choices=ACQUISITION_FUNCTIONS, default="ei")
    search_parser.add_argument("--start", choices=STARTS, default="random")
    search_parser.add_argument(
        "--n-init", type=int, help="evaluations before the search is guided"
    )
    search_parser.add_argument("--n-guided", type=int, help="guided evaluations")
    search_parser.add_argument(
        "--batch",
        type=int,
        default=1,
        help="guided evaluations that are chosen together",
    )
    search_parser.set_defaults(run=_run_search)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--out",
        help="write the result below this folder instead of showing its first rows",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _run_analyse(spark: SparkSession, given: argparse.Namespace) -> None:
    options = analysis.Options(given.stages, given.merge, given.test_share)
    absorbers_df = spark.read.parquet(given.absorbers) if given.absorbers else None
    store = analysis.analyse_files(
        spark, given.paths, given.out, given.absorber, absorbers_df, options
    )
    if "report" in options.stages:
        store.read("report").drop("best_device", "model_metrics", "importance").show(
            truncate=False, vertical=True
        )


def _run_import_csv(spark: SparkSession, given: argparse.Namespace) -> None:
    store = Store(spark, given.out)
    ingest.merge(
        ingest.load_csv_files(given.paths, store, absorber=given.absorber), store
    )


def _run_watch(spark: SparkSession, given: argparse.Namespace) -> None:
    watch_folder(given.folder, Store(spark, given.out), given.absorber, given.every)


def _run_search(spark: SparkSession, given: argparse.Namespace) -> None:
    store = Store(spark, given.out)
    clean_df = store.read("clean")
    bounds_df = spark.read.schema(SCHEMAS["param_bounds"]).parquet(
        *filter(None, [given.bounds])
    )
    parameters = get_populated_columns(clean_df, detect_parameters(clean_df))
    acquisition_config = AcquisitionConfig(given.margin, given.confidence, given.noise)
    budgets = {"n_init": given.n_init, "n_guided": given.n_guided, "batch": given.batch}
    strategy = search.Strategy(
        given.rule, given.start, exploration=acquisition_config, **budgets
    )
    if given.target == "pce_pct":
        search.search(store, bounds_df, parameters, strategy)
        optima_df = store.read("search/optima")
    else:
        search.search_targets(store, [given.target], parameters, strategy)
        optima_df = store.read(f"search/{given.target}/optima")
    optima_df.show(truncate=False, vertical=True)


def _run_query(spark: SparkSession, given: argparse.Namespace) -> None:
    query = QUERIES[given.name]
    query_kwargs = (
        {"out_dir": given.out}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, given.data_dir, **query_kwargs)
    if given.out:
        Store(spark, given.out).write(f"results/{given.name}", result_df)
    else:
        result_df.show()
