"""Fuzzy line deduplication using MinHash LSH, exact Jaccard verification and union-find."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliosweep.llm.buckets import link_buckets, drop_singleton_buckets
from heliosweep.llm.components import find
from heliosweep.llm.minhash import MinHashConfig
from heliosweep.llm.scratch import ScratchDir, session_option
from heliosweep.llm.texts import join_to_documents, document_key, passthrough_columns
from heliosweep.runtime import materialise

# Size the fast map of the two-level hash aggregation to fit the few hundred thousand buckets in each task.
_FAST_MAP_CAPACITY_CONF = ("spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20")
# Use the fast map in final aggregations too: most buckets are singletons, so partial aggregation removes few keys.
_FAST_MAP_PARTIAL_ONLY_CONF = (
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly",
    "false",
)
# The JVM does not JIT-compile larger methods, such as the whole-stage codegen method that emits all signature slots.
_HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")
_LINE_KEY = "doc_id, position"


def dedup_lines(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first by ``doc_id`` and position.

    Returns one row per input row with the deduplicated ``text`` and the count of removed lines in ``n_removed``.
    Lines are split on line feeds, may be of any length, and are identified by a 64-bit hash after trimming spaces.
    Blank lines are always kept, and null text stays null. Null IDs sort first, and different texts with the same ID
    are ordered by text hash. Rows with the same ID and text are treated as one document and get the same result. No
    Python code runs on the executors.
    """
    lines = (
        docs.select(*document_key(), "text")
        .selectExpr(
            "doc_id",
            "text_hash",
            r"posexplode_outer(split(text, '\n')) AS (position, line)",
        )
        .withColumn("line", F.trim("line"))
        .filter(r"ascii(line) > 32 OR line RLIKE r'\S'")
        .withColumn("node", F.xxhash64("line"))
    )
    with ScratchDir(docs.sparkSession, "line-dedup") as scratch:
        duplicates = scratch.save(
            _select_duplicate_lines(_group_lines(lines, minhash, scratch), scratch)
        )
        positions_by_doc = duplicates.frame.groupBy("doc_id", "text_hash").agg(
            F.collect_set("position").alias("positions")
        )
        joined, positions = join_to_documents(
            docs, duplicates.lookup(materialise(positions_by_doc)), "positions"
        )
    return joined.select(
        *passthrough_columns(keep, ["text", "n_removed"]),
        F.when(positions.isNull(), F.col("text"))
        .otherwise(_remove_lines(F.split("text", "\n"), positions))
        .alias("text"),
        F.coalesce(F.array_size(positions), F.lit(0)).cast("long").alias("n_removed"),
    )


def _group_lines(
    lines: DataFrame, minhash: MinHashConfig, scratch: ScratchDir
) -> DataFrame:
    """Return each occurrence of a line that repeats or shares an LSH bucket, with its connected component as ``node``.

    All other lines are never removed, so they are omitted from the result.
    """
    spark = lines.sparkSession
    with session_option(spark, *_FAST_MAP_CAPACITY_CONF):
        with session_option(spark, *_HUGE_METHOD_LIMIT_CONF):
            signatures = scratch.save(minhash.sign(lines)).frame
        with session_option(spark, *_FAST_MAP_PARTIAL_ONLY_CONF):
            members = drop_singleton_buckets(minhash.buckets(signatures), scratch)
    fuzzy_candidates = members.frame.selectExpr("node", "true AS is_suspect")
    exact_duplicates = signatures.filter("copies > 1").selectExpr(
        "node", "false AS is_suspect"
    )
    candidates = (
        fuzzy_candidates.union(exact_duplicates)
        .groupBy("node")
        .agg(F.bool_or("is_suspect").alias("is_suspect"))
    )
    candidate_lines = scratch.save(candidates).attach(lines, "node", "inner", _LINE_KEY)
    occurrences = scratch.save(
        candidate_lines.withColumn("line", F.expr("if(is_suspect, line, NULL)")).drop(
            "is_suspect"
        )
    ).frame
    texts = (
        occurrences.filter("line IS NOT NULL")
        .groupBy("node")
        .agg(F.expr("count(*) copies"), F.expr("first(line) item"))
    )
    roots = link_buckets(
        members,
        scratch.save(members.compact(texts)),
        minhash.compare,
        minhash.threshold,
        scratch,
    )
    return find(occurrences.drop("line"), "node", roots)


def _select_duplicate_lines(occurrences: DataFrame, scratch: ScratchDir) -> DataFrame:
    sort_key = F.struct("doc_id", "text_hash", "position")
    components = occurrences.groupBy("node").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    with_first = scratch.save(components.filter("size > 1").drop("size")).attach(
        occurrences, "node", "inner", _LINE_KEY
    )
    return with_first.filter(sort_key != F.col("first")).drop("node", "first")


def _remove_lines(lines: Column, positions: Column) -> Column:
    def drop_positions(arr: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(arr) - 1), positions),
            lambda i: arr[i],
        )

    return F.array_join(F.transform(F.array(lines), drop_positions)[0], "\n")
