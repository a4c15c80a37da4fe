"""Shared helpers for document-level operators: running a kernel over Arrow batches and joining on the document key."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from heliosweep.runtime import ship_package

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]

_SLICE_BYTES = 2 << 20


def utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for the invalid sequences that Spark allows in strings."""
    return data.decode(errors="replace")


def document_key() -> list[Column]:
    """Return the composite key that identifies a document even when ids are null or non-unique."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_to_documents(
    docs: DataFrame, annotations: DataFrame, column: str
) -> tuple[DataFrame, Column]:
    """Left-join ``annotations``, which has one row per document key. Returns the joined DataFrame and ``column``."""
    temp_name = "_" * max(map(len, docs.columns)) + column
    annotation = F.col(temp_name)
    annotations = annotations.select(
        F.struct("doc_id", "text_hash", column).alias(temp_name)
    )
    join_condition = F.col("doc_id").eqNullSafe(annotation["doc_id"]) & (
        F.xxhash64("text") == annotation["text_hash"]
    )
    return docs.join(annotations, join_condition, "left"), annotation[column]


def passthrough_columns(
    keep: Sequence[str], result_names: Sequence[str]
) -> list[Column]:
    """Return the ``keep`` columns that are not overwritten by a result column."""
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in keep
        if name.lower() not in result_names
    ]


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into small slices to limit a task's Python objects to a few megabytes."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * _SLICE_BYTES // max(batch.nbytes, 1))
        yield from (
            batch.slice(start, rows_per_slice)
            for start in range(0, len(batch), rows_per_slice)
        )


def map_rows(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column],
    kernel: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Apply ``kernel(*inputs)`` to each row, returning the ``keep`` columns followed by the ``schema`` fields."""
    ship_package(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough = passthrough_columns(keep, result_schema.names)
    output_schema = StructType(
        df.select(*passthrough).schema.fields + result_schema.fields
    )
    n_passthrough = len(passthrough)
    output_names = output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = map(
                kernel,
                *(column.to_pylist() for column in batch.columns[n_passthrough:]),
            )
            result_arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(zip(*rows), arrow_types)
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n_passthrough] + result_arrays, output_names
            )

    aliased_columns = [
        column.alias(f"c{index}")
        for index, column in enumerate([*passthrough, *inputs])
    ]
    return df.select(*aliased_columns).mapInArrow(apply_kernel, output_schema)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``(start, end)`` spans. ``keys`` identify a document or a part of one."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return (
        spans.groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn(
            "opens",
            F.expr(
                f"coalesce(start > max(end) OVER ({window_prefix} 1 PRECEDING), true)"
            ),
        )
        .withColumn(
            "run", F.expr(f"count_if(opens) OVER ({window_prefix} CURRENT ROW)")
        )
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``others``, a struct that protects all other columns from being overwritten."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*passthrough_columns(docs.columns, ["text"])).alias("others"),
    )


def unnest_other_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select("others.*", "text").select(*passthrough_columns(columns, ()))


def rewrite_texts(docs: DataFrame, operator: Callable[..., DataFrame]) -> DataFrame:
    """Replace ``text`` with the operator's output, update ``n_chars`` if present, and drop documents left blank."""
    rewritten = unnest_other_columns(
        operator(nest_other_columns(docs), keep=["others"]), docs.columns
    )
    # Filter with a generator to prevent predicate pushdown, which would evaluate the rewrite twice.
    non_blank_text = F.explode(
        F.filter(F.array("text"), lambda text: text.rlike(r"\S"))
    )
    rewritten = rewritten.withColumn("text", non_blank_text)
    return (
        rewritten.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else rewritten
    )
