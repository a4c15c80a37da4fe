"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage but the last
preserves the input schema and updates ``text`` and ``n_chars``; other columns pass through unchanged. No stage limits
text length, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from heliosweep.llm.language import filter_by_language, train_language_model
from heliosweep.llm.line_dedup import dedup_lines
from heliosweep.llm.queries import held_out, pack_for_training, with_checksums
from heliosweep.llm.scratch import ScratchDir, write_table
from heliosweep.llm.simhash import drop_near_duplicates
from heliosweep.llm.suffix_dedup import remove_repeats
from heliosweep.llm.texts import rewrite_texts
from heliosweep.runtime import new_scratch_path, ensure_min_partitions
from heliosweep.sources.tables import read_raw_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the languages labeled in the corpus.

    Rows are classified independently by their text, so duplicate rows and ids are not deduplicated.
    """
    docs = ensure_min_partitions(docs)
    return filter_by_language(docs, train_language_model(docs.filter(~held_out())))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each duplicate or near-duplicate line, and drop documents left null or blank.

    Rows with the same id and text count as one document, so they do not remove each other's lines.
    """
    return rewrite_texts(docs, dedup_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the row with the smallest id in each near-duplicate cluster.

    Exactly one row is kept even if ids tie. Null and empty texts have the same SimHash and form one cluster.
    """
    return drop_near_duplicates(ensure_min_partitions(docs), shingle=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all passages of at least 200 bytes that still occur more than once, and drop documents left blank.

    Null text is treated as blank, and passages in duplicate rows count as repeats.
    """
    return rewrite_texts(ensure_min_partitions(docs), remove_repeats)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    Null text yields only the end-of-text token, and duplicate rows are packed separately.
    """
    return with_checksums(pack_for_training(ensure_min_partitions(docs)))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_raw_table(spark, sf_dir, "documents")
    with ScratchDir(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.save(stage(spark, docs, sf_dir)).frame
        return write_table(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, last_name)
        ).frame
