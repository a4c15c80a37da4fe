"""Predefined queries: each applies one operator, with its production settings, to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliosweep.llm.byte_bpe import encode_texts
from heliosweep.llm.embedding_dedup import embedding_components
from heliosweep.llm.language import identify_languages, train_language_model
from heliosweep.llm.licenses import scan_licenses
from heliosweep.llm.line_dedup import dedup_lines
from heliosweep.llm.main_text import extract_main_text
from heliosweep.llm.packing import pack_documents
from heliosweep.llm.quality import score_quality
from heliosweep.llm.simhash import simhash_components
from heliosweep.llm.suffix_dedup import remove_repeats
from heliosweep.llm.tokenising import tokenise
from heliosweep.llm.vocabularies import vocabulary_path
from heliosweep.runtime import ensure_min_partitions
from heliosweep.sources.tables import read_raw_table

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return F.expr("coalesce(crc32(binary(string(doc_id))) % 5 = 0, true)")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        ensure_min_partitions(read_raw_table(spark, data_dir, "pages"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.9, its connected component, and whether to keep it."""
    return embedding_components(read_raw_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, excluding holdout labels from training."""
    labels = read_raw_table(spark, data_dir, "labels").filter(~held_out())
    return score_quality(_read_documents(spark, data_dir), labels).withColumn(
        "held_out", held_out()
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, excluding the holdout set from training."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and of the decoded bytes."""
    encoded = encode_texts(
        _read_documents(spark, data_dir),
        vocabulary_path(MULTILINGUAL_RANKS_FILE),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repeated spans of 200 bytes or more removed from each document, and a checksum of the remainder."""
    return remove_repeats(_read_documents(spark, data_dir), as_bytes=True).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(text, 256) AS kept_sha256",
        "spans",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    components = simhash_components(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    return with_checksums(pack_for_training(_read_documents(spark, data_dir))).drop(
        "ids"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of the four base phrases."""
    return license_report(_read_documents(spark, data_dir))


def license_report(docs: DataFrame) -> DataFrame:
    scanned = scan_licenses(docs).selectExpr(
        "*", "filter(detections, detection -> detection.is_base) AS base"
    )
    return scanned.selectExpr(
        *("doc_id", "n_words", "bigint(size(base)) AS n_base"),
        *("array_min(base.start) AS first_word", "array_max(base.start) AS last_word"),
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        *("array_join(labels, ',') AS labels", "score", "detections"),
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    return pack_documents(
        tokenise(docs, vocabulary_path(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID)
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_raw_table(spark, data_dir, "documents"))
