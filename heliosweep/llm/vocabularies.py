"""Vocabulary loading: files are read on the driver, and the tokenizer is built once per worker."""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

# Pre-tokenisation regex that GPT-2-style byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_tokenizer_cache = {}


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_worker_cached_loader[T](
    spark: SparkSession, path: str, factory: Callable[..., T], *options: str
) -> Callable[[], T]:
    """Return a loader that tasks call to get the cached result of ``factory(file content, *options)``.

    The content is broadcast, so executors do not need access to the file. Each worker retains only its most recent
    tokenizer, along with that tokenizer's own caches.
    """
    content = Path(path).read_bytes()
    cache_key = (factory.__qualname__, hashlib.sha256(content).digest(), *options)
    broadcast_content = spark.sparkContext.broadcast(content)
    return lambda: _get_or_build(
        cache_key, lambda: factory(broadcast_content.value, *options)
    )


def _get_or_build[T](key: tuple, factory: Callable[[], T]) -> T:
    if key not in _tokenizer_cache:
        _tokenizer_cache.clear()
        _tokenizer_cache[key] = factory()
    return _tokenizer_cache[key]
