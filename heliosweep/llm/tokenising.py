"""Tokenisation for sequence packing, using a byte-level BPE file in the ``tokenizers`` library format."""

import json

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from heliosweep.llm.texts import decode_utf8, map_rows, utf8
from heliosweep.llm.vocabularies import SPLIT_PATTERN, make_worker_cached_loader

ID_BYTES = 4
_LONG_RUN_LENGTH = 1_000


def tokenise(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row: the full text's token ids plus ``end_id``, as little-endian uint32.

    Null text is treated as empty. No other special tokens are added, and any in the text are encoded as plain text.
    """
    get_tokenizer = make_worker_cached_loader(
        docs.sparkSession, tokenizer_path, FileTokenizer
    )
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    return map_rows(
        docs,
        ["doc_id"],
        [utf8()],
        lambda data: (get_tokenizer().encode(decode_utf8(data)) + end_bytes,),
        "ids binary",
    )


class FileTokenizer:
    """Encodes text to the same token ids as the ``tokenizers`` library.

    If the file defines plain byte-level BPE with ids in merge order, tiktoken computes the same ids six times as fast.
    It is slow on very long words, though, so texts that may contain one fall back to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: bytes):
        self._general = Tokenizer.from_buffer(tokenizer_json)
        self._general.encode_special_tokens = True
        self._general.no_truncation()
        self._general.no_padding()
        ranks = _extract_merge_ranks(json.loads(self._general.to_str()))
        self._fast = ranks and tiktoken.Encoding(
            "file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> bytes:
        chunks = (
            text[end - _LONG_RUN_LENGTH : end]
            for end in range(_LONG_RUN_LENGTH, len(text), _LONG_RUN_LENGTH)
        )
        if self._fast and all(len(chunk.split(None, 1)) == 2 for chunk in chunks):
            ids = self._fast.encode_to_numpy(text, disallowed_special=())
        else:
            ids = self._general.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4").tobytes()


def _extract_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the ids of all single-byte and merged tokens, or None if they do not fully describe the tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_no_preprocessing = not config["normalizer"] and all(
        token["special"] for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or not (is_plain_byte_level and has_no_preprocessing)
    ):
        return None
    # The file encodes printable, non-space Latin-1 bytes as themselves, and the rest as code points from U+0100 up.
    printable = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.__getitem__, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
