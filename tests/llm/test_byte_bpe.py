import base64
import functools
import hashlib
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from heliosweep.llm import queries
from heliosweep.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, make_pretokenizer
from heliosweep.llm.vocabularies import SPLIT_PATTERN, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, sorted_rows, random_text, read

RANKS_PATH = vocabulary_path(queries.MULTILINGUAL_RANKS_FILE)


def make_tiktoken_encoding(
    rank_file: bytes, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return make_tiktoken_encoding(Path(RANKS_PATH).read_bytes())


def test_sample_documents_match_tiktoken(sample, library):
    def expected_row(doc_id: int, text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )

    expected = [
        expected_row(row["doc_id"], row["text"]) for row in read(sample, "documents")
    ]
    assert sorted_rows(
        queries.token_round_trips(sample.spark, sample.folder).collect()
    ) == sorted_rows(expected)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab", max_size=60),
)
@settings(deadline=None, max_examples=200)
def test_merges_match_tiktoken_for_arbitrary_ranks(merged_tokens, text):
    """In arbitrary vocabularies, unlike trained ones, a change at a chunk boundary can affect distant tokens."""
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token.encode()), rank)
        for rank, token in enumerate(["a", "b", *merged_tokens])
    )
    assert ByteBpe(rank_file, "[ab]+").encode(text).tolist() == make_tiktoken_encoding(
        rank_file, "[ab]+"
    ).encode_ordinary(text)


def test_pretokenizer_matches_tiktoken_for_every_character():
    """The vocabulary merges a byte with a preceding letter, digit or punctuation mark, exposing its character class."""
    tokens = [
        prefix + bytes([byte])
        for prefix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    reference = make_tiktoken_encoding(rank_file)
    pretokenize = make_pretokenizer(SPLIT_PATTERN)
    encode_piece = functools.cache(
        make_tiktoken_encoding(rank_file, "(?s).+").encode_ordinary
    )
    for code_points in (range(0xD800), range(0xE000, 0x40000), range(0xE0000, 0xE0200)):
        text = "".join(f"a{c}\n1{c}\n!{c}\n" for c in map(chr, code_points))
        assert [
            token for piece in pretokenize(text) for token in encode_piece(piece)
        ] == reference.encode_ordinary(text)


def test_pretokenizer_matches_regex_on_whitespace_and_contractions():
    text = "".join(
        f"a{c}1{c}!{c} {c}  {c}'s"
        for c in map(chr, [*range(0x500), *range(0x2000, 0x2070)])
    )
    for sample in (text, text + "😀 𝐀"):
        assert make_pretokenizer(SPLIT_PATTERN)(sample) == regex.findall(
            SPLIT_PATTERN, sample
        )


def test_edge_case_texts_round_trip(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 3_001,
        " " * 999 + "x",
        random_text(0, 2_000).replace(" ", ""),
        random_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    encoded = encode_texts(documents(spark, rows), RANKS_PATH, keep=["doc_id", "ids"])
    actual = [
        (row.doc_id, row.ids, bytes(row.decoded))
        for row in decode_ids(encoded, RANKS_PATH, ["doc_id", "ids"]).collect()
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert encode_texts(documents(spark, []), RANKS_PATH).collect() == []


def test_unknown_ids_decode_to_null(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [1, None]), (3, [-1]), (4, [10**6])],
        "doc_id long, ids array<int>",
    )
    assert {row.decoded for row in decode_ids(encoded, RANKS_PATH).collect()} == {None}
