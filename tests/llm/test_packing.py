import itertools
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from heliosweep.llm import queries
from heliosweep.llm.cutting_stock import solve_lp_relaxation, solve_integer_patterns
from heliosweep.llm.packing import assemble_sequences, pack_documents
from heliosweep.llm.tokenising import tokenise
from heliosweep.llm.vocabularies import vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, sorted_rows, random_text, read
from tests.support import to_pandas


def encode_token_ids(
    texts: list[str | None], tokenizer_file: str = queries.PACKING_TOKENIZER_FILE
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        ).tobytes()
        for text in texts
    ]


def check_padding_fraction(pieces: pd.DataFrame, capacity: int) -> float:
    """Assert that each sequence's pieces are contiguous and within capacity, then return the padding fraction."""
    sorted_pieces = pieces.sort_values(["sequence_id", "offset"])
    ends = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        (sorted_pieces.offset == ends - sorted_pieces.length).all()
        and ends.max() <= capacity
        and sorted_pieces.length.min() > 0
    )
    return 1 - pieces.length.sum() / capacity / pieces.sequence_id.nunique()


def test_packs_all_sample_tokens_with_little_padding(sample):
    rows = read(sample, "documents")
    pieces = sample.run(queries.packed_pieces)
    assert check_padding_fraction(pieces, 2048) < 0.025
    for row, ids in zip(rows, encode_token_ids([row["text"] for row in rows])):
        doc_pieces = pieces[pieces.doc_id == row["doc_id"]].sort_values("start")
        assert [*doc_pieces.start, len(ids) // 4] == [
            0,
            *doc_pieces.length.cumsum(),
        ] and set(doc_pieces.doc_tokens) == {len(ids) // 4}
        assert list(doc_pieces.ids_crc32) == [
            zlib.crc32(ids[4 * start : 4 * (start + n)])
            for start, n in zip(doc_pieces.start, doc_pieces.length)
        ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    texts = [*EDGE_CASE_TEXTS, "z" * 5_000, random_text(0, 10_000)]
    actual = tokenise(
        documents(spark, enumerate(texts)), vocabulary_path(name), end_id=1
    ).collect()
    assert [bytes(row.ids) for row in sorted(actual)] == encode_token_ids(texts, name)


def test_column_generation_solves_a_textbook_instance():
    """Use Chvátal's cutting-stock example (roll width 100), where first-fit decreasing is suboptimal."""
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97]) * 100
    patterns, amounts = solve_lp_relaxation(sizes, demand, 100)
    assert amounts.sum() == pytest.approx(
        45_225, abs=0.01
    ) and amounts @ patterns == pytest.approx(demand, abs=0.01)
    assert (patterns @ sizes <= 100).all() and sum(
        count for _, count in solve_integer_patterns(sizes, demand, 100)
    ) == 45_225


def test_lp_relaxation_matches_exhaustive_basis_search():
    sizes = np.array([5, 7, 11])
    rng = np.random.default_rng(0)
    patterns = [p for p in itertools.product(range(5), repeat=3) if 0 < p @ sizes <= 23]
    bases = np.array(
        [
            basis
            for basis in itertools.combinations(patterns, 3)
            if abs(np.linalg.det(basis)) > 0.5
        ]
    )
    for demand in rng.integers(1_000, 9_000, (10, 3)):
        amounts = demand @ np.linalg.inv(bases)
        optimum = amounts[(amounts > -1e-9).all(axis=1)].sum(axis=1).min()
        assert solve_lp_relaxation(sizes, demand, 23)[1].sum() == pytest.approx(
            optimum, abs=1
        )


@pytest.mark.parametrize(
    ("lengths", "n_pieces"), [([40, 24, 17, 47, 128] * 60, 360), ([33] * 256, 384)]
)
def test_splits_documents_only_where_patterns_would_waste_capacity(
    spark, as_if_huge, lengths, n_pieces
):
    rows = [
        (None if n % 2 else 7, np.arange(length, dtype="<u4").tobytes())
        for n, length in enumerate(lengths)
    ]
    pieces = to_pandas(
        pack_documents(
            spark.createDataFrame(
                [*rows, (8, None), (9, b"")], "doc_id long, ids binary"
            ),
            64,
        )
    )
    assert (
        check_padding_fraction(pieces, 64) == 0
        and len(pieces) == n_pieces
        and pieces.length.sum() == sum(lengths)
    )
    assert all(
        row.ids == np.arange(row.start, row.start + row.length, dtype="<u4").tobytes()
        for row in pieces.itertuples()
    )


@pytest.mark.parametrize("length", [5, 9])
def test_short_documents_leave_little_padding(spark, length):
    tokens_df = spark.range(200_000 // length).selectExpr(
        "id AS doc_id", f"binary(repeat('abcd', {length})) AS ids"
    )
    assert (
        check_padding_fraction(to_pandas(pack_documents(tokens_df).drop("ids")), 2048)
        < 0.02
    )
    assert pack_documents(tokens_df.limit(0)).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    pieces_df = spark.createDataFrame(
        [(*row[:2], np.array(row[2], "<u4").tobytes()) for row in rows],
        "sequence_id long, offset long, ids binary",
    )
    assert sorted_rows(assemble_sequences(pieces_df, 6, pad_id=9).collect()) == [
        (0, [5, 6, 7, 9, 9, 9], [2, 1]),
        (1, [1, 2, 3, 4], [4]),
    ]
