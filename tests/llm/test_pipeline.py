import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, documents, random_text


def corpus(spark, rows):
    return documents(spark, rows).selectExpr(
        "*", "'xx' AS lang", "bigint(length(text)) AS n_chars"
    )


def rewrap_text(text: str, words_per_line: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, len(words), words_per_line)
    )


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, generated_code, tmp_path
):
    banner = random_text(1, 12)
    passage = random_text(2, 60)
    essay = random_text(3, 600)
    texts = {n: random_text(100 + n, 200) for n in range(10, 20)} | {
        None: random_text(4, 15_000),
        1: None,
        2: "12 34",
    }
    texts |= {
        3: f"{banner}\n{random_text(5, 50)}",
        4: f"{random_text(6, 50)}\n{banner}",
        5: banner,
    }
    texts |= {6: rewrap_text(essay, 10), 7: rewrap_text(essay, 37)}
    texts |= {
        8: f"{random_text(7, 90)}({passage})",
        9: f"{random_text(8, 90)}[{passage}]",
    }
    expected_changes = [
        {1: ..., 2: ...},
        {4: random_text(6, 50), 5: ...},
        {7: ...},
        {8: f"{random_text(7, 90)}()", 9: f"{random_text(8, 90)}[]"},
    ]
    docs_df = corpus(spark, [*texts.items(), (10, texts[10])])
    n_duplicates = {"language_id": 1, "line_dedup": 1}
    expected_dtypes = docs_df.dtypes
    for (name, stage), changes in zip(corpus_pipeline.STAGES, expected_changes):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        texts = {
            doc_id: text
            for doc_id, text in (texts | changes).items()
            if text is not ...
        }
        rows = docs_df.collect()
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id: row.text for row in rows} == texts
        )
        assert len(rows) == len(texts) + n_duplicates.get(name, 0)
        assert all(
            row.n_chars == len(row.text)
            and {row[column] for column in CONFLICTING_COLUMNS} == {"further"}
            for row in rows
        )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert token_counts.keys() == texts.keys() and sum(
        piece.length for piece in pieces
    ) == sum(token_counts.values())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
