"""Tests for ingest job outputs, using synthetic files. Query results are compared with reference SQL elsewhere."""

import csv

import pandas as pd
import pytest

from heliosweep.functions.sql import text
from heliosweep.plans import ingest as queries
from heliosweep.schema import PARAMETERS, detect_parameters
from heliosweep.sources.store import Store
from tests.awkward import block
from tests.support import assert_same_rows, to_pandas


def test_ingest_writes_all_parameters_and_reports_quality_issues(odd, tmp_path, caplog):
    n_rows = len(odd.run(queries.ingest_iv_files, tmp_path))
    store = Store(odd.spark, tmp_path)
    extra_params = set(detect_parameters(store.read("parsed"))) - set(PARAMETERS)
    assert {
        "couche_fenêtre_épaisseur_um",
        "buffer_anion_per_cation_ratio",
        "param_step",
        "extra",
    } < extra_params
    assert "1 rows above 33 percent, 1 negative, 4 files without rows" in caplog.text

    rejected = (
        odd.stated("iv_blocks")
        .merge(odd.stated("block_texts"))
        .query("status != 'accepted'")
    )
    columns = ["file_id", "block_no", "status", "text"]
    assert_same_rows(
        to_pandas(store.read("quarantine"))[columns],
        rejected.rename(columns={"block": "text"})[columns],
    )

    exported = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("parsed_csv/*/*.csv"))))
    assert (
        len(exported) == n_rows
        and exported.groupby("file_id").step.is_monotonic_increasing.all()
    )


@pytest.mark.parametrize(
    "query", [queries.merge_new_sweeps, queries.upsert_corrected_sweeps]
)
def test_ingest_is_order_independent_and_idempotent(odd, tmp_path, query):
    out_dir = tmp_path / "out"
    odd.changed(tmp_path / "late", iv_files=lambda rows: rows[2:]).run(query, out_dir)
    incremental_result = odd.changed(
        tmp_path / "early", iv_files=lambda rows: rows[:2]
    ).run(query, out_dir)
    assert_same_rows(incremental_result, odd.stated(query.__name__))
    assert_same_rows(odd.run(query, out_dir), incremental_result)


def test_rows_without_upsert_key_are_quarantined_once(odd, tmp_path):
    for _ in range(2):
        odd.run(queries.upsert_corrected_sweeps, tmp_path)
    rows = pd.concat(
        [
            odd.stated(name)[["source_file", "step"]]
            for name in ("finite_runs", "ingest_iv_files")
        ]
    )
    n_missing_key = (rows.source_file.isna() | (rows.step < 0)).sum()
    assert Store(odd.spark, tmp_path).read("without_identity").count() == n_missing_key


def test_merge_preserves_run_ids(odd, tmp_path):
    odd.run(queries.merge_new_sweeps, tmp_path)
    run_ids = to_pandas(Store(odd.spark, tmp_path).read("runs")).run_id
    assert run_ids.is_unique and set(odd.stated("distinct_runs").run_id) < set(run_ids)


def test_merge_without_existing_runs_table(odd, tmp_path):
    odd.spark.read.parquet(f"{odd.folder}/iv_files.parquet").write.parquet(
        f"{tmp_path}/iv_files.parquet"
    )
    expected = odd.changed(tmp_path / "no runs", sweep_runs=lambda _: []).stated(
        "merge_new_sweeps"
    )
    assert_same_rows(
        to_pandas(queries.merge_new_sweeps(odd.spark, str(tmp_path))), expected
    )


def test_malformed_csv_lines_are_quarantined(odd, tmp_path):
    odd.run(queries.load_csv_exports, tmp_path)
    assert sorted(
        map(tuple, Store(odd.spark, tmp_path).read("csv_quarantine").collect())
    ) == [
        (2, 3, "field_count", "3,0.5"),
        (2, 4, "field_count", "4,0.5,false,"),
        (2, 5, "unclosed_quote", '5,"0.5,true'),
        (2, 6, "field_count", " "),
    ]


def test_export_is_partitioned_by_study_sorted_and_overwritten_on_rerun(odd, tmp_path):
    actual = odd.run(queries.export_sweeps_csv, tmp_path / "out")
    files = list(tmp_path.glob("out/export/*/study=*/*.csv"))
    assert {file.parent.name for file in files} == {
        f"study={study_id}" for study_id in actual.study_id
    }
    for file in files:
        with file.open(newline="", encoding="utf-8") as lines:
            rows = list(csv.DictReader(lines))
        sort_keys = [(row["source_file"], int(row["step"])) for row in rows]
        assert list(rows[0]) == list(actual) and sort_keys == sorted(sort_keys)
    subset_tables = odd.changed(tmp_path / "fewer", sweep_runs=lambda rows: rows[:5])
    assert len(subset_tables.run(queries.export_sweeps_csv, tmp_path / "out")) == 5


def test_labels_are_escaped_as_sql_literals(spark):
    label = "it's \\ ${system:user.dir} \\% \t µ"
    assert spark.range(1).selectExpr(text(label)).first()[0] == label
