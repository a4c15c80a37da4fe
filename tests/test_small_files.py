"""Tests that the task count does not grow with the number of small input files."""

from pathlib import Path

import pytest

from heliosweep.runtime import parallelism
from heliosweep.sources import files
from tests.support import session_options

N_FILES = 300
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "4m"}


@pytest.fixture
def inbox(tmp_path) -> Path:
    (folder := tmp_path / "inbox").mkdir()
    for index in range(N_FILES):
        (folder / f"{index}.iv").write_text(f"{index};end")
    return folder


def test_whole_file_reads_coalesce_small_files(spark, inbox, capsys):
    with session_options(spark, SMALL_PARTITION_CONF):
        files_df = files.read_files(spark, [str(inbox)], "*.iv").whole
        assert (
            files_df.count() == N_FILES
            and 1 < files_df.rdd.getNumPartitions() <= 2 * parallelism(files_df)
        )
    files_df.explain("formatted")
    assert "LessThanOrEqual(length" in capsys.readouterr().out


def test_split_reads_coalesce_small_files(spark, inbox):
    with session_options(spark, SMALL_PARTITION_CONF):
        records_df = files.read_files(
            spark, [str(inbox)], "*.iv", largest_whole=0
        ).pieces(";")
    assert records_df.select("place").distinct().count() == 2 * N_FILES
    assert 1 < records_df.rdd.getNumPartitions() <= 2 * parallelism(records_df)
