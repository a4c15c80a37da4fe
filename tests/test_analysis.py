"""End-to-end tests from input files to the report, using synthetic result files."""

import itertools
import math
from dataclasses import replace

import pytest

from heliosweep import cli
from heliosweep.schema import detect_parameters
from heliosweep.sources.store import Store
from tests.awkward import block, device


def write_sweep(path, thicknesses) -> str:
    """Write a sweep over two parameters unknown to the library, ending with one unphysical step."""
    thickness = "p-Xy (L2)>>thickness[µm]"
    doping = "p-Xy (L2)>>doping [1/cm3]"
    blocks = [
        block(
            step,
            [f"{thickness}: {t}", f"{doping}: {n}"],
            eta=str(device(1, 0, t, n)["pce_pct"]),
        )
        for step, (t, n) in enumerate(
            itertools.product(thicknesses, [10 ** (13 + i / 3) for i in range(15)]), 1
        )
    ]
    path.write_bytes(
        "".join([*blocks, block(len(blocks) + 1, (), eta="31")]).encode("latin-1")
    )
    return str(path)


def test_cli_merges_files_and_runs_search(spark, tmp_path, capsys):
    out_args = ["--out", str(tmp_path / "out")]
    first = write_sweep(tmp_path / "a.iv", [0.3, 0.5, 0.7])
    second = write_sweep(tmp_path / "b.iv", [0.9, 1.1, 1.3])
    cli.main(
        ["analyse", first, *out_args, "--absorber", "CaZrSe3", "--stages", "parse"]
    )
    stage_args = ["--stages", "parse", "prepare", "report"]
    cli.main(
        [
            "analyse",
            first,
            second,
            *out_args,
            "--absorber",
            "CaZrSe3",
            "--merge",
            *stage_args,
        ]
    )
    assert "n_simulations | 90" in capsys.readouterr().out

    cli.main(["search", *out_args, "--n-init", "10", "--n-guided", "15"])
    optimum = Store(spark, out_args[1]).read("search/optima").first()
    assert (
        optimum.gap,
        optimum.n_evals,
        optimum.savings_pct,
        optimum.xy_thickness_um,
    ) == (0, 25, 72.2, 0.9)


def test_cli_imports_csv_with_custom_parameters(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Xy_thickness_um,note,PCE_pct,Voc_V\n0.5,ok,10,0.5\n0.7,ok,11,0.6\n0.7,ok,11,0.6\n"
    )
    (tmp_path / "b.csv").write_text("PCE_pct,xy_thickness_um,gap v1.2\n12,0.9,1.3\n")
    out_dir = tmp_path / "out"
    cli.main(
        [
            "import-csv",
            str(tmp_path / "a.csv"),
            str(tmp_path / "b.csv"),
            "--out",
            str(out_dir),
        ]
    )
    runs = Store(spark, out_dir).read("runs")
    assert detect_parameters(runs) == ["xy_thickness_um", "gap v1.2"]
    rows = sorted((run.run_id, run.xy_thickness_um, run.note) for run in runs.collect())
    assert rows == [(1, 0.5, "ok"), (2, 0.7, "ok"), (4, 0.9, None)]


def test_watched_files_reach_prepare_stage(spark, tmp_path):
    command = ["watch", str(tmp_path / "inbox"), "--out", str(tmp_path / "out")]
    for subdir, thicknesses in (("first", [0.3]), ("again, longer", [0.3, 0.5])):
        (tmp_path / "inbox" / subdir).mkdir(parents=True)
        write_sweep(tmp_path / "inbox" / subdir / "sweep.iv", thicknesses)
        cli.main(command)
    write_sweep(tmp_path / "inbox" / "_late.iv", [0.7])
    cli.main(command)
    cli.main(["analyse", *command[2:], "--stages", "prepare"])
    store = Store(spark, tmp_path / "out")
    assert store.read("runs").count() == store.read("prepared").count() == 30 + 2 + 16


def test_cli_runs_queries_and_reports_missing_input(odd, tmp_path, capsys):
    cli.main(["query", "distinct_runs", odd.folder, "--out", str(tmp_path)])
    assert Store(odd.spark, tmp_path).read("results/distinct_runs").count() == len(
        odd.stated("distinct_runs")
    )
    with pytest.raises(SystemExit):
        cli.main(["analyse", str(tmp_path), "--out", str(tmp_path)])
    assert "No *.iv file found" in capsys.readouterr().err
