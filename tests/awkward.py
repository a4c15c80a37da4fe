"""Small input tables covering edge cases. All data, including the malformed files, is synthetic."""

import itertools
import math
from datetime import UTC, datetime, timedelta

import numpy as np

from heliosweep.schema import PARAMETERS, TARGETS

THICKNESS, ACCEPTOR, BUFFER, DONOR, BANDGAP, DEFECT, HTL = PARAMETERS
START_TIME = datetime(2025, 3, 1, 23, 30, tzinfo=UTC)
NAN, INF = math.nan, math.inf


def make_all_tables() -> dict[str, list[dict]]:
    runs = sweep_runs()
    return {
        "sweep_runs": runs,
        "iv_files": iv_files(),
        "csv_exports": csv_exports(),
        "sweep_plans": sweep_plans(),
        "evaluations": evaluations(runs),
        "recipes": recipes(runs),
        "absorbers": [
            {"absorber": "Aa", "sq_limit_pct": 25.0},
            {"absorber": "Bb", "sq_limit_pct": None},
            {"absorber": "Cc", "sq_limit_pct": NAN},
        ],
        "param_bounds": [
            {"absorber": "Aa", "feature": THICKNESS, "lo": 0.3, "hi": 3.0},
            {"absorber": "Aa", "feature": f"log10_{ACCEPTOR}", "lo": 13.0, "hi": 17.0},
            {"absorber": "Aa", "feature": BUFFER, "lo": 0.1, "hi": 0.1},
            {
                "absorber": "Aa",
                "feature": "log10_interface_density_1percm3",
                "lo": 1.0,
                "hi": 2.0,
            },
            {"absorber": "Aa", "feature": "affinity_ev", "lo": 1.0, "hi": 2.0},
            {"absorber": "Aa", "feature": "temperature", "lo": 1.0, "hi": 2.0},
        ],
        "model_trees": model_trees(),
    }


def device(
    study_id: int,
    step: int,
    thickness=1.0,
    acceptor=1e15,
    buffer=0.1,
    donor=1e16,
    **overrides,
) -> dict:
    """Build a run whose metrics follow a smooth response surface."""
    pce = 3 + 15 * math.exp(
        -((thickness - 0.9) ** 2) - (math.log10(acceptor) - 15.6) ** 2 / 6 - 2 * buffer
    )
    return {
        "study_id": study_id,
        "absorber": "Aa",
        "source_file": "grid",
        "step": step,
        **{
            THICKNESS: thickness,
            ACCEPTOR: acceptor,
            BUFFER: buffer,
            DONOR: donor,
            BANDGAP: 1.4,
        },
        **{
            "voc_v": 0.3 + pce / 30,
            "jsc_ma": 15 + 6 * thickness,
            "ff_pct": 55 + pce,
            "pce_pct": pce,
        },
        "simulation_failed": False,
        **overrides,
    }


def sweep_runs() -> list[dict]:
    grid = itertools.product(
        np.linspace(0.2, 1.6, 8),
        np.logspace(13, 18, 7),
        (0.02, 0.1, 0.2),
        (1e15, 1e16, 1e17),
    )
    runs = [
        device(1, step, *params) for step, params in enumerate(grid, 1) if step % 50
    ]
    runs += [device(1, 9, source_file="copies", pce_pct=19.0)] * 70
    edge_cases = [
        *(
            {"pce_pct": value}
            for value in (
                None,
                NAN,
                INF,
                -INF,
                -1.0,
                0.0,
                -0.0,
                25.0,
                25.0,
                25.01,
                40.0,
            )
        ),
        *(
            {"absorber": name, "pce_pct": 30.0}
            for name in (None, "aa", "Aa ", "", "Bb", "Cc")
        ),
        *(
            {"source_file": name}
            for name in (
                None,
                None,
                "",
                ' a "b", é ',
                "two\nlines",
                "back\\slash",
                "cr\r\nlf\r",
            )
        ),
        *({"source_file": name} for name in ('"', '""', '\\"', "#", " ", "null", "\t")),
        *({"simulation_failed": flag} for flag in (True, None, False)),
        *(
            {"step": -1},
            {"ff_pct": 101.0},
            {"jsc_ma": NAN},
            {"jsc_ma": None},
            {"voc_v": INF},
            {DONOR: 0.0},
        ),
        *({THICKNESS: value} for value in (None, NAN, INF)),
        *(
            {DEFECT: 1e5, HTL: 0.05},
            {DEFECT: 1e14, HTL: 0.08},
            {DEFECT: 1.2345678901234567e18},
        ),
    ]
    runs += [
        device(2, i, 0.2 + i % 9 / 8, 10.0 ** (13 + i % 5)) | overrides
        for i, overrides in enumerate(edge_cases)
    ]
    runs += [device(3, 1, absorber=None)]
    runs += [device(4, step, simulation_failed=True) for step in (1, 2)]
    runs += [
        device(-5, step, step / 10, absorber="Bb", pce_pct=7.0) for step in range(1, 16)
    ]
    iv_file_values = {
        ACCEPTOR: None,
        BUFFER: None,
        DONOR: None,
        BANDGAP: None,
        **dict(zip(TARGETS, (0.9, 20, 70, 12.6))),
    }
    runs += [
        device(6, step, 0.5, source_file="known") | iv_file_values
        for step in (1, 2, 2, 3)
    ]
    interval = timedelta(minutes=7)
    return [
        run | {"run_id": 3 * i - 10, "simulated_at": START_TIME + i * interval}
        for i, run in enumerate(runs)
    ]


def block(
    step: int,
    lines=("p-absorber (L2)>>thickness[µm]:\t 5.0e-01",),
    voc="0.9",
    eta="12.6",
    of=" of 4",
) -> str:
    metrics = (
        f"Voc = {voc} Volt\n" * (voc is not None)
        + f"Jsc=2.0E+01 mA/cm2\nFF =\t70\t%\neta = {eta} %\n"
    )
    section = "**Batch parameters**\n" + "".join(f"{line}\n" for line in lines)
    header = f"Batch simulation # 2  step  {step}{of}\ncell temperature: 300 K\n"
    return "\n".join([header, section, "    v(V)  j\n 0 -20\n", metrics, ""])


def iv_files() -> list[dict]:
    edge_case_lines = (
        "Main-p-absorber (L3)>>shallow  acceptor density [1/cm³]: +1.5E15 ",
        "back - HTL (L1)>>thickness [µm]: .05",
        "p-absorber (L2)>>thickness[µm]: 1",
        "p-absorber (L2)>>thickness[µm]: auto",
        "couche fenêtre (L5)>>épaisseur[µm]: mode: 0.25",
        "ETL-buffer (L3)>>anion/cation ratio: 1d",
        "lamp power v1.2 `a`[%]: 80",
        "it's a \\ thing: 1e999",
        *("Step: 7", "start: 1", "sweep: 2", "origin: 3"),
        ": 3",
        "no colon here",
    )
    valid_content = "preamble\n" + "".join(block(step) for step in range(1, 5))
    files = [
        ("a/known.iv", valid_content),
        ("b/known.iv", valid_content.replace("\n", "\r\n")),
        ("c/known.iv", block(2, eta="13.5") + block(2, eta="13.7")),
        (
            "a/odd v2.1, é.iv",
            block(1, edge_case_lines)
            + block(1, (*edge_case_lines, "extra: 1"))
            + block(2, ())
            + block(3, of=""),
        ),
        (
            "a/_broken.iv",
            block(1, voc=None)
            + block(2, voc="1.2.3")
            + block(3, eta="1e999")
            + block(4, eta="-2"),
        ),
        (
            "a/false marker.iv",
            block(1, eta="40").replace(
                "Voc", "Batch simulation # 3 aborted\nVoc = 0.5 Volt\nVoc"
            ),
        ),
        (
            "a/unended.iv",
            "Batch simulation #1step 1 of 1\nVoc=1Volt\n**Batch parameters**\nx: 1",
        ),
        ("a/table.iv", block(5).replace("\n\n    v(V)", "\n    v(V)")),
        ("a/cut.iv", block(1)[:60]),
        *(("a/no markers.iv", "nothing"), ("a/empty.iv", ""), ("a/absent.iv", None)),
        *(
            ("a/upper.IV", valid_content),
            ("a/old.iv.bak", valid_content),
            ("a/absent.log", None),
        ),
    ]
    metadata = {"study_id": 6, "absorber": "Aa"}
    return [
        metadata
        | {
            "file_id": 7 * i - 7,
            "file_path": path,
            "written_at": START_TIME + timedelta(days=min(i, 1)),
        }
        | {"content": None if text is None else text.encode("latin-1")}
        for i, (path, text) in enumerate(files)
    ]


def csv_exports() -> list[dict]:
    contents = [
        "step,PCE_pct,source_file,simulation_failed\n"
        + "".join(f"{i},{i / 7},long,False\n" for i in range(60)),
        '"Source_File",pce_pct,PCE_PCT,note,Step\r\n"a, ""b""",1e1,2,x,+3\r\n\r\n" é ","71,5",2,,3.0\r\n"",1d,,"",\r\n',
        'step,voc_v,simulation_failed\n1,#VALUE,TRUE\n2,1e999,yes\n3,0.5\n4,0.5,false,\n5,"0.5,true\n \n6,.5,\n6,.5,',
        "step,voc_v\n",
        "",
        "\nunknown\n1\n",
    ]
    return [
        {"export_id": i, "study_id": i % 2, "written_at": START_TIME, "content": c}
        for i, c in enumerate(contents)
    ]


def sweep_plans() -> list[dict]:
    def axis(name=THICKNESS, lo=0.2, hi=1.6, n=3, spacing="linear") -> dict:
        return {
            "param_name": name,
            "min_value": lo,
            "max_value": hi,
            "n_points": n,
            "spacing": spacing,
        }

    grid = [
        axis(n=8),
        axis(ACCEPTOR, 1e13, 1e18, 7, "log"),
        axis(BUFFER, 0.02, 0.2),
        axis(DONOR, 1e15, 1e17, 3, "log"),
    ]
    invalid_axes = [
        [],
        [None],
        [axis(), axis()],
        [axis("other")],
        [axis(None)],
        [axis(n=0)],
        [axis(n=None)],
    ]
    invalid_axes += [[axis(lo=NAN)], [axis(hi=INF)], [axis(lo=0.0, spacing="log")]]
    invalid_axes += [[axis(spacing="Log")], [axis(spacing=None)]]
    plans = [
        (1, "grid", grid),
        (1, "grid", grid),
        (1, "never run", grid[:3]),
        (4, "grid", [axis(lo=2.0, hi=1.0)]),
    ]
    plans += [
        (99, "lone", [axis(HTL, n=1), axis(BANDGAP, -1.0, 1.0)]),
        *((2, "grid", axes) for axes in invalid_axes),
    ]
    return [
        {"plan_id": i, "study_id": s, "source_file": name, "axes": axes}
        for i, (s, name, axes) in enumerate(plans)
    ]


def evaluations(runs: list[dict]) -> list[dict]:
    def runs_for(study_id: int) -> list[dict]:
        return [run for run in runs if run["study_id"] == study_id]

    unmatched = [
        {"run_id": None, "pce_pct": NAN},
        {"run_id": 10**12, "pce_pct": 26.0},
        runs_for(3)[0],
    ]
    evaluated_runs = {
        1: runs_for(1)[::9] + runs_for(1)[:1],
        2: unmatched + runs_for(2)[::3],
        3: runs_for(3),
        4: runs_for(4),
        -5: runs_for(-5)[:2],
        77: unmatched[:1],
    }
    log = [
        run | {"study_id": study_id, "n_eval": n + n // 10, "evaluated_at": START_TIME}
        for study_id, entries in evaluated_runs.items()
        for n, run in enumerate(entries, 1)
    ]
    return log[::-1] + log[::4]


def recipes(runs: list[dict]) -> list[dict]:
    rng = np.random.default_rng(5)
    proposals = [
        device(1, 0, rng.uniform(0, 2), 10 ** rng.uniform(12, 19), rng.uniform(0, 0.25))
        for _ in range(70)
    ]
    proposals += [runs[0], runs[500], device(1, 0, 0.3), device(3, 0, 5.0)]
    proposals += [device(4, 0), device(88, 0), device(-5, 0, 0.25)]
    proposals += [
        device(s, 0) | {name: v}
        for s in (1, 2)
        for name in (ACCEPTOR, BANDGAP)
        for v in (None, NAN, -INF, 0.0)
    ]
    rows = [
        recipe | {"recipe_id": i, "submitted_at": START_TIME}
        for i, recipe in enumerate(proposals)
    ]
    return rows + rows[::5]


def make_random_tree(rng: np.random.Generator, depth: int) -> list[dict]:
    """Build a random tree with right subtrees listed first, thresholds equal to data values, and repeated features."""
    thresholds = {THICKNESS: (0.2, 0.5, 1.0), ACCEPTOR: (1e14, 1e15), BUFFER: (0.1,)}
    thresholds |= {DONOR: (0.0, 1e16), DEFECT: (1e6,)}
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        index = len(nodes)
        nodes.append(
            {"cover": int(rng.integers(1, 50)), "leaf_value": rng.normal(10, 5)}
        )
        if remaining_depth and (remaining_depth == depth or rng.random() < 0.8):
            feature = str(rng.choice(list(thresholds)))
            right = build_subtree(remaining_depth - 1)
            left = build_subtree(remaining_depth - 1)
            split = {
                "left_child": left,
                "right_child": right,
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
            }
            nodes[index] = {
                "feature": feature,
                "threshold": rng.choice(thresholds[feature]),
                **split,
            }
        return index

    build_subtree(depth)
    return nodes


def model_trees() -> list[dict]:
    rng = np.random.default_rng(3)
    depths = {
        ("pce_pct", "boosted"): (0, 1, 3, 4, 8),
        ("voc_v", "boosted"): (2, 5),
        ("ff_pct", "boosted"): (0,),
        ("pce_pct", "forest"): (8,) * 8,
        ("jsc_ma", "single"): (7,),
    }
    tree_specs = [
        (model, depth) for model, tree_depths in depths.items() for depth in tree_depths
    ]
    return [
        {"tree_id": i, "target": target, "family": family}
        | {"weight": rng.uniform(0.1, 0.6), "nodes": make_random_tree(rng, depth)}
        for i, ((target, family), depth) in enumerate(tree_specs)
    ]
