"""What the queries compute, stated independently in DuckDB SQL. The tests compare the two.

A file's first line may name other files, as in ``-- uses: clean_runs``; they become its named subqueries.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """The complete statement over views named after the input tables."""
    subqueries = ",\n".join(
        f"{part} AS (\n{_text(part)})" for part in _resolve_dependencies(name)
    )
    return f"WITH {subqueries}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _text(name).partition("\n")[0]
    used = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split()
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [*(part for other in used for part in _resolve_dependencies(other)), name]
        )
    )
