"""CSV support for sweep tables: loading files with different headers, schema inference and lossless export.

Spark's CSV reader applies one header to all files, so this module parses each file against its own header instead.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row

from heliosweep.functions.numbers import parse_decimal, parse_integer
from heliosweep.functions.sql import named, quoted, explode_records, text
from heliosweep.operators.cleaning import nullify_non_finite
from heliosweep.operators.joins import LookupTable
from heliosweep.runtime import materialise
from heliosweep.schema import MAX_COLUMNS, METRICS, PARAMETERS
from heliosweep.sources.files import FILE_KEYS, FileSet
from heliosweep.sources.splits import number_pieces
from heliosweep.sources.store import Store

UNNAMED_PREFIX = "unnamed: "

_LINE_END_PATTERN = r"\r?\n|\r\z|\A\uFEFF"
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_NULL_TOKENS = "('', 'nan', 'inf', '-inf')"


def _parse_boolean(token: str) -> str:
    return f"CASE lower({token}) WHEN 'true' THEN true WHEN 'false' THEN false END"


# Parser for each data type, in order of inference precedence. Values that cannot be parsed become null.
_PARSERS = {
    "boolean": _parse_boolean,
    "bigint": parse_integer,
    "double": parse_decimal,
    "string": str,
}


def split_lines(files: FileSet) -> DataFrame:
    """Return one row per non-empty line, with the ``FILE_KEYS`` columns, its ``fields`` and the header ``names``.

    The header line has ``row_no`` 0 and ``status`` 'header'. Other lines are either 'accepted' or rejected with status
    'unclosed_quote' or 'field_count'. Rejected lines retain the raw ``line``. Header names are lowercased, empty names
    are replaced with positional ones, and duplicates after the first occurrence are null.
    """
    small_files = files.whole.select(
        *FILE_KEYS,
        *named(
            lines=f"array_remove(split(string(content), r'{_LINE_END_PATTERN}'), '')"
        ),
    )
    lines = _with_header_names(small_files, "get(lines, 0)").selectExpr(
        *FILE_KEYS, "names", "posexplode_outer(lines) AS (row_no, line)"
    )
    lines = lines.filter("line IS NOT NULL")
    if (pieces := files.pieces("\n")) is not None:
        non_empty, _ = number_pieces(pieces, "piece NOT IN (X'', X'0D')")
        line_expr = "string(if(endswith(piece, X'0D'), substring(piece, 1, length(piece) - 1), piece))"
        numbered = non_empty.select(*FILE_KEYS, *named(row_no="rank", line=line_expr))
        headers = LookupTable.of(
            _with_header_names(numbered.filter("row_no = 0"), "line").select(
                "path", "names"
            ),
            ["path"],
        )
        lines = lines.unionByName(headers.attach(numbered, row_id="row_no"))

    status_expr = """CASE WHEN row_no = 0 THEN 'header'
                     WHEN (length(line) - length(replace(line, '"'))) % 2 = 1 THEN 'unclosed_quote'
                     WHEN size(fields) != size(names) THEN 'field_count' ELSE 'accepted' END"""
    # Use a generator so each line is split once. In a projection, every downstream filter would re-evaluate the split.
    validated = lines.selectExpr(
        "*", explode_records([{"fields": _fields("line")}])
    ).select("*", *named(status=status_expr))
    output_columns = named(
        row_no="bigint(row_no)",
        status="status",
        line="if(status = 'accepted', NULL, line)",
    )
    return validated.select(*FILE_KEYS, *output_columns, "names", "fields")


def parse_sweep_rows(
    lines: DataFrame,
    parameters: Sequence[str] = PARAMETERS,
    extra_columns: Sequence[Row] = (),
) -> DataFrame:
    """Parse fields into the sweep table schema. Missing columns, empty fields and unparseable values become null.

    ``extra_columns`` are additional rows from `infer_table_columns`, which are parsed as their inferred types.
    """
    parsers = {
        "source_file": lambda field: f"nullif({field}, '')",
        "step": parse_integer,
    }
    parsers |= dict.fromkeys((*parameters, *METRICS), parse_decimal) | {
        "simulation_failed": _parse_boolean
    }
    return _parse_fields(lines, parsers | _get_inferred_parsers(extra_columns))


def parse_typed_table(lines: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Parse fields into the columns from `infer_table_columns`, prefixing metadata columns with ``_`` on collision."""
    parsers = _get_inferred_parsers(columns)
    metadata_columns = lines.drop("names", "fields").columns
    prefix = ""
    while any(prefix + name in parsers for name in metadata_columns):
        prefix += "_"
    return _parse_fields(
        lines.withColumnsRenamed({name: prefix + name for name in metadata_columns}),
        parsers,
    )


def profile_columns(lines: DataFrame, file_id: str) -> DataFrame:
    """Return one row per file and ``column_name`` with its file- and table-level types, value count, min and max.

    Each value is encoded as a bitmask of the types it can be parsed as. The masks are merged per file and then per
    table with a bitwise AND, which is order-independent and allows partial aggregation before the shuffle. 'nan' and
    'inf' are treated as missing, like empty fields.
    """
    cells = (
        lines.filter("status IN ('header', 'accepted')")
        .selectExpr(
            file_id, "row_no", "posexplode(arrays_zip(names, fields)) AS (place, cell)"
        )
        .select(
            "*",
            *named(
                column_name="cell.names",
                value=f"if(row_no = 0, NULL, {_null_if_missing('cell.fields')})",
            ),
        )
        .filter("column_name IS NOT NULL")
        .select("*", *named(number=parse_decimal("value")))
    )
    parse_exprs = {dtype: parse("value") for dtype, parse in _PARSERS.items()} | {
        "double": "number"
    }
    type_mask = " + ".join(
        f"if({expr} IS NULL, 0, {1 << bit})"
        for bit, expr in enumerate(parse_exprs.values())
    )
    aggs = {
        "fits": f"bit_and(if(value IS NULL, NULL, {type_mask}))",
        "n_values": "count(value)",
        "place": "min(place)",
    }
    aggs |= {
        f"{stat}_{name}": f"{stat}({name})"
        for name in ("number", "value")
        for stat in ("min", "max")
    }
    by_file = materialise(cells.groupBy(file_id, "column_name").agg(*named(aggs)))

    table_type = named(
        table_type=f"coalesce({_infer_type_expr('bit_and(fits)')}, 'double')"
    )
    by_column = by_file.groupBy("column_name").agg(*table_type)
    is_numeric = "table_type IN ('bigint', 'double')"
    return (
        LookupTable.of(by_column, ["column_name"])
        .attach(by_file, row_id=file_id)
        .select(
            *(
                file_id,
                "column_name",
                *named(file_type=_infer_type_expr("fits")),
                "table_type",
                "n_values",
            ),
            *named(
                {
                    f"{stat}_number": f"if({is_numeric}, {stat}_number, NULL)"
                    for stat in ("min", "max")
                }
            ),
            *named(
                {
                    f"{stat}_text": f"if(table_type = 'string', {stat}_value, NULL)"
                    for stat in ("min", "max")
                }
            ),
            *named(place="place", has_numbers="min_number IS NOT NULL"),
        )
    )


def infer_table_columns(profile: DataFrame) -> list[Row]:
    """Collect ``column_name``, ``table_type``, ``n_values`` and ``has_numbers`` for each column, in header order."""
    aggs = named(
        place="min(place)", n_values="sum(n_values)", has_numbers="bool_or(has_numbers)"
    )
    column_stats = profile.groupBy("column_name", "table_type").agg(*aggs)
    columns = column_stats.orderBy("place", "column_name").take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_COLUMNS} columns; some files may lack a header"
        )
    return columns


def export_by_study(
    runs: DataFrame, store: Store, name: str, order_by: list[str]
) -> DataFrame:
    """Write sorted CSV files partitioned by study and return the output as read back from storage.

    Range partitioning spreads a large study over many files and keeps a small one in one or two.
    """
    column_exprs = {
        column: f"nullif({quoted(column)}, '')" if dtype == "string" else quoted(column)
        for column, dtype in runs.dtypes
    }
    export_df = nullify_non_finite(runs).select(*named(column_exprs, study="study_id"))
    sorted_df = export_df.repartitionByRange("study", *order_by).sortWithinPartitions(
        "study", *order_by
    )
    return store.write(name, sorted_df, "csv", partition_by=["study"]).drop("study")


def _parse_fields(
    lines: DataFrame, parsers: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    cells = {
        f"cell{i}": f"get(fields, int(array_position(names, {text(name)})) - 1)"
        for i, name in enumerate(parsers)
    }
    values = {name: parse(cell) for (name, parse), cell in zip(parsers.items(), cells)}
    return lines.select("*", *named(cells)).select(
        *lines.drop("names", "fields").columns, *named(values)
    )


def _get_inferred_parsers(columns: Sequence[Row]) -> dict[str, Callable[[str], str]]:
    return {
        column.column_name: (_PARSERS | {"string": _null_if_missing})[column.table_type]
        for column in columns
    }


def _null_if_missing(field: str) -> str:
    return f"if(lower({field}) IN {_NULL_TOKENS}, NULL, {field})"


def _infer_type_expr(type_mask: str) -> str:
    cases = (
        f"WHEN {type_mask} & {1 << bit} > 0 THEN {text(dtype)}"
        for bit, dtype in enumerate(_PARSERS)
    )
    return f"CASE {' '.join(cases)} END"


def _with_header_names(files: DataFrame, header: str) -> DataFrame:
    header_names = f"transform({_fields(f'lower({header})')}, (name, i) -> if(name = '', concat('{UNNAMED_PREFIX}', i), name))"
    deduplicated_names = "transform(given, (name, i) -> if(array_position(given, name) = i + 1, name, NULL))"
    return files.select("*", *named(given=header_names)).select(
        *files.columns, *named(names=deduplicated_names)
    )


def _fields(line: str) -> str:
    """Build a SQL expression that splits a line into fields, stripping enclosing quotes and unescaping doubled ones."""
    unquoted = """if(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    quote_aware = f"transform(regexp_extract_all(concat({line}, ','), r'{_FIELD_PATTERN}'), field -> {unquoted})"
    return f"""if(contains({line}, '"'), {quote_aware}, split({line}, ','))"""
