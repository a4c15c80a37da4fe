"""Convert the simulator's parameter labels to column names, and column names to plot labels."""

from heliosweep.functions.sql import text

# Substrings that mark a parameter as a candidate for log scaling.
LOG_KEYWORDS = (
    "doping",
    "donor",
    "acceptor",
    "density",
    "na",
    "nd",
    "nt",
    "concentration",
    "defect",
)
LOG_PREFIX = "log10_"

# Unit symbols and their ASCII replacements in column names.
_UNIT_REPLACEMENTS = (("µ", "u"), ("/", "per"), ("³", "3"), ("²", "2"))

# Feature name substrings and their replacements in plot labels, applied in order.
_LABEL_REPLACEMENTS = (
    ("log10_", "log₁₀ "),
    ("_", " "),
    ("um", "(µm)"),
    ("1cm3", "(cm⁻³)"),
    ("cm3", "(cm⁻³)"),
    ("eV", "(eV)"),
    ("pct", "(%)"),
)

_WHITE_SPACE = " \t\n\r\f\v"


def has_log_keyword(name: str) -> bool:
    return any(keyword in name.lower() for keyword in LOG_KEYWORDS)


def strip(value: str) -> str:
    """Strip leading and trailing whitespace; ``trim`` would remove only spaces."""
    return f"btrim({value}, {text(_WHITE_SPACE)})"


def file_stem(path: str) -> str:
    """Extract the file name without its directory or final extension."""
    return rf"regexp_replace(substring_index({path}, '/', -1), r'\.[^.]*\z', '')"


def clean_name(label: str) -> str:
    """Join layer, quantity and unit: 'p-absorber (L2)>>thickness[µm]' becomes 'absorber_thickness_um'."""
    layer = strip(
        rf"substring_index(regexp_extract({label}, r'(?s)\A(.*?)\(L\d+\)'), '-', -1)"
    )
    quantity = strip(
        rf"if(contains({label}, '>>'), regexp_extract({label}, r'>>([^\[]*)'), {label})"
    )
    unit = _apply_replacements(
        rf"regexp_extract({label}, r'\[([^\]]*)\]')", _UNIT_REPLACEMENTS
    )
    parts = (
        layer,
        f"replace({quantity}, '/', '_per_')",
        rf"regexp_replace({unit}, r'[^\pL\pN_]', '')",
    )
    return (
        f"btrim(regexp_replace(concat_ws('_', {', '.join(parts)}), '[ _]+', '_'), '_')"
    )


def feature_name(param_name: str, is_log_scaled: str) -> str:
    return f"concat(if({is_log_scaled}, {text(LOG_PREFIX)}, ''), {param_name})"


def display_name(feature: str) -> str:
    return _apply_replacements(feature, _LABEL_REPLACEMENTS)


def _apply_replacements(value: str, replacements: tuple[tuple[str, str], ...]) -> str:
    for old, new in replacements:
        value = f"replace({value}, {text(old)}, {text(new)})"
    return value
