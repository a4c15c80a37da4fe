"""Strict number handling: a value is either a finite number or null."""

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def parse_decimal(token: str) -> str:
    """Parse a string as a finite double, or null. A plain cast would also accept '1d', 'inf' and hexadecimal."""
    return f"if({token} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({token} AS DOUBLE)')}, NULL)"


def parse_integer(token: str) -> str:
    return f"if({token} RLIKE r'{_INTEGER_PATTERN}', try_cast({token} AS BIGINT), NULL)"


def clip(value: str, lower: str, upper: str) -> str:
    """Clip a value to a range. Null values stay null, and a null bound is ignored."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def ceil_div(dividend: str, divisor: int | str) -> str:
    """Divide and round up, using integer arithmetic to avoid losing bigint precision."""
    return f"(({dividend} + {divisor} - 1) DIV {divisor})"
