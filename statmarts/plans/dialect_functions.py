"""The SQLite functions supported in scripts, mapped to equivalent Spark SQL templates.

In a template, ``{0}`` is the first argument and ``{text0}`` is that argument converted to text
using SQLite's rules.
"""

from string import ascii_lowercase, ascii_uppercase

# SQLite formats reals with 15 significant digits and at least one decimal, and booleans as 0 or 1.
_ROUND_TEMPLATE = "double(format_number(double({0}), '0.00000000000000E0'))"
TO_TEXT_TEMPLATE = (
    r"CASE typeof({0}) WHEN 'boolean' THEN string(int({0})) WHEN 'double' THEN regexp_replace("
    rf"regexp_replace(nullif(format_string('%.15g', {_ROUND_TEMPLATE}), 'null'), r'^(-?\d+)$', '$1.0'), "
    r"r'(\.\d+?)0*(e.*)?$', '$1$2') ELSE string({0}) END"
)
LOWERCASE_TEMPLATE = f"translate({{text0}}, '{ascii_uppercase}', '{ascii_lowercase}')"

# A string is cast to its numeric prefix, or to 0 if it has none.
_TO_NUMBER_TEMPLATE = (
    "CASE WHEN typeof({0}) = 'string' AND ({0}) IS NOT NULL THEN coalesce(try_cast(regexp_extract("
    r"string({0}), r'^\s*([-+]?%s)', 1) AS %s), 0) ELSE CAST({0} AS %s) END"
)
CAST_TEMPLATES = {
    "bigint": _TO_NUMBER_TEMPLATE % (r"\d+", "BIGINT", "BIGINT"),
    "double": _TO_NUMBER_TEMPLATE
    % (r"(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?", "DOUBLE", "DOUBLE"),
    "string": "{text0}",
}

# In SQLite's substr, position 0 is before the first character and a negative length counts backwards.
_SUBSTR_POSITION = "(({1}) + if(({1}) < 0, length({text0}) + 1, 0) + 0 * ({2}))"
_SUBSTR_START = f"greatest({_SUBSTR_POSITION} + least({{2}}, 0), 1)"

# Functions that return text, keyed by name and argument count.
TEXT_FUNCTIONS = {
    ("group_concat", 1): "listagg({distinct} {text0}, ',')",
    ("group_concat", 2): "listagg({text0}, {1})",
    ("lower", 1): LOWERCASE_TEMPLATE,
    ("ltrim", 1): "ltrim({text0})",
    ("ltrim", 2): "trim(LEADING {text1} FROM {text0})",
    ("replace", 3): "replace({text0}, {text1}, {text2})",
    ("rtrim", 1): "rtrim({text0})",
    ("rtrim", 2): "trim(TRAILING {text1} FROM {text0})",
    ("substr", 2): "substr({text0}, {1})",
    (
        "substr",
        3,
    ): f"substr({{text0}}, {_SUBSTR_START}, {_SUBSTR_POSITION} + greatest({{2}}, 0) - {_SUBSTR_START})",
    ("trim", 1): "trim({text0})",
    ("trim", 2): "btrim({text0}, {text1})",
    ("upper", 1): f"translate({{text0}}, '{ascii_lowercase}', '{ascii_uppercase}')",
}

# Functions that require numeric arguments.
NUMBER_FUNCTIONS = {
    ("abs", 1): "abs({0})",
    ("avg", 1): "avg({distinct} {0})",
    ("exp", 1): "exp({0})",
    ("ln", 1): "ln({0})",
    ("log", 1): "log10({0})",
    ("log10", 1): "log10({0})",
    ("log2", 1): "log2({0})",
    ("power", 2): "nanvl(power({0}, {1}), NULL)",
    ("round", 1): "round(double({0}))",
    ("round", 2): "round(double({0}), greatest(int({1}), 0))",
    ("sign", 1): "bigint(sign({0}))",
    ("sqrt", 1): "nanvl(sqrt({0}), NULL)",
    ("sum", 1): "sum({distinct} {0})",
    ("total", 1): "coalesce(sum({distinct} double({0})), 0D)",
}

_OTHER_FUNCTIONS = {
    ("iif", 3): "if({0}, {1}, {2})",
    ("instr", 2): "instr({text0}, {text1})",
    ("length", 1): "length({text0})",
}
_FUNCTION_ALIASES = {
    "pow": "power",
    "string_agg": "group_concat",
    "substring": "substr",
}

# Functions that need no translation.
_PASSTHROUGH_FUNCTIONS = set(
    "coalesce count cume_dist dense_rank first_value ifnull lag last_value lead max min nth_value "
    "ntile nullif percent_rank rank row_number".split()
)

# With multiple arguments, MIN and MAX are scalar functions and return null if any argument is null.
SCALAR_MIN_MAX_TEMPLATES = {
    "min": "sort_array(array(%s))[0]",
    "max": "element_at(array_sort(array(%s)), -1)",
}


def normalize_signature(name: str, num_args: int) -> tuple[str, int]:
    return _FUNCTION_ALIASES.get(name, name), num_args


def spelling(name: str, num_args: int) -> str | None:
    """Return a call's Spark SQL template: empty if it needs no translation, ``None`` if unsupported."""
    if name in SCALAR_MIN_MAX_TEMPLATES and num_args > 1:
        return SCALAR_MIN_MAX_TEMPLATES[name] % ", ".join(
            f"{{{n}}}" for n in range(num_args)
        )
    templates = TEXT_FUNCTIONS | NUMBER_FUNCTIONS | _OTHER_FUNCTIONS
    return (
        ""
        if name in _PASSTHROUGH_FUNCTIONS
        else templates.get(normalize_signature(name, num_args))
    )
