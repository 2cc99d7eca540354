"""String expressions for names and display labels. All return null for null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmarts.functions.numbers import ColumnOrName, as_column

# (?U) makes \s match all Unicode whitespace. The lookbehind keeps matching linear-time.
_LAST_WORD_PATTERN = r"(?U)(?<!\S)(\S++)\s*+\z"


def full_name(
    first: ColumnOrName = "namefirst", last: ColumnOrName = "namelast"
) -> Column:
    """Concatenate the first and last name with a space, without trimming either."""
    return F.concat(first, F.lit(" "), last)


def last_word(text: ColumnOrName) -> Column:
    """Extract the last word of a string, including punctuation, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _LAST_WORD_PATTERN, 1), F.lit(""))


def format_millions(amount: ColumnOrName) -> Column:
    """Format an amount that is already in millions, e.g. ``$1.50M``."""
    return F.when(as_column(amount).isNotNull(), F.format_string("$%.2fM", amount))


def format_count(count: ColumnOrName) -> Column:
    """Format a count with thousands separators, e.g. ``1,234``."""
    return F.format_number(count, 0)
