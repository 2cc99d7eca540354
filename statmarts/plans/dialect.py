"""Translate SQLite queries to Spark SQL with the same semantics.

Spark does all parsing, type checking and planning. This module only rewrites tokens where the two
dialects differ:

* identifiers in ``"..."`` or ``[...]``, including ``"2B"`` and ``"3B"``;
* backslashes and doubled quotes in string literals, and decimal literals, which are doubles;
* 64-bit arithmetic, casts, real-to-text conversion, ``LIKE``, null-safe ``IS`` and ``LIMIT a, b``;
* the functions in :mod:`statmarts.plans.dialect_functions`;
* ``/``, which truncates when both operands are integers;
* comparisons that are summed as 0 and 1;
* bare columns (neither grouped nor aggregated) in an aggregate query, and sorting by them.

Constructs that would behave differently in Spark are rejected with an error naming them: other
functions, arithmetic on text, ``%`` on reals, most collations, and anything Spark cannot resolve or
type check. Two differences remain: a column has a single type, the widest among its values, and
``ROUND`` detects an exact half using the decimal representation.
"""

import logging
import re
import threading
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from string import Formatter

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from statmarts.errors import InvalidMartError
from statmarts.plans import dialect_functions as functions
from statmarts.schemas import RENAMED_COLUMNS, quoted
from statmarts.sources.sqlite import to_spark_type

SESSION_SETTINGS = {
    # With ANSI mode off, division by zero returns null, as it does in SQLite.
    "spark.sql.ansi.enabled": "false",
    "spark.sql.caseSensitive": "false",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
}

_TOKEN_PATTERN = re.compile(
    r"""(?P<blank> \s+ | --[^\n]* | /\*.*?\*/ )
      | (?P<text> '(?:[^']|'')*' )
      | (?P<name> "(?:[^"]|"")*" | `(?:[^`]|``)*` | \[[^\]]*\] )
      | (?P<number> (?:\d+\.?\d*|\.\d+) (?:[eE][-+]?\d+)? (?!\w) )
      | (?P<word> \w+ )
      | (?P<symbol> \|\| | <> | [<>=!]= | << | >> | . )""",
    re.VERBOSE | re.DOTALL,
)

_AGGREGATES = set("avg count group_concat max min string_agg sum total".split())
_COMPARISONS = set("= == != <> < <= > >= between in is like".split())
_CLAUSES = set("select from where group having window order limit".split())
_KEYWORDS_BEFORE_OPERAND = set(
    "all and between by case distinct else is like not or then when".split()
)
_WINDOW_KEYWORDS = set("current order partition range rows unbounded".split())
_NON_COLUMN_KEYWORDS = (
    _KEYWORDS_BEFORE_OPERAND | _WINDOW_KEYWORDS | {"false", "from", "null", "true"}
)
_SORT_MODIFIERS = set("asc desc nulls first last".split())
_CLOSING_DELIMITERS = {"(": ")", "case": "end"}
_ARITHMETIC_OPERATORS = set("+-*/%")
_CONNECTIVE_KEYWORDS = set(
    "as except exists filter in intersect join on over union using values".split()
)
_KEYWORDS = _KEYWORDS_BEFORE_OPERAND | _CLAUSES | _CONNECTIVE_KEYWORDS


@dataclass(eq=False)
class Token:
    """A SQL token. A parenthesized or CASE expression is a single token of kind ``group``.

    If a group has a ``spelling``, it is rendered with that template, using its comma-separated
    parts as the arguments.
    """

    kind: str
    value: str
    sql: str
    inner: list["Token"] = field(default_factory=list)
    closing: str = ""
    spelling: str = ""

    @property
    def key(self) -> str:
        """The lower-case keyword or symbol; empty for literals and quoted identifiers."""
        return self.value if self.kind in ("word", "symbol") else ""


_SENTINEL_TOKEN = Token("symbol", "", "")


def parse_statements(script: str) -> list[list[Token]]:
    """Tokenize a script into its non-empty statements, dropping comments."""
    root = Token("group", "", "")
    stack = [(root, None)]
    for match in _TOKEN_PATTERN.finditer(script):
        text = match[0].lower()
        if text in _CLOSING_DELIMITERS:
            group = Token("group", "", "(", closing=")")
            stack[-1][0].inner.append(group)
            stack.append((group, _CLOSING_DELIMITERS[text]))
        group, closing_delimiter = stack.pop() if text == stack[-1][1] else stack[-1]
        if (
            match.lastgroup != "blank"
            and text != "("
            and not text == closing_delimiter == ")"
        ):
            group.inner.append(_make_token(match.lastgroup, match[0]))
    if len(stack) > 1:
        raise InvalidMartError("a bracket or CASE in the script is never closed")
    return _split_tokens(root.inner, ";")


def run_query(
    session: SparkSession, query: list[Token], text_cols: Collection[str] = ()
) -> DataFrame:
    """Translate and run a query over the session's views, whose string columns are ``text_cols``.

    Each division is first tried as integer division, and falls back to ``/`` if Spark reports a
    type mismatch for it.
    """
    _translate_tokens(query, text_cols)
    with _suppress_error_logging():
        while True:
            try:
                return session.sql(_render(query))
            except AnalysisException as error:
                operator = _find_mistyped_division(query, error)
                if operator is None:
                    raise InvalidMartError(
                        f"unsupported SQL: {error.getMessage()}"
                    ) from error
                if operator.value == "%":
                    raise InvalidMartError(
                        "% is supported only between integers"
                    ) from error
                operator.sql = "/"


def parse_definitions(group: Token) -> list[list[str]]:
    """Return the token values of each entry in a parenthesized list, such as column definitions."""
    return [_values(entry) for entry in _split_tokens(group.inner, ",")]


@contextmanager
def _suppress_error_logging() -> Iterator[None]:
    """Suppress this thread's analysis error logs, which PySpark emits even for handled errors."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    thread_id = threading.get_ident()

    def is_from_another_thread(record: logging.LogRecord) -> bool:
        return record.thread != thread_id

    logger.addFilter(is_from_another_thread)
    try:
        yield
    finally:
        logger.removeFilter(is_from_another_thread)


def _make_token(kind: str, text: str) -> Token:
    if kind == "text":
        content = text[1:-1].replace("\\", "\\\\").replace("''", "\\'")
        return Token(kind, text, f"'{content}'")
    if kind == "name":
        name = text[1:-1].replace(text[-1] * 2, text[-1])
        return Token(
            kind, name.lower(), quoted(RENAMED_COLUMNS.get(name.lower(), name))
        )
    if kind == "number":
        return Token(kind, text, text if text.isdigit() else f"{text}D")
    return Token(kind, text.lower(), "div" if text == "/" else text)


def _translate_tokens(tokens: list[Token], text_cols: Collection[str]) -> None:
    rank_alias = _find_top_n_row_number(tokens)
    padded = [_SENTINEL_TOKEN, *tokens, _SENTINEL_TOKEN, _SENTINEL_TOKEN]
    for prev_token, token, next_token, after_next in zip(
        padded, tokens, padded[2:], padded[3:]
    ):
        if token.kind == "group":
            is_cte_column_list = next_token.key == "as" and after_next.kind == "group"
            if (
                prev_token.kind == "word"
                and prev_token.key not in _KEYWORDS
                and not is_cte_column_list
            ):
                _translate_call(prev_token, token, text_cols)
            _translate_tokens(token.inner, text_cols)
        elif token.key == "limit" and after_next.key == ",":
            next_token.sql, after_next.sql, tokens[-1].sql = (
                tokens[-1].sql,
                "OFFSET",
                next_token.sql,
            )
        elif token.key == "collate":
            if (
                next_token.key != "nocase"
                or prev_token.kind != "text"
                or not prev_token.value.isascii()
            ):
                raise InvalidMartError(
                    "COLLATE is supported only as NOCASE after ASCII text"
                )
            next_token.sql = "UTF8_LCASE"
        elif next_token.key not in ("not", "null", "true", "false", "distinct"):
            if token.key == "is":
                token.sql = "IS NOT DISTINCT FROM"
            elif token.key == "not" and prev_token.key == "is":
                token.sql = "DISTINCT FROM"
    _translate_operators(tokens, text_cols)
    selects = [
        _parse_clauses(part)
        for part in _split_tokens(tokens, "union", "intersect", "except")
    ]
    for clauses in selects:
        _aggregate_bare_columns(clauses)
    if rank_alias:
        _rewrite_limit_as_rank_filter(tokens, rank_alias)
    elif len(selects) == 1 and {"select", "group", "order"} <= selects[0].keys():
        _move_sort_to_outer_query(tokens, selects[0])


def _translate_call(
    function: Token, arg_group: Token, text_cols: Collection[str]
) -> None:
    arguments = _split_tokens(arg_group.inner, ",")
    if function.key == "cast":
        template = _extract_cast_template(arg_group.inner, text_cols)
    elif (template := functions.spelling(function.key, len(arguments))) is None:
        raise InvalidMartError(
            f"the function {function.sql} is not supported in this form"
        )
    if (
        functions.normalize_signature(function.key, len(arguments))
        in functions.NUMBER_FUNCTIONS
    ):
        _reject_text_operands(arguments, text_cols, function)
    keys = {token.key for token in arg_group.inner}
    if function.key in ("sum", "avg", "total") and keys & _COMPARISONS:
        template = template.replace("{0}", "int({0})")
    if template:
        distinct = (
            arg_group.inner.pop(0).sql if arg_group.inner[0].key == "distinct" else ""
        )
        function.sql = ""
        _set_template(arg_group, template.replace("{distinct}", distinct))


def _extract_cast_template(tokens: list[Token], text_cols: Collection[str]) -> str:
    """Remove the target type from a CAST's tokens and return the matching template.

    SQLite ignores the type's size, and a cast to NUMERIC leaves a number unchanged.
    """
    as_index = max(
        (i for i, token in enumerate(tokens) if token.key == "as"), default=0
    )
    target_type = " ".join(_values(tokens[as_index + 1 :])).upper()
    del tokens[as_index:]
    if (
        tokens
        and target_type.startswith(("NUM", "DEC"))
        and not _is_text(tokens, text_cols)
    ):
        return "positive({0})"
    if not tokens or not re.search("INT|CHAR|CLOB|TEXT|REAL|FLOA|DOUB", target_type):
        raise InvalidMartError(f"this CAST to {target_type} is not supported")
    return functions.CAST_TEMPLATES[to_spark_type(target_type)]


def _translate_operators(tokens: list[Token], text_cols: Collection[str]) -> None:
    """Rewrite binary operators in place, starting with ``||``, which binds tightest in SQLite."""
    operators = [
        t for t in tokens if t.key in {"||", *_ARITHMETIC_OPERATORS, *_COMPARISONS}
    ]
    for operator in sorted(operators, key=lambda token: token.key != "||"):
        if operator not in tokens:
            continue
        pos = tokens.index(operator)
        left_end = pos - (tokens[pos - 1].key == "not")
        start = _find_operand_start(tokens, left_end)
        end = _find_operand_end(tokens, pos + 1)
        operands = left, right = tokens[start:left_end], tokens[pos + 1 : end]
        if not (left and right):
            continue
        if operator.key == "||":
            concat = [
                _wrap_in_template(left, "{text0}"),
                operator,
                _wrap_in_template(right, "{text0}"),
            ]
            tokens[start:end] = [Token("group", "", "(", concat, ")")]
        elif operator.key == "like":
            pattern = functions.LOWERCASE_TEMPLATE
            if _values(tokens[end : end + 1]) != ["escape"]:
                pattern = rf"replace({pattern}, r'\', r'\\')"
            tokens[pos + 1 : end] = [_wrap_in_template(right, pattern)]
            tokens[start:left_end] = [
                _wrap_in_template(left, functions.LOWERCASE_TEMPLATE)
            ]
        elif operator.key in _ARITHMETIC_OPERATORS or "number" in (
            left[-1].kind,
            right[-1].kind,
        ):
            _reject_text_operands(operands, text_cols, operator)
        if operator.key == "%":
            # Applying `div 1` to both operands makes Spark raise a type error if either is a real.
            div_by_one = [Token("added", "%", "div"), Token("number", "1", "1")]
            tokens[pos:end] = [
                *div_by_one,
                operator,
                Token("group", "", "(", right + div_by_one, ")"),
            ]
        elif operator.key in ("+", "-", "*"):
            operator.sql = "* 1L *" if operator.key == "*" else f"+ 0L {operator.sql}"


def _find_operand_end(tokens: list[Token], pos: int) -> int:
    """Return the exclusive end of the literal, column, call or group at ``pos``, after unary signs."""
    keys = [*(token.key for token in tokens), ""]
    while keys[pos] in ("+", "-"):
        pos += 1
    pos += 1
    while pos < len(tokens) and (
        tokens[pos].kind == "group" or keys[pos] in (".", "filter", "over")
    ):
        pos += 1 if tokens[pos].kind == "group" else 2
    return pos


def _find_operand_start(tokens: list[Token], end: int) -> int:
    for i, token in enumerate(tokens[:end]):
        can_start_operand = token.kind != "symbol" and token.key not in _KEYWORDS
        if can_start_operand and _find_operand_end(tokens, i) == end:
            return i
    return end


def _is_text(operand: list[Token], text_cols: Collection[str] = ()) -> bool:
    """Return whether an operand is a string literal, text column, concatenation or text function."""
    first, last = operand[0], operand[-1]
    if _find_operand_end(operand, 0) != len(operand):
        return False
    if last.kind != "group":
        return last.kind == "text" or last.value in text_cols
    signature = functions.normalize_signature(
        first.key, len(_split_tokens(last.inner, ","))
    )
    is_concat = first is last and _values(last.inner)[1:-1] == ["||"]
    return is_concat or signature in functions.TEXT_FUNCTIONS


def _reject_text_operands(
    operands: Iterable[list[Token]], text_cols: Collection[str], operation: Token
) -> None:
    if any(_is_text(operand, text_cols) for operand in operands):
        raise InvalidMartError(
            f"{operation.value.upper()} takes text as a number here: write a CAST"
        )


def _wrap_in_template(operand: list[Token], template: str) -> Token:
    return _set_template(Token("group", "", "(", operand, ")"), template)


def _set_template(group: Token, template: str) -> Token:
    for i, argument in enumerate(_split_tokens(group.inner, ",")):
        text_template = "{0}" if _is_text(argument) else functions.TO_TEXT_TEMPLATE
        template = template.replace(
            f"{{text{i}}}", text_template.replace("{0}", f"{{{i}}}")
        )
    group.spelling = template
    return group


def _find_top_n_row_number(select: list[Token]) -> Token | None:
    """Return the alias of a ROW_NUMBER whose ordering matches the query's ORDER BY ... LIMIT."""
    clauses = _parse_clauses(select)
    outputs = _split_tokens(clauses.get("select", []), ",")
    limit = clauses.get("limit", [])
    is_compound = {"distinct", "union", "intersect", "except"} & {
        token.key for token in select
    }
    if (
        is_compound
        or "order" not in clauses
        or [token.kind for token in limit] != ["number"]
    ):
        return None
    exprs_by_alias = {
        out[-1].value: out[:-2] for out in outputs if _values(out[-2:-1]) == ["as"]
    }

    def normalize_order(order: list[Token]) -> str:
        return _render([token for token in order if token.key != "asc"]).lower()

    order = clauses["order"]
    resolved_order = [
        part
        for prev_token, token in zip([_SENTINEL_TOKEN, *order], order)
        for part in (
            exprs_by_alias.get(token.value, [token])
            if prev_token.key in ("by", ",")
            else [token]
        )
    ]
    for output in outputs:
        if _values(output[:-1]) == ["row_number", "", "over", "", "as"]:
            window = output[3].inner
            equivalent_orders = (
                normalize_order(window[1:]),
                f"by {normalize_order(output[:4])}",
            )
            if (
                _values(window[:1]) == ["order"]
                and normalize_order(resolved_order) in equivalent_orders
            ):
                return output[-1]
    return None


def _rewrite_limit_as_rank_filter(select: list[Token], rank_alias: Token) -> None:
    """Replace LIMIT with a row number filter, so Spark plans a top-n, not a single-partition sort."""
    keywords = {token.key: token for token in select}
    rank_filter = (
        f") WHERE {rank_alias.sql} <= {select[-1].sql} ORDER BY {rank_alias.sql}"
    )
    select[select.index(keywords["order"]) :] = [Token("added", "", rank_filter)]
    keywords["select"].sql = "SELECT * FROM (SELECT"


def _aggregate_bare_columns(clauses: dict[str, list[Token]]) -> None:
    """Wrap bare columns in ``min_by``/``max_by`` given a single MIN or MAX, else in ``any_value``."""
    outputs = _split_tokens(clauses.get("select", []), ",")
    post_agg_clauses = [clauses.get("having", []), clauses.get("order", [])]
    agg_calls = [
        part
        for tokens in outputs + post_agg_clauses
        for part in _iter_operands(tokens)
        if _is_call(part)
    ]
    if not outputs or not (agg_calls or "group" in clauses):
        return
    min_max_calls = {
        (f.key, _render(args.inner)) for f, args in agg_calls if f.key in ("min", "max")
    }
    prefix, suffix = "any_value(", ")"
    if len(min_max_calls) == 1:
        ((agg_name, argument),) = min_max_calls
        prefix = f"{agg_name}_by("
        suffix = f", {argument})"

    group_keys = [
        [token.value for token in key]
        for key in _split_tokens(clauses.get("group", [])[1:], ",")
    ]
    aliases = [[output[-1].value] for output in outputs]
    candidates = [
        (column, output)
        for ordinal, output in enumerate(outputs, 1)
        if [str(ordinal)] not in group_keys and [output[-1].value] not in group_keys
        for column in _iter_operands(output)
    ]
    candidates += [
        (c, [])
        for tokens in post_agg_clauses
        for c in _iter_operands(tokens)
        if _values(c) not in aliases
    ]
    for column, output in candidates:
        name = _values(column)
        if _is_call(column) or any(
            name[-len(key) :] == key[-len(name) :] for key in group_keys
        ):
            continue
        if name[-1] == "*":
            raise InvalidMartError(f"{name[0]}.* is not supported in a grouped query")
        is_whole_output = column == [
            t for t in output if t.key not in ("distinct", "all")
        ]
        alias = f" AS {column[-1].sql}" if is_whole_output else ""
        column[0].sql = prefix + column[0].sql
        column[-1].sql += suffix + alias


def _move_sort_to_outer_query(
    select: list[Token], clauses: dict[str, list[Token]]
) -> None:
    """Project sort terms as hidden columns, as Spark cannot resolve them through HAVING or a window."""
    aliases = [[output[-1].value] for output in _split_tokens(clauses["select"], ",")]
    outputs_end = select.index(clauses["select"][-1]) + 1
    hidden_cols = []
    for term in _split_tokens(clauses["order"][1:], ","):
        while len(term) > 1 and term[-1].key in _SORT_MODIFIERS:
            term.pop()
        if any(_values(operand) not in aliases for operand in _iter_operands(term)):
            hidden_cols.append(f"_sort{len(hidden_cols)}")
            start = select.index(term[0])
            select[start : start + len(term)] = [Token("added", "", hidden_cols[-1])]
            select.insert(
                outputs_end, Token("group", "", ",", term, f"AS {hidden_cols[-1]}")
            )
    if hidden_cols:
        keywords = {token.key: token for token in select}
        keywords["select"].sql = (
            f"SELECT * EXCEPT ({', '.join(hidden_cols)}) FROM (SELECT"
        )
        keywords["order"].sql = ") ORDER"


def _iter_operands(tokens: list[Token]) -> Iterator[list[Token]]:
    """Yield an expression's aggregate calls and column references, skipping nested ones.

    Neither aggregate arguments nor subqueries are searched.
    """
    padded = [_SENTINEL_TOKEN, *tokens, _SENTINEL_TOKEN]
    for i, (prev_token, token, next_token) in enumerate(
        zip(padded, tokens, padded[2:])
    ):
        if token.kind == "group":
            is_scalar = (
                prev_token.key in functions.SCALAR_MIN_MAX_TEMPLATES
                and "," in _values(token.inner)
            )
            lookahead = (
                tokens[i + 3 : i + 4] if next_token.key == "filter" else [next_token]
            )
            if (
                prev_token.key in _AGGREGATES
                and not is_scalar
                and _values(lookahead) != ["over"]
            ):
                yield [prev_token, token]
            elif prev_token.key != "filter" and "select" not in _parse_clauses(
                token.inner
            ):
                yield from _iter_operands(token.inner)
        elif token.kind in ("word", "name") and token.key not in _NON_COLUMN_KEYWORDS:
            expects_operand = (
                prev_token.key in _KEYWORDS_BEFORE_OPERAND
                or prev_token.kind == "symbol"
            )
            if expects_operand and prev_token.key != "." and next_token.kind != "group":
                yield tokens[i : i + 3] if next_token.key == "." else [token]


def _is_call(operand: list[Token]) -> bool:
    return operand[-1].kind == "group"


def _values(tokens: list[Token]) -> list[str]:
    return [token.value for token in tokens]


def _split_tokens(tokens: list[Token], *separators: str) -> list[list[Token]]:
    parts: list[list[Token]] = [[]]
    for token in tokens:
        if token.key in separators:
            parts.append([])
        else:
            parts[-1].append(token)
    return [part for part in parts if part]


def _parse_clauses(select: list[Token]) -> dict[str, list[Token]]:
    clauses: dict[str, list[Token]] = {}
    current: list[Token] = []
    for prev_token, token in zip([_SENTINEL_TOKEN, *select], select):
        if token.key in _CLAUSES and prev_token.key != "distinct":
            current = clauses[token.key] = []
        else:
            current.append(token)
    return clauses


def _iter_sql_fragments(
    tokens: list[Token], depth: int = 0
) -> Iterator[tuple[str, Token, int]]:
    for token in tokens:
        for text, arg_index, _, _ in Formatter().parse(token.spelling):
            yield text, token, depth
            if arg_index:
                yield from _iter_sql_fragments(
                    _split_tokens(token.inner, ",")[int(arg_index)], depth + 1
                )
        if token.spelling:
            continue
        yield token.sql, token, depth
        if token.kind == "group":
            yield from _iter_sql_fragments(token.inner, depth + 1)
            yield token.closing, token, depth


def _render(tokens: list[Token]) -> str:
    return " ".join(text for text, _, _ in _iter_sql_fragments(tokens))


def _find_mistyped_division(
    query: list[Token], error: AnalysisException
) -> Token | None:
    """Return the outermost integer division within the SQL span reported by a type error."""
    is_type_error = (error.getCondition() or "").startswith(
        "DATATYPE_MISMATCH.BINARY_OP"
    )
    if not is_type_error or not error.getQueryContext():
        return None
    error_span = error.getQueryContext()[0]
    divisions_by_depth, offset = {}, 0
    for text, token, depth in _iter_sql_fragments(query):
        if (
            text == "div"
            and error_span.startIndex() <= offset <= error_span.stopIndex()
        ):
            divisions_by_depth[depth] = token
        offset += len(text) + 1
    return divisions_by_depth[min(divisions_by_depth)] if divisions_by_depth else None
