"""User-defined marts. Once registered, they are built, counted and exported like built-in marts."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources.abc import Traversable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmarts.errors import InvalidMartError
from statmarts.plans import dialect
from statmarts.plans.dialect_functions import TO_TEXT_TEMPLATE
from statmarts.runtime.session import create_isolated_session
from statmarts.schemas import column_name, quoted, strict_cast
from statmarts.sources.sqlite import to_spark_type
from statmarts.storage.warehouse import WRITE_ORDER, STAGED, Warehouse

_MART_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_COMMENT_OR_STRING_PATTERN = re.compile(r"--[^\n]*|/\*.*?\*/|'[^']*'", re.DOTALL)

# Supported statement types, matched against a statement's leading tokens.
_CREATE_PATTERN = re.compile(
    r"create (?:temp\w* )?(?:table|view) (if not exists )?(\w+) (as |\(\) )"
)
_INSERT_PATTERN = re.compile(r"insert into (\w+) (\(\) )?(?=select|with|values)")
_DROP_PATTERN = re.compile(r"drop (?:table|view) (?:if exists )?(\w+) $")
_NO_OP_PATTERN = re.compile(
    r"(?:(?:drop|create|create unique) index|begin|commit|end|analyze|vacuum) "
)

# Column definition keywords that start a constraint, and those that would alter the stored values.
_CONSTRAINT_KEYWORDS = {
    "check",
    "constraint",
    "foreign",
    "not",
    "primary",
    "references",
    "unique",
}
_VALUE_ALTERING_KEYWORDS = {"as", "autoincrement", "collate", "conflict", "default"}


@dataclass(frozen=True)
class _BaseSqlMart:
    name: str
    sql: str
    order_by: Sequence[str] = WRITE_ORDER

    def __post_init__(self) -> None:
        if not _MART_NAME_PATTERN.fullmatch(self.name):
            raise InvalidMartError(
                f"{self.name!r}: use lower-case letters, digits and '_'"
            )

    @classmethod
    def from_folder(cls, folder: Traversable) -> list:
        """Load one mart from each ``<name>.sql`` file in a local folder."""
        scripts = {
            file.name: file for file in folder.iterdir() if file.name.endswith(".sql")
        }
        return [
            cls(n.removesuffix(".sql"), scripts[n].read_text("utf-8"))
            for n in sorted(scripts)
        ]

    @property
    def reads(self) -> set[str]:
        """Candidate table names: every word in the SQL outside comments and string literals."""
        return set(
            re.findall(r"\w+", _COMMENT_OR_STRING_PATTERN.sub(" ", self.sql).lower())
        )

    @property
    def definition(self) -> str:
        return f"{type(self).__name__}: {self.sql}"

    def _session(
        self, warehouse: Warehouse, settings: Mapping[str, str]
    ) -> SparkSession:
        """Create an isolated session with the referenced warehouse tables registered as views."""
        if self.name in warehouse.table_names(STAGED):
            raise InvalidMartError(f"{self.name} is the name of a staged table")
        session = create_isolated_session(warehouse.spark, settings)
        warehouse.create_views(
            session, self.reads.intersection(warehouse.table_names())
        )
        return session


class SqlMart(_BaseSqlMart):
    """A mart defined by a single Spark SQL query over staged tables and other marts.

    Exports are sorted by ``order_by`` if it is given, and otherwise keep the query's row order.
    """

    def query(self, warehouse: Warehouse) -> DataFrame:
        # Only a query is valid inside parentheses, which prevents a mart from running a command.
        query = f"({self.sql.strip().rstrip(';')}\n)"
        return self._session(warehouse, {}).sql(query)


class ScriptMart(_BaseSqlMart):
    """A mart defined by an SQLite script that drops and creates the table ``name``.

    The script may also create helper tables and views, which are scoped to the script, and insert
    rows into tables it created. Indexes, constraints and transactions are accepted and ignored. Any
    other statement is rejected. See :mod:`statmarts.plans.dialect` for the supported query syntax.
    """

    def query(self, warehouse: Warehouse) -> DataFrame:
        input_tables = self.reads.intersection(warehouse.table_names()) - {self.name}
        runner = _ScriptRunner(
            self._session(warehouse, dialect.SESSION_SETTINGS), input_tables
        )
        for statement in dialect.parse_statements(self.sql):
            runner.run(statement)
        if self.name not in runner.created:
            raise InvalidMartError(f"the script does not create {self.name}")
        return runner.created[self.name]


class _ScriptRunner:
    """Runs a script's statements, registering each table it creates as a temporary view."""

    def __init__(self, session: SparkSession, input_tables: set[str]):
        self._session = session
        self._given = {name: session.table(quoted(name)) for name in input_tables}
        self._declared: dict[str, dict[str, list[str]]] = {}
        self.created: dict[str, DataFrame] = {}

    def run(self, statement: list[dialect.Token]) -> None:
        text = "".join(f"{token.value or '()'} " for token in statement)
        match = (
            _CREATE_PATTERN.match(text)
            or _INSERT_PATTERN.match(text)
            or _DROP_PATTERN.match(text)
        )
        prefix_len = match[0].count(" ") if match else 0
        last_matched = statement[prefix_len - 1]
        body = statement[prefix_len:]
        if match and match.re is _CREATE_PATTERN:
            if match[2] not in self._given | self.created:
                df = (
                    self._query(body)
                    if last_matched.key == "as"
                    else self._declare(match[2], last_matched)
                )
                self._store(match[2], df)
            elif not match[1]:
                raise InvalidMartError(f"the table {match[2]} already exists")
        elif match and match.re is _DROP_PATTERN:
            self._session.catalog.dropTempView(match[1])
            for tables in (self._given, self._declared, self.created):
                tables.pop(match[1], None)
        elif match and match[1] in self.created:
            insert_cols = [
                column_name(name)
                for name, *_ in dialect.parse_definitions(last_matched)
            ]
            self._insert(match[1], insert_cols, self._query(body))
        elif not _NO_OP_PATTERN.match(text):
            raise InvalidMartError(f"unsupported statement: {text}")

    def _query(self, query: list[dialect.Token]) -> DataFrame:
        tables = self._given | self.created
        columns = {column for df in tables.values() for column in df.dtypes}
        non_text_cols = {name.lower() for name, dtype in columns if dtype != "string"}
        text_cols = {name.lower() for name, _ in columns} - non_text_cols
        return _widen_integers(dialect.run_query(self._session, query, text_cols))

    def _store(self, name: str, df: DataFrame) -> None:
        self.created[name] = df
        df.createOrReplaceTempView(name)

    def _declare(self, table: str, column_list: dialect.Token) -> DataFrame:
        entries = dialect.parse_definitions(column_list)
        if unsupported := _VALUE_ALTERING_KEYWORDS.intersection(
            sum((entry[1:] for entry in entries), [])
        ):
            raise InvalidMartError(
                f"{unsupported.pop().upper()} is not supported in a list of columns"
            )
        column_defs = {
            column_name(name): rest
            for name, *rest in entries
            if name not in _CONSTRAINT_KEYWORDS
        }
        self._declared[table] = column_defs
        null_cols = [
            F.lit(None).cast(_parse_column_type(column_defs[name])).alias(name)
            for name in column_defs
        ]
        return self._session.range(0).select(null_cols)

    def _insert(self, table: str, insert_cols: list[str], df: DataFrame) -> None:
        """Append rows, casting values to the declared column types. An invalid cast fails the job."""
        target_df = self.created[table]
        column_defs = self._declared.get(table, {})
        target_cols = [name.lower() for name in target_df.columns]
        insert_cols = insert_cols or target_cols
        if len(insert_cols) != len(df.columns) or not set(insert_cols) <= set(
            target_cols
        ):
            raise InvalidMartError(f"the inserted columns are not those of {table}")
        if any(
            "primary" in column_defs.get(name, ())
            for name in set(target_cols) - set(insert_cols)
        ):
            raise InvalidMartError(
                f"the PRIMARY KEY of {table} is not numbered automatically"
            )
        df = df.toDF(*insert_cols)
        exprs = dict.fromkeys(target_cols, F.lit(None))
        for name, source_type in df.dtypes:
            target_type, exprs[name] = _parse_column_type(
                column_defs.get(name, [])
            ), F.col(quoted(name))
            if target_type == "string":
                exprs[name] = F.expr(TO_TEXT_TEMPLATE.format(quoted(name)))
            elif target_type != source_type and "void" not in (
                target_type,
                source_type,
            ):
                exprs[name] = strict_cast(quoted(name), source_type, target_type, table)
        self._store(table, target_df.union(df.select(*exprs.values())))


def _parse_column_type(declaration: list[str]) -> str:
    """Return a declared column's Spark type, or ``void`` if it is inferred from the values."""
    sqlite_type = " ".join(
        takewhile(lambda word: word not in _CONSTRAINT_KEYWORDS, declaration)
    ).upper()
    return (
        "void"
        if not sqlite_type or sqlite_type.startswith(("NUM", "DEC"))
        else to_spark_type(sqlite_type)
    )


def _widen_integers(df: DataFrame) -> DataFrame:
    """Cast int and boolean columns to bigint, since SQLite uses one integer type for both."""
    narrow_cols = [name for name, dtype in df.dtypes if dtype in ("boolean", "int")]
    return df.withColumns(
        {name: F.col(quoted(name)).cast("bigint") for name in narrow_cols}
    )
