"""Tests for user-defined marts. Script results are compared against SQLite's own output."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.errors import AnalysisException

from statmarts.errors import InvalidMartError
from statmarts.plans.custom_marts import ScriptMart, SqlMart
from statmarts.plans.queries import EXAMPLE_MARTS
from statmarts.plans.staging import stage
from statmarts.schemas import CORE_TABLES
from statmarts.sources import open_source
from statmarts.storage.warehouse import MART, Warehouse
from tests import sample_data
from tests.comparing import assert_same_rows, rows_of

QUERIES = {
    "division": """SELECT h / ab, -h / 7, h / 2.0, h / ab / 2.0 / 4, 1.0 * h / ab, h / (ab / 3.0),
                          (h / 7) / 2e0, CAST(h AS FLOAT) / 3, CAST(h / 2.0 AS INT) / 2, h % ab
                   FROM batting""",
    "division through a subquery": """SELECT x / 2, y / 2
                                      FROM (SELECT yearID / 3 AS x, salary / 3 AS y
                                            FROM salaries)""",
    "quoting": """SELECT b."2B" + [3B] AS "extra ""bases" , `HR`, 'it''s \\n; -- /' || teamID
                  FROM "Batting" b /* a comment; with ) in it */""",
    "comparisons": """SELECT teamID LIKE 't1%', teamID IS 'T1', lgID IS NOT teamID, hr IS NOT NULL,
                             hr == 1, lgID = 'al' COLLATE NOCASE, teamID NOT LIKE 'T\\_'
                      FROM batting""",
    "functions": """SELECT MAX(h, hr), MIN(h, hr, 2.5), IIF(h > 5, 'many', 'few'), ROUND(h) / 2,
                           IFNULL(hr, 0), ROUND(h / 7.0, 2), SUBSTR(playerID, 2), CAST(h AS TEXT)
                    FROM batting""",
    "casts": """SELECT CAST(yearID AS NUMERIC) / 7, CAST(salary AS DECIMAL(12, 1)) / 7,
                       CAST(yearID AS VARCHAR(2)), CAST(salary AS INTEGER) * 1000
                FROM salaries""",
    "aggregates": """SELECT lgID, TOTAL(w) / 2, SUM(wswin = 'Y'), AVG(w > l), AVG(w) / 2,
                            COUNT(*) FILTER (WHERE w > 1), LENGTH(GROUP_CONCAT(teamID)),
                            GROUP_CONCAT(DISTINCT lgID), SUM(CASE WHEN w > l THEN 0.5 ELSE 0 END)
                     FROM teams GROUP BY lgID""",
    "bare columns": """SELECT b.playerID, p.nameLast, UPPER(bats) || throws AS hands, SUM(hr) hr,
                              MIN(yearID) AS debut, MAX(yearID) - birthYear AS age
                       FROM batting b JOIN people p USING (playerID)
                       GROUP BY b.playerID HAVING birthYear > 1900 AND SUM(hr) > 0
                       ORDER BY p.nameFirst, hr""",
    "bare column of the extreme row": """SELECT playerID, MAX(total) AS total
                                         FROM (SELECT playerID, SUM(hr) AS total FROM batting
                                               GROUP BY 1)""",
    "grouping by expression": """SELECT yearID / 10 * 10 AS decade, COUNT(*) FROM teams
                                 GROUP BY yearID / 10 * 10
                                 UNION ALL
                                 SELECT yearID / 100 AS century, SUM(w) FROM teams
                                 GROUP BY century""",
    "grouping by a bracket": """SELECT (yearID / 25) * 25 AS generation, lgID,
                                       ROUND(CAST(SUM(so) AS REAL) / (SUM(so) + SUM(bb)), 4) AS rate
                                FROM pitching GROUP BY (yearID / 25) * 25, lgID
                                ORDER BY generation, rate DESC""",
    "chain of joins": """SELECT p.bats, p.birthYear AS year, COUNT(DISTINCT s.teamID) AS clubs
                         FROM awardsplayers a JOIN people p USING (playerID)
                         LEFT JOIN salaries s USING (playerID)
                         GROUP BY a.playerID HAVING TOTAL(s.salary) < 5e7 ORDER BY clubs""",
    "ranked groups": """SELECT ROW_NUMBER() OVER (ORDER BY SUM(so) DESC, playerID) AS place,
                               nameLast, SUM(SUM(so)) OVER (PARTITION BY bats) AS of_hand
                        FROM pitching JOIN people USING (playerID)
                        GROUP BY playerID HAVING SUM(ipouts) < 4000 ORDER BY place LIMIT 9""",
    "sorted by hidden totals": """SELECT p.nameLast, COUNT(*) AS lines,
                                         RANK() OVER (ORDER BY SUM(g))
                                  FROM batting b JOIN people p USING (playerID)
                                  GROUP BY b.playerID HAVING SUM(ab) >= 500
                                  ORDER BY SUM(hr) / 50 DESC, lines, SUM(h) / 2.0, b.playerID
                                  LIMIT 20""",
    "text functions": """SELECT RTRIM(nameLast, '.'), TRIM(playerID, '01p'), LTRIM(nameFirst),
                                SUBSTR(playerID, 0, 3), SUBSTR(playerID, -9, 7), UPPER(nameLast),
                                SUBSTR(nameLast, 3, -2), SUBSTR(playerID, 1, birthMonth - 3),
                                INSTR(birthYear, 9), REPLACE(nameFirst, 'a', 1.50), LOWER('ÉVA')
                         FROM people""",
    "patterns": """SELECT 'Éva' LIKE 'é%', 'Eva' LIKE 'e_A', nameLast LIKE '%' || bats || '%',
                          nameLast LIKE '%\\%', 'a_' NOT LIKE 'A!_' ESCAPE '!'
                   FROM people""",
    "numbers": """SELECT LOG(hr), LN(hr), SQRT(hr), POW(hr, 0.5), 3000 * 1000000, -2147483647 - 9,
                         LENGTH(teamID) * 2000000000, ROUND(ab, -1), h * 3 % 7 % -4, SIGN(hr) / 2,
                         CAST(teamID AS INTEGER), CAST(yearID || 'x' AS INT), CAST('.5e1x' AS REAL)
                  FROM batting""",
    "reals as text": """SELECT '$' || salary, CAST(salary / 7 AS TEXT), LENGTH(salary),
                               1e15 || ' ' || 1e14 || ' ' || 0.00001 || (yearID > 2000) label,
                               CASE WHEN salary > 0 THEN 1e7 END || '!' || -1.0
                        FROM salaries""",
    "sorted with an offset": "SELECT playerID FROM people ORDER BY playerID LIMIT 2, 5",
    "sorted and ranked": """SELECT ROW_NUMBER() OVER (ORDER BY s.salary DESC) AS rank, s.salary
                            FROM salaries s ORDER BY s.salary DESC LIMIT 25""",
    "sorted top groups": """SELECT ROW_NUMBER() OVER (ORDER BY SUM(hr) DESC, playerID) AS rank,
                                   nameFirst || ' ' || nameLast AS name, SUM(hr) AS total
                            FROM batting JOIN people USING (playerID) GROUP BY playerID
                            HAVING SUM(ab) >= 500 ORDER BY total DESC, playerID LIMIT 7""",
    "subqueries": """WITH years AS (SELECT yearID, SUM(hr) AS hr FROM batting GROUP BY yearID)
                     SELECT yearID, 100 * hr / (SELECT SUM(hr) FROM years) FROM years
                     WHERE EXISTS (SELECT 1 FROM teams t WHERE t.yearID = years.yearID)""",
}
SCRIPTS = {
    name: ScriptMart(
        "result", f"DROP TABLE IF EXISTS result; CREATE TABLE result AS {query};"
    )
    for name, query in QUERIES.items()
}
SCRIPTS["several statements"] = ScriptMart(
    "result",
    """BEGIN TRANSACTION;
       CREATE TEMP VIEW winners AS SELECT * FROM teams WHERE wswin = 'Y';
       CREATE TABLE IF NOT EXISTS "Result" AS SELECT franchID, w FROM winners;
       INSERT INTO result SELECT 'all', SUM(w) FROM result;
       INSERT INTO result VALUES ('none', 0);
       CREATE INDEX by_franchise ON result (franchID);
       COMMIT""",
)
SCRIPTS["create, then insert"] = ScriptMart(
    "result",
    """CREATE TABLE result AS SELECT 1 AS dropped;
       DROP TABLE result;
       CREATE TABLE result (year TEXT, pay REAL NOT NULL, heads INTEGER, note, UNIQUE (year));
       INSERT INTO result SELECT yearID, COUNT(*), 2.0, 'all' FROM salaries GROUP BY yearID;
       INSERT INTO result (pay, year) SELECT SUM(pay) / 7, 1e7 FROM result;
       CREATE TABLE IF NOT EXISTS result AS SELECT 1 AS ignored;""",
)
SCRIPTS |= {
    mart.name: mart for mart in ScriptMart.from_folder(EXAMPLE_MARTS / "scripts")
}


@pytest.fixture(scope="module")
def staged_root(spark, tmp_path_factory, awkward_source):
    root = str(tmp_path_factory.mktemp("warehouse"))
    stage(open_source(spark, awkward_source), Warehouse(spark, root))
    return root


@pytest.fixture
def warehouse(spark, staged_root):
    return Warehouse(spark, staged_root)


def stored(mart, warehouse):
    warehouse.write(mart.name, mart.query(warehouse), MART, mart.order_by)
    return warehouse.read_ordered(mart.name)


@pytest.mark.parametrize("name", SCRIPTS)
def test_script_result_matches_sqlite(tmp_path, awkward_source, warehouse, name):
    mart = SCRIPTS[name]
    tables = {
        table: sample_data.read_rows(awkward_source, table) for table in CORE_TABLES
    }
    db_path = sample_data.write_sqlite(
        tmp_path / "records.db", tables, missing_integer=None
    )
    with closing(sqlite3.connect(db_path)) as connection:
        connection.executescript(mart.sql)
        expected = connection.execute(f"SELECT * FROM {mart.name}").fetchall()
    actual_df = stored(mart, warehouse)
    # SQLite is dynamically typed per value, so a double column may contain integers.
    double_flags = [dtype == "double" for _, dtype in actual_df.dtypes]
    expected = [
        tuple(
            float(v) if is_double and v is not None else v
            for v, is_double in zip(row, double_flags)
        )
        for row in expected
    ]
    assert expected
    assert_same_rows(actual_df, expected)
    if name.startswith("sorted"):
        assert rows_of(actual_df) == expected


@pytest.mark.parametrize(
    "script, problem",
    [
        ("DELETE FROM batting", "unsupported statement"),
        ("INSERT INTO batting SELECT * FROM batting", "unsupported statement"),
        ("CREATE TABLE other AS SELECT 1", "does not create result"),
        ("CREATE TABLE result AS SELECT (1", "never closed"),
        ("CREATE TABLE people AS SELECT 1", "already exists"),
        ("CREATE TABLE result (n INTEGER DEFAULT 1)", "DEFAULT"),
        (
            "CREATE TABLE result (n INTEGER); INSERT INTO result VALUES (1, 2)",
            "inserted columns",
        ),
    ],
)
def test_rejects_invalid_mart_script(warehouse, script, problem):
    with pytest.raises(InvalidMartError, match=problem):
        ScriptMart("result", script).query(warehouse)


@pytest.mark.parametrize(
    "query, problem",
    [
        ("SELECT (h / 7.0) % 2 FROM batting", "% is supported only"),
        ("SELECT h % 2.5 FROM batting", "% is supported only"),
        ("SELECT DATE(yearID) FROM batting", "function DATE"),
        ("SELECT teamID + 1 FROM batting", r"\+ takes text"),
        ("SELECT hr || 0 * 2 FROM batting", r"\* takes text"),
        ("SELECT SUM(b.teamID) FROM batting b", "SUM takes text"),
        ("SELECT * FROM batting WHERE teamID > 5", "> takes text"),
        ("SELECT * FROM people ORDER BY nameLast COLLATE NOCASE", "COLLATE"),
        ("SELECT CAST(hr AS DATE) FROM batting", "CAST to DATE"),
        ("SELECT p.*, COUNT(*) FROM people p GROUP BY bats", r"p\.\* is not"),
        ("SELECT hr * 2 AS twice FROM batting WHERE twice > 5", "twice"),
        ('SELECT hr FROM batting WHERE teamID = "T1"', "T1"),
        ("SELECT SUM((hr > 5) * ab) FROM batting", "hr > 5"),
        ("SELECT ab FROM batting WHERE hr", "FILTER_NOT_BOOLEAN"),
    ],
)
def test_rejects_incompatible_sqlite_constructs_with_specific_error(
    warehouse, query, problem
):
    with pytest.raises(InvalidMartError, match=problem):
        ScriptMart("result", f"CREATE TABLE result AS {query}").query(warehouse)


@pytest.mark.parametrize("name", ["sorted and ranked", "sorted top groups"])
def test_top_n_ranking_avoids_single_partition_shuffle(warehouse, capsys, name):
    SCRIPTS[name].query(warehouse).explain()
    plan = capsys.readouterr().out
    assert "TakeOrderedAndProject" in plan and "SinglePartition" not in plan


def test_mart_preserves_ordering_by_unselected_column(spark, warehouse):
    mart = SqlMart("result", "SELECT namelast FROM People ORDER BY playerid DESC;")
    people_df = warehouse.read("people").orderBy("playerid", ascending=False)
    assert rows_of(stored(mart, warehouse)) == rows_of(people_df.select("namelast"))
    assert not spark.catalog.tableExists("people")


def test_mart_cannot_overwrite_staged_table_or_run_ddl(warehouse):
    with pytest.raises(InvalidMartError, match="staged table"):
        SqlMart("people", "SELECT 1").query(warehouse)
    with pytest.raises(InvalidMartError, match="lower-case"):
        SqlMart("../people", "SELECT 1")
    with pytest.raises(AnalysisException, match="PARSE_SYNTAX_ERROR"):
        SqlMart("result", "DROP VIEW people").query(warehouse)
