"""Small source tables for tests. All people, teams and statistics are fictional."""

import csv
import random
import sqlite3
from contextlib import closing
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from statmarts.schemas import SCHEMAS, get_column_types

Tables = dict[str, list[dict]]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " edge ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "no break",
    "é",
    "\U00020bb7田",
    "～",
    "#hash",
    "Able Jr.",
    "NULL",
]

# Small enough to compute expected results by hand. Totals fall at and just below each threshold.
_SAMPLE_CSV_BY_TABLE = {
    "people": """
        playerid,namefirst,namelast
        a1,Ann,Able
        b1,Bo,Baker Jr.
        c1,,Cole
        d1,Di,Dunn
        e1,Ann,Able
        m1,Mo,Marsh""",
    "batting": """
        playerid,yearid,g,ab,h,h2b,h3b,hr,rbi,bb,so,sb
        a1,1949,100,400,100,10,2,20,50,40,30,5
        a1,1950,80,300,90,15,3,10,40,30,20,2
        a1,1950,60,200,60,5,1,5,20,,10,1
        a1,1951,150,500,150,20,4,25,80,70,40,3
        b1,1960,150,999,250,30,0,60,100,50,90,
        c1,1970,140,500,125,10,1,,,10,20,0
        d1,1980,130,499,200,10,1,90,100,10,20,0
        e1,1990,160,2000,575,0,0,0,30,0,,
        x1,2000,160,5000,1500,1,1,800,1,1,1,1""",
    "pitching": """
        playerid,yearid,w,l,g,sv,ipouts,er,so,bb,hr
        a1,1919,9,9,30,0,900,10,50,20,1
        a1,1920,20,10,40,1,3000,333,500,200,30
        b1,1930,15,5,35,2,3001,278,400,100,
        d1,1940,1,1,10,0,2999,1,1,1,1
        e1,1950,30,2,50,9,3002,200,900,50,5""",
    "teams": """
        yearid,franchid,name,w,l,wswin
        1899,AAA,Old A,50,50,N
        1949,AAA,Old A,80,74,N
        1950,AAA,Old A,90,64,Y
        1959,AAA,New A,70,84,
        1955,BBB,Old B,160,40,Y
        1960,BBB,New B,0,0,N""",
    "salaries": """
        yearid,teamid,playerid,salary
        1985,T1,a1,500000
        1985,T2,a1,650000
        1994,T1,b1,650000
        1994,T1,x1,2000000
        1994,T2,c1,""",
    "halloffame": """
        playerid,yearid,inducted,category
        a1,1960,N,Player
        a1,1961,Y,Player
        b1,1975,Y,Manager
        c1,1985,Y,Player
        d1,1990,Y,Player
        d1,1991,Y,Player
        m1,1995,Y,Player""",
}


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in get_column_types(table_name).items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def write_parquet_source(source_dir: Path, tables: Tables) -> str:
    """Write every source table as Parquet (empty if not provided) and return the directory path."""
    source_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def write_sqlite(
    db_path: Path, tables: Tables, missing_integer: str | None = ""
) -> str:
    """Write tables to SQLite with source database naming; null integers default to empty strings."""
    source_names = {"playerid": "playerID", "h2b": "2B", "h3b": "3B"}
    sql_types = {"string": "VARCHAR(255)", "bigint": "SMALLINT", "double": "DOUBLE"}
    with closing(sqlite3.connect(db_path, autocommit=False)) as conn:
        for name, rows in tables.items():
            types = get_column_types(name)
            column_defs = [
                f'"{source_names.get(c, c)}" {sql_types[dtype]}'
                for c, dtype in types.items()
            ]
            null_values = {
                column: missing_integer for column in types if types[column] == "bigint"
            }
            conn.execute(f"CREATE TABLE {name.title()} ({', '.join(column_defs)})")
            conn.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(types))})",
                [
                    [
                        null_values.get(c) if row.get(c) is None else row[c]
                        for c in types
                    ]
                    for row in rows
                ],
            )
        conn.commit()
    return str(db_path)


def read_rows(source: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def worked() -> Tables:
    parsers = {"string": str, "bigint": int, "double": float}
    return {
        name: [
            {
                column: parsers[get_column_types(name)[column]](v)
                for column, v in row.items()
                if v
            }
            for row in csv.DictReader(
                line.strip() for line in csv_text.strip().splitlines()
            )
        ]
        for name, csv_text in _SAMPLE_CSV_BY_TABLE.items()
    }


def awkward(seed: int = 7) -> Tables:
    """Generate tables with nulls, ties, duplicates, negative counts, invalid years and one skewed player ID."""
    choice = random.Random(seed).choice
    player_ids = [f"p{n:02}" for n in range(66)] + [
        "P00",
        "p01 ",
        "",
        "～",
        "\U00020bb7",
    ]
    start_time = datetime(2020, 1, 1, tzinfo=UTC)
    similar_names = ["Able", "able ", "Abel", "Ale", "Axle", "Ables", "田", "e"]
    string_values = {
        "playerid": player_ids + ["p00"] * 35 + ["stranger", None],
        "teamid": ["T1", "T1", "T2", "T2", "T3", "t1", "T1 ", None],
        "lgid": ["AL", "AL", "NL", "al", None],
        "franchid": [*"ABCDEFG", "a", None],
        "name": [
            "Ants",
            "Ants",
            "Bees",
            "Ants ",
            "\U00020bb7",
            "～",
            'The "Cats", NY',
            None,
        ],
        "wswin": ["N", "N", "N", "N", "Y", "y", "", None],
        "inducted": ["Y", "Y", "N", "y", "Y ", None],
        "category": ["Player", "Player", "Player", "player", "Manager", None],
        "op": ["upsert", "upsert", "upsert", "delete", "UPSERT", None],
        "namefirst": ["Ann", " ann", "ANN ", "Éva", "éva", "", None],
        "namelast": EDGE_CASE_STRINGS + similar_names * 3,
    }
    numeric_values = {
        "yearid": [1871, 1919, 1920, 1949, 1950, 1994, 2016, 2019, 190, 20100, None]
        + [1985, 1986, 1987, 2009, 2010] * 4,
        "edition": [2009, 2016, 2017, 2018, 2019, None],
        "stint": [1, 1, 1, 2, None],
        "ab": [0, 40, 80, 80, 200, 400, -1, None],
        "ipouts": [0, 200, 540, 1000, -1, None],
        "salary": [0.0, 0.5, 575e3, 575e3, 650e3, 1e6 + 0.25, 3.3e7, 3.3e7, -5.0, None],
        "birthyear": [1960, 1960, 1960, 1860, None],
        "birthmonth": [1],
        "birthday": [1, 1, 1, 2, None],
    }
    defaults_by_type = {
        "string": ["L", "R", "", None],
        "bigint": [0, 1, 1, 2, 5, 23, 23, 50, -1, None],
        "timestamp": [
            start_time + timedelta(hours=h) for h in (0, 12, 23.99, 24, 24.01, 90)
        ]
        + [None],
    }

    def generate_rows(name: str, count: int) -> list[dict]:
        options = {
            c: (string_values | numeric_values).get(c) or defaults_by_type[t]
            for c, t in get_column_types(name).items()
        }
        return [
            {column: choice(values) for column, values in options.items()}
            for _ in range(count)
        ]

    row_counts = {"batting": 1500, "pitching": 1200, "teams": 250, "salaries": 400}
    row_counts |= {"halloffame": 120, "awardsplayers": 150, "batting_corrections": 400}
    tables = {name: generate_rows(name, count) for name, count in row_counts.items()}
    for n, change in enumerate(tables["batting_corrections"]):
        change["change_id"] = (n * 7919 % 401 - 200) * 2**50
    # Set one statistic to null across each of these players' entire careers.
    for name, column, player_id in [
        ("batting", "hr", "p03"),
        ("batting", "h", "p04"),
        ("batting", "hr", "p06"),
        ("pitching", "er", "p00"),
    ]:
        for row in tables[name]:
            row[column] = None if row["playerid"] == player_id else row[column]
    tables = {name: rows + rows[::15] for name, rows in tables.items()}
    tables["people"] = [
        row | {"playerid": key}
        for key, row in zip(player_ids, generate_rows("people", len(player_ids)))
    ]
    return tables
