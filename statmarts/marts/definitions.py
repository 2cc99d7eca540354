"""The mart interface and the built-in mart definitions."""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from statmarts.marts.batting import (
    career_batting,
    hof_batters,
    hr_leaders,
    inducted_careers,
    build_leaderboard,
    modern_careers,
)
from statmarts.marts.pitching import ERA_ORDER, career_pitching
from statmarts.marts.salaries import salary_by_year, top_salaries
from statmarts.marts.teams import team_wins_by_decade
from statmarts.storage.warehouse import WRITE_ORDER, Warehouse

CAREER_INPUT_TABLES = ("batting", "people")


class Mart(Protocol):
    """A named table that is fully rebuilt from other warehouse tables on refresh.

    ``definition`` changes whenever the query does. If it is unset, a retry always rebuilds the mart.
    """

    name: str
    reads: Collection[str]
    order_by: Sequence[str]
    definition: str | None

    def query(self, warehouse: Warehouse) -> DataFrame:
        """Compute the mart from the current warehouse tables."""


@dataclass(frozen=True)
class FunctionMart:
    """A mart computed by a function that takes the tables named in ``reads``, in that order.

    ``from_careers`` computes the same result from the output of
    :func:`~statmarts.marts.batting.aggregate_batting_careers` and any input tables other than
    batting and people, so that several marts can share that aggregate.
    """

    name: str
    compute: Callable[..., DataFrame]
    reads: Sequence[str]
    order_by: Sequence[str] = WRITE_ORDER
    from_careers: Callable[..., DataFrame] | None = None
    definition: str | None = None

    def query(self, warehouse: Warehouse) -> DataFrame:
        return self.compute(*map(warehouse.read, self.reads))

    def query_careers(
        self, careers: DataFrame, read_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        return self.from_careers(
            careers,
            *(read_table(t) for t in self.reads if t not in CAREER_INPUT_TABLES)
        )


def get_marts_sharing_career_aggregate(marts: Iterable[Mart]) -> list[FunctionMart]:
    """Return the marts that can share the batting aggregate, or an empty list if fewer than two."""
    eligible_marts = [
        mart for mart in marts if isinstance(mart, FunctionMart) and mart.from_careers
    ]
    return eligible_marts if len(eligible_marts) > 1 else []


_built_in_mart = partial(FunctionMart, definition="built in")

CAREER_BATTING = _built_in_mart(
    "mart_career_batting",
    career_batting,
    CAREER_INPUT_TABLES,
    ("home_runs desc", "playerid"),
    modern_careers,
)
HR_LEADERS = _built_in_mart(
    "mart_hr_leaders",
    hr_leaders,
    CAREER_INPUT_TABLES,
    ("rank",),
    lambda careers: build_leaderboard(careers).drop("playerid"),
)
SALARY_BY_YEAR = _built_in_mart(
    "mart_salary_by_year", salary_by_year, ("salaries",), ("yearid",)
)
TOP_SALARIES = _built_in_mart(
    "mart_top_salaries", top_salaries, ("salaries", "people"), ("rank",)
)
TEAM_WINS_BY_DECADE = _built_in_mart(
    "mart_team_wins_by_decade",
    team_wins_by_decade,
    ("teams",),
    ("decade desc", "total_wins desc", "franchid"),
)
HOF_BATTERS = _built_in_mart(
    "mart_hof_batters",
    hof_batters,
    ("halloffame", "people", "batting"),
    # The mart has no unique key, so sort on all columns for a deterministic order.
    (
        "career_hr desc",
        "player_name",
        "inducted_year",
        "career_hits",
        "career_rbi",
        "batting_avg",
        "seasons",
    ),
    inducted_careers,
)
CAREER_PITCHING = _built_in_mart(
    "mart_career_pitching", career_pitching, ("pitching", "people"), ERA_ORDER
)

BUILT_IN_MARTS = (
    CAREER_BATTING,
    HR_LEADERS,
    SALARY_BY_YEAR,
    TOP_SALARIES,
    TEAM_WINS_BY_DECADE,
    HOF_BATTERS,
    CAREER_PITCHING,
)
