"""Analytics tables defined by user SQL queries on the stage tables."""

import re

from pyspark.sql import DataFrame

from pitchlake.entities import ENTITIES, Entity
from pitchlake.functions.expressions import quoted
from pitchlake.sources.lake import STAGE, Lake

HOME_ADVANTAGE_SQL = """
    SELECT competition_id, name AS competition_name, season, games, home_wins, draws, away_wins,
        home_goal_margin
    FROM (
        SELECT competition_id, season,
            count(*) AS games,
            count_if(home_club_goals > away_club_goals) AS home_wins,
            count_if(home_club_goals = away_club_goals) AS draws,
            count_if(home_club_goals < away_club_goals) AS away_wins,
            avg(home_club_goals - away_club_goals) AS home_goal_margin
        FROM games_stage
        WHERE home_club_goals IS NOT NULL AND away_club_goals IS NOT NULL
        GROUP BY competition_id, season
    )
    JOIN competitions_stage USING (competition_id)
"""


def find_referenced_entities(statement: str) -> list[Entity]:
    """Return the entities whose stage table names appear in a SQL statement."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    return [entity for entity in ENTITIES if f"{entity.name}_stage" in tokens]


def query_stage(lake: Lake, statement: str) -> DataFrame:
    """Run a query that references the lake's stage tables by name, such as `games_stage`.

    The temporary views backing those names exist only for the duration of this call.
    """
    tables = lake.published(STAGE)
    views = {f"view_{i}": table.read() for i, table in enumerate(tables.values())}
    ctes = (
        f"{quoted(name)} AS (SELECT * FROM {{{view}}})"
        for name, view in zip(tables, views)
    )
    escaped_query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    query_with_ctes = f"WITH {', '.join(ctes)} ({escaped_query}\n)"
    return (
        lake.spark.sql(query_with_ctes, **views) if views else lake.spark.sql(statement)
    )


def publish_statement(lake: Lake, table_name: str, statement: str) -> None:
    """Overwrite an analytics table with the result of a SQL query on the stage tables."""
    lake.analytics(table_name).replace(query_stage(lake, statement))
