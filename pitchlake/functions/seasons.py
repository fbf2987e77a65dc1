"""Date expressions for football seasons, which run from 1 July to 30 June."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlake.functions.expressions import quoted

FIRST_MONTH = 7
DAYS_PER_YEAR = 365.25


def _season_start_year_sql(date_col: str) -> str:
    return f"(year({quoted(date_col)}) - if(month({quoted(date_col)}) < {FIRST_MONTH}, 1L, 0L))"


def season_start_year(date_col: str) -> Column:
    """Return the season start year for a date column, or null if the date is null."""
    return F.expr(_season_start_year_sql(date_col))


def season_label(date_col: str) -> Column:
    """Format the season of a date column as unpadded short years: '23/24', '9/10', '99/0'."""
    start_year = _season_start_year_sql(date_col)
    return F.expr(
        f"concat(string({start_year} % 100), '/', string(({start_year} + 1) % 100))"
    )
