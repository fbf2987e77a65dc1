"""Exports whose rows are globally sorted when the files are read in filename order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.ordered import add_row_numbers

# Spark pads part file numbers to five digits. Beyond that, filename order differs from row order.
_MAX_FILES = 100_000


def transfer_history(summary: DataFrame) -> DataFrame:
    """Sort the transfer summary by player and descending transfer date, and add a `line_no`.

    The remaining columns break ties, so the export is deterministic.
    """
    transfers = summary.select(
        "player_id", "transfer_date", "from_club", "to_club", "transfer_fee"
    )
    order = [
        "player_id",
        F.desc("transfer_date"),
        "from_club",
        "to_club",
        "transfer_fee",
    ]
    return add_row_numbers(transfers, order, "line_no", max_partitions=_MAX_FILES)
