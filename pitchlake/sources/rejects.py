"""Store rejected rows as standard CSV for manual inspection or use with any CSV reader."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from pitchlake.functions.expressions import exprs
from pitchlake.sources import files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default for this option drops NUL characters from values that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RejectFolder:
    """A directory of CSV files with headers, containing only the current rejected rows.

    Values round-trip losslessly: null is an empty field, an empty string is `""`, and quotes, line
    breaks and surrounding whitespace are preserved. Files are written under `archive` and moved
    into place once complete. Replaced files are archived, never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, archive: str, schema: str):
        self.spark = spark
        self.path = path
        self.archive = archive
        self.schema = schema

    def read(self) -> DataFrame:
        """Read the current rejected rows."""
        if not files.exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        # Use a unique `nullValue` sentinel; otherwise the reader also converts `""` to null.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
        )
        return reader.csv(self.path, self.schema, recursiveFileLookup=True)

    def replace(self, rows: DataFrame | None) -> int:
        """Replace the current rejects and return the new row count. `None` leaves no directory."""
        temp_path, count = self._draft(rows) if rows else (None, 0)
        if files.exists(self.spark, self.path):
            files.move(self.spark, self.path, self._in_archive("replaced"))
        if temp_path:
            files.move(self.spark, temp_path, self.path)
        return count

    def append(self, rows: DataFrame, label: str) -> None:
        """Write a micro-batch's rejects to the `label` subdirectory, unless it already exists."""
        if not files.exists(self.spark, batch_path := f"{self.path}/{label}"):
            files.move(self.spark, self._draft(rows)[0], batch_path)

    def _draft(self, rows: DataFrame) -> tuple[str, int]:
        temp_path = self._in_archive("draft")
        observation = Observation()
        rows.observe(observation, *exprs(rows="count(*)")).write.options(
            **_CSV_OPTIONS
        ).csv(temp_path)
        return temp_path, observation.get["rows"]

    def _in_archive(self, state: str) -> str:
        return f"{self.archive}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}-{state}"
