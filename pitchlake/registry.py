"""Job registry. A job is a public function taking `(spark, data_dir)` in a module listed below."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchlake.models import jobs as models
from pitchlake.plans import jobs as plans
from pitchlake.quality import jobs as quality
from pitchlake.quality import previews
from pitchlake.reports import extracts
from pitchlake.reports import jobs as reports
from pitchlake.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, quality, previews, reports, extracts, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_job_description(name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def writes_tables(name: str) -> bool:
    """Return whether the job writes to the lake in addition to returning a DataFrame."""
    return "output_dir" in inspect.signature(JOBS[name]).parameters
