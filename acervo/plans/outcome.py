"""Job result type and completion logging."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("acervo")


@dataclass(frozen=True)
class Outcome:
    """The output `rows` of a job run, as stored, and its reported metrics."""

    rows: DataFrame
    report: dict[str, object]


def finish_job(job_name: str, rows: DataFrame, **report: object) -> Outcome:
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in report.items()),
    )
    return Outcome(rows, report)
