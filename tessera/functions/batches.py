"""How texts travel to the Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING, ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def bound_batches(spark: SparkSession) -> None:
    """Send at most ``ROWS`` rows at a time: buffers on both sides grow with a batch, and texts are long.

    This sets the session's Arrow batch size; a smaller one is left alone.
    """
    if not 0 < int(spark.conf.get(SETTING)) <= ROWS:
        spark.conf.set(SETTING, str(ROWS))
