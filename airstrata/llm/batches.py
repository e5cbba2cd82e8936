"""How many texts Spark hands to a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def limit_text_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to suit whole texts; a lower setting stays.

    The default of 10,000 rows suits numbers, but as many texts can fill a worker's memory.
    """
    if not 0 < int(spark.conf.get(ROWS_SETTING)) <= TEXTS_PER_BATCH:
        spark.conf.set(ROWS_SETTING, str(TEXTS_PER_BATCH))
