"""Log and quarantine rejected input records."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set, count, current_timestamp

logger = logging.getLogger(__name__)


def report_rejected(
    rejected_df: DataFrame, record_description: str, path: str | None
) -> int:
    """Log the rejected row count and rejection reasons, and return the count.

    If `path` is set, also append the rows to the Parquet table at that path with a `rejected_at` timestamp.
    """
    observation = Observation()
    observed_df = rejected_df.observe(
        observation, count("reason").alias("n"), collect_set("reason").alias("reasons")
    )
    observed_df.withColumn("rejected_at", current_timestamp()).write.save(
        path, "parquet" if path else "noop", "append"
    )
    metrics = observation.get
    if metrics["n"]:
        reasons = ", ".join(sorted(metrics["reasons"]))
        logger.warning(
            "rejected %d %s (%s)%s",
            metrics["n"],
            record_description,
            reasons,
            f"; see {path}" if path else "",
        )
    return metrics["n"]
