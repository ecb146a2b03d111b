"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the checkpoint folder and return it as read from there.

    Later steps neither repeat the work nor carry its plan, and a lost executor
    costs only a re-read. The folder is the session's checkpoint directory; a
    session without one gets ``checkpoints`` in its warehouse, which every
    executor reaches.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(f"{warehouse.rstrip('/')}/checkpoints")
    return df.checkpoint(eager=True)
