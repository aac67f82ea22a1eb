"""Feed stored rows to stream jobs: in the order of their commits, or in batches of bounded size.

A backfill runs the same stream job as live data does. Without a broker, files
take its place.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def replay_commits(rows: DataFrame, folder: str, upto: Sequence[int], start: Callable[[], StreamingQuery]) -> None:
    """Add the commits up to each bound to ``folder`` and run the stream over what is new, until no bound is left.

    ``start`` starts the job on that folder with a trigger that ends when all
    input is read; it stops and resumes from its checkpoint between the bounds.
    """
    last = None
    for bound in upto:
        new = F.col("commit_id") <= bound if last is None else F.col("commit_id").between(last + 1, bound)
        rows.where(new).write.mode("append").parquet(folder)
        start().awaitTermination()
        last = bound


def write_capped(rows: DataFrame, folder: str, cap: int) -> int:
    """Write ``rows`` in files of at most ``cap`` rows, and return their number.

    A stream that takes one file at a time then has no micro-batch above the cap.
    """
    n = rows.count()
    rows.repartition(max(1, -(-n // cap))).write.option("maxRecordsPerFile", str(cap)).parquet(folder)
    return len(rows.sparkSession.read.parquet(folder).inputFiles()) if n else 0


def stop_after(query: StreamingQuery, batches: int) -> None:
    """Stop a stream once it has finished so many micro-batches since its first start."""
    try:
        while batches and query.isActive and not ((done := query.lastProgress) and done["batchId"] >= batches - 1):
            time.sleep(0.1)
        if error := query.exception():
            raise error
    finally:
        query.stop()
