"""Structured Streaming jobs: append-only ingest, event-time windows and
deduplication with watermarks, and running counts kept in state.

Stateful jobs publish the rows that each micro-batch changed as one load of a
change log. A replayed batch takes the place of its first attempt, so retries
add nothing. After each run the changes are folded into a table of current rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Files that one micro-batch takes at most, unless the caller says otherwise.
FILES_PER_BATCH = 64


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
