"""Join strategy selection for tables that are usually, but not always, small enough to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, and a sort-merge join otherwise.

    ``df`` should be checkpointed and have fixed-size rows. The rows are counted because Spark's size estimate
    for the output of Python code can be far too high or too low.
    """
    return (
        broadcast(df)
        if df.count() * row_bytes <= MAX_BROADCAST_BYTES
        else df.hint("merge")
    )
