"""Transaction extracts as the stream of files in which they arrive.

A warehouse stores all extracts in one table.  To feed the running totals, its
rows are written as folders of files in ``extracted_at`` order, one slice after
another, and each micro-batch takes the files of about one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_arrivals(transactions: DataFrame, folder: str, slices: int = 6) -> int:
    """Append ``transactions`` to ``folder`` in ``slices`` of extract time, each written in parallel.

    Returns how many files a slice has on average.  The order of files within a
    slice does not matter to the stream: the latest extract of a line wins.
    """
    micros = F.unix_micros(F.col("extracted_at").cast("timestamp"))
    bounds = transactions.select(F.percentile_approx(micros, [i / slices for i in range(1, slices)], 10000)).first()[0] or []
    number = sum((F.when(micros > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    for n in range(len(bounds) + 1):
        transactions.where(F.coalesce(number, F.lit(0)) == n).write.mode("append").parquet(folder)
    written = transactions.sparkSession.read.parquet(folder).inputFiles()
    return max(1, -(-len(written) // (len(bounds) + 1)))
