"""How rows are dealt out to tasks before they are grouped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Groups of so many rows take a few hundred MB in a task.
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Tasks that get about ``ROWS_PER_TASK`` of ``rows`` each, but at least ``spark.sql.shuffle.partitions``.

    Counts the rows, so they should be cheap to read, as those of a stored table are.
    """
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_PER_TASK))


def dealt_out(rows: DataFrame, *columns: str | Column, tasks: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``columns`` to ``tasks`` tasks, by default as many as ``tasks_for`` says.

    For groupings that leave nearly as many groups as there are rows. Grouping
    them where they are read takes memory for a whole file split and saves
    nothing; and partitions that adaptive execution merged by their compressed
    size hold millions of short rows, whose groups take many times that size.
    """
    return rows.repartition(tasks_for(rows) if tasks is None else tasks, *columns)
