"""Tables that a job writes between its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pharos.session import workspace

#: Ids are numbered by hash; so many numbers exist, which bounds what ``thinned`` broadcasts.
ID_NUMBERS = 1 << 20


#: For rows of megabytes: Parquet looks at the size of what it holds after each row, not only after a hundred.
_LARGE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 32 << 20}


def saved(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` written once under the session's shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it. With ``large_rows`` a task holds
    some 32 MB of rows at a time, both when it writes them and when it reads them.
    """
    path = workspace(df.sparkSession, name)
    df.write.options(**_LARGE_ROWS if large_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def thinned(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``df`` without most rows whose ``key`` is not in ``wanted``, so that a join of the two moves less.

    Rows that share a number with a wanted key remain, so the join is still needed.
    """
    number = F.pmod(F.xxhash64(key), F.lit(ID_NUMBERS)).cast("int")
    mark = free_name(df, "number")
    return df.withColumn(mark, number).join(F.broadcast(wanted.select(number.alias(mark)).distinct()), mark, "left_semi").drop(mark)
