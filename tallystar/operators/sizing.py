"""Size checks that choose between a simple plan and one for large data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.sources.scratch import materialize


def is_small(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`.

    Estimates start from file sizes and assume that filters and groupings remove nothing.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_if_large(
    df: DataFrame, derived_from: DataFrame | None = None
) -> DataFrame:
    """Materialize `df` unless it is small. If given, `derived_from` is size-checked instead.

    Use this for results that are reused, and for aggregates of large data whose actual size
    determines the join strategy.
    """
    return (
        df
        if is_small(df if derived_from is None else derived_from)
        else materialize(df)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))
