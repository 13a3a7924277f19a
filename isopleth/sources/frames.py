"""Convert small results between Spark and local pandas, Arrow or Polars frames for use in notebooks."""

from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# A pandas DataFrame, an Arrow Table, or anything with a ``to_arrow`` method such as a Polars DataFrame.
LocalFrame = Any

FORMATS = ("pandas", "arrow", "polars")


def to_local(
    df: DataFrame, frame_format: str = "pandas", max_rows: int | None = None
) -> LocalFrame:
    """Collect ``df`` to the driver in the given format. Its size is limited by ``spark.driver.maxResultSize``.

    If the result exceeds ``max_rows``, raise ``ValueError`` instead of truncating it.
    pandas frames are backed by Arrow, so nullable integers keep their type and null stays distinct from NaN.
    """
    if frame_format not in FORMATS:
        raise ValueError(
            f"Unknown frame format {frame_format!r}; choose from {', '.join(FORMATS)}."
        )
    table = (df if max_rows is None else df.limit(max_rows + 1)).toArrow()
    if max_rows is not None and table.num_rows > max_rows:
        raise ValueError(
            f"The result has more than {max_rows} rows. Aggregate it first, or write it to a table."
        )
    if frame_format == "polars":
        return _import_polars().from_arrow(table)
    return (
        table.to_pandas(types_mapper=pd.ArrowDtype)
        if frame_format == "pandas"
        else table
    )


def from_local(
    frame: DataFrame | LocalFrame, spark: SparkSession | None = None
) -> DataFrame:
    """Convert a local frame to a Spark DataFrame, dropping any pandas index. Spark DataFrames are returned as is."""
    if isinstance(frame, DataFrame):
        return frame
    if isinstance(frame, pd.DataFrame):
        frame = pa.Table.from_pandas(frame, preserve_index=False)
    elif hasattr(frame, "to_arrow"):
        frame = frame.to_arrow()
    if not isinstance(frame, pa.Table):
        raise TypeError(
            f"Expected a Spark, pandas, Arrow or Polars frame, not {type(frame).__name__}."
        )
    return (spark or SparkSession.active()).createDataFrame(frame)


def _import_polars():
    try:
        import polars
    except ImportError as error:
        raise ImportError(
            "The 'polars' format needs the polars package; 'arrow' works without it."
        ) from error
    return polars
