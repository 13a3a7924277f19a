"""Bringing decisions back to the rows that they are about, without shuffling those rows.

The key of a row that is read from Parquet ends in its origin: a hash of its file and of the stretch of rows that it
lies in. Decisions are filed by origin in the shared checkpoint folder, and each task of a later scan fetches just those
for the rows that it reads. That takes the same memory and traffic for each row however large the table is.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    floor,
    length,
    lit,
    lpad,
    pmod,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from isopleth.joins import join_lookup
from isopleth.llm.exchange import shuffles_released
from isopleth.scratch import estimate_decoded_bytes, is_broadcastable, new_scratch_path
from isopleth.sources import files

_NAME_BYTES, _ROWS_PER_ORIGIN = 16, 2**14
_DRAWER_BYTES, _OPEN_DRAWERS = 4 * 2**20, 8
# The steps of a plan that leave a row the same origin in every scan. Dropping duplicates, for one, does not.
_LINEAGE_PRESERVING_NODES = {
    "Project",
    "Filter",
    "SubqueryAlias",
    "Repartition",
    "RepartitionByExpression",
}


def row_key(table: DataFrame, first: Column, second: Column) -> Column:
    """A key made of two bigints that name a row and, if ``table`` is read from Parquet, of the row's origin."""
    parts = [first, second]
    if _has_row_index_metadata(table):
        place = table.metadataColumn("_metadata")
        parts.append(
            xxhash64(place["file_path"], floor(place["row_index"] / _ROWS_PER_ORIGIN))
        )
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in parts))).alias(
        "row_key"
    )


def join_decisions(
    rows: DataFrame, stored: DataFrame, how: str = "inner", key: str = "row_key"
) -> DataFrame:
    """An inner, left, semi or anti join of ``rows`` to a stored table that has each ``key`` at most once.

    A few decisions are broadcast. Only rows whose keys have no origin are ever shuffled.
    """
    drawers = estimate_decoded_bytes(stored) // _DRAWER_BYTES + 1
    if (drawers == 1 and is_broadcastable(stored)) or stored.limit(1).where(
        length(key) > _NAME_BYTES
    ).isEmpty():
        return join_lookup(rows, stored, key, how)

    drawer = pmod(xxhash64(substring(key, _NAME_BYTES + 1, 8)), lit(drawers))
    folder = new_scratch_path(rows.sparkSession, "drawers")
    layout = stored.schema.toNullable()
    with shuffles_released(rows.sparkSession):
        stored.withColumn("drawer", drawer).repartition("drawer").write.partitionBy(
            "drawer"
        ).parquet(folder)
    schema = to_arrow_schema(layout)

    def look_up(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        opened = lru_cache(_OPEN_DRAWERS)(
            lambda number: _contents(f"{folder}/drawer={number}", schema)
        )
        for keys, numbers in batches:
            filed = pa.concat_tables(map(opened, np.unique(numbers).tolist()))
            yield filed.take(
                pc.index_in(keys, filed[key])
            ).to_struct_array().combine_chunks()

    looked_up = rows.withColumn(
        "_found", arrow_udf(look_up, layout).asNondeterministic()(key, drawer)
    )
    is_found = col("_found")[key].isNotNull()
    added = [
        col("_found")[name].alias(name)
        for name in stored.columns
        if name != key and how in ("inner", "left")
    ]
    return looked_up.where(
        {"left": lit(True), "anti": ~is_found}.get(how, is_found)
    ).select(*rows.columns, *added)


def _has_row_index_metadata(table: DataFrame) -> bool:
    plan = table._jdf.queryExecution().analyzed()
    hidden = plan.metadataOutput()
    while plan.nodeName() in _LINEAGE_PRESERVING_NODES:
        plan = plan.child()
    return (
        plan.children().isEmpty()
        and hidden.size() == 1
        and "row_index" in hidden.head().dataType().catalogString()
    )


def _contents(drawer: str, schema: pa.Schema) -> pa.Table:
    parts = [schema.empty_table()]
    for name in files.list_folder(drawer):
        if name.endswith(".parquet"):
            with files.open_file(f"{drawer}/{name}") as source:
                parts.append(
                    pq.ParquetFile(source).read(use_threads=False).cast(schema)
                )
    return pa.concat_tables(parts)
