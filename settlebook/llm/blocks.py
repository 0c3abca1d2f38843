"""Apply vectorized Python functions to a DataFrame in blocks of bounded size.

Spark's Arrow batches can hold tens of megabytes of text, and intermediate arrays take many times
that, so each batch is split based on the byte size of its first column. Rows are never split, so a
task's memory is bounded by the block size plus the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlebook.llm.arrays import lengths_to_offsets, find_run_offsets

BLOCK_BYTES = 4 << 20
# Added to each row's content size so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 16

Columns = Sequence[np.ndarray | pa.Array | list]
BlockFunction = Callable[[pa.RecordBatch], Columns]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_blocks(
    df: DataFrame, func: BlockFunction, ddl: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``func`` to each block. It may return any number of rows with the schema ``ddl``."""
    schema = ddl_to_arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, block_bytes):
                yield pa.record_batch(list(func(block)), schema=schema)

    return df.mapInArrow(process_batches, ddl)


def with_block_columns(
    df: DataFrame,
    func: BlockFunction,
    ddl: str,
    input_cols: Sequence[Column | str] = ("text",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``ddl``, which ``func`` computes for each row from ``input_cols``.

    Existing columns with the same names are replaced. All others stay in the JVM and can still be
    pruned.
    """
    schema = ddl_to_arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _split_batch(
                pa.RecordBatch.from_struct_array(batch), block_bytes
            ):
                yield pa.record_batch(
                    list(func(block)), schema=schema
                ).to_struct_array()

    passthrough_cols = [_quoted_col(name) for name in df.drop(*schema.names).columns]
    # Wrap the UDF in a generator so a downstream filter on its output cannot evaluate it twice.
    return df.select(
        *passthrough_cols, inline(array(compute_columns(struct(*input_cols))))
    )


def _quoted_col(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as nesting."""
    return col("`" + name.replace("`", "``") + "`")


def _split_batch(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    first_col = batch.column(0)
    if pa.types.is_list(first_col.type):
        sizes = pc.multiply(
            pc.list_value_length(first_col), first_col.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(first_col)
    byte_offsets = lengths_to_offsets(
        sizes.fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )[:-1]
    for start, end in pairwise(find_run_offsets(byte_offsets // block_bytes)):
        yield batch.slice(start, end - start)
