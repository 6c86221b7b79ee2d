"""Apply NumPy functions to binary columns in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Record = Sequence[Any] | None

# A decoded image can be 1,000x its file size, so keep batches small to limit memory use.
BATCH_ROWS = 64


def map_batches(
    df: DataFrame,
    input_cols: Sequence[str],
    batch_fn: Callable[..., Sequence[Record]],
    output_schema: str,
    keep_inputs: bool = False,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Replace ``input_cols`` with the columns defined by the ``output_schema`` DDL string.

    ``batch_fn`` takes one list per input column and returns one record per row. A ``None``
    record marks an invalid row, which is retained with null outputs.
    """
    passthrough = [
        field for field in df.schema if keep_inputs or field.name not in input_cols
    ]
    output_fields = StructType.fromDDL(output_schema)
    names = [field.name for field in (*passthrough, *output_fields)]
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                chunk = batch.slice(start, batch_rows)
                records = batch_fn(*[chunk[name].to_pylist() for name in input_cols])
                columns = [
                    pa.array(
                        [None if record is None else record[i] for record in records],
                        dtype,
                    )
                    for i, dtype in enumerate(arrow_types)
                ]
                yield pa.record_batch(
                    [*(chunk[field.name] for field in passthrough), *columns], names
                )

    return df.mapInArrow(
        process_partition, StructType([*passthrough, *output_fields]).toNullable()
    )


def map_decoded(
    df: DataFrame,
    input_col: str,
    decode: Callable[[bytes | None], Any],
    extract_fn: Callable[[Any], Record],
    output_schema: str,
    keep_inputs: bool = False,
) -> DataFrame:
    """Decode each file and apply ``extract_fn``. Undecodable files get null outputs."""

    def process_batch(contents: list[bytes | None]) -> list[Record]:
        return [
            None if media is None else extract_fn(media)
            for media in map(decode, contents)
        ]

    return map_batches(df, [input_col], process_batch, output_schema, keep_inputs)
