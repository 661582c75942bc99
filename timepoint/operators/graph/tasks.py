"""Run a kernel on each group of edges and its associated searches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from timepoint.operators.skew import repartition_fixed

Kernel = Callable[..., Iterator[dict[str, object]]]


def in_tasks(
    kernel: Kernel, schema: str, keys: Sequence[str], *inputs: DataFrame
) -> DataFrame:
    """Call ``kernel`` once per key with the matching rows from each input. The caller must bound the group sizes.

    Unlike a cogroup, this streams results as they are yielded, so the output can be far larger than memory.
    """
    value_columns = [
        [column for column in df.columns if column not in keys] for df in inputs
    ]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        side = table["_side"].to_numpy()
        for result in kernel(
            *(
                table.select(names).filter(side == index)
                for index, names in enumerate(value_columns)
            )
        ):
            yield from pa.table(result, schema=arrow_schema).to_batches()

    combined = inputs[0].withColumn("_side", F.lit(0))
    for index, df in enumerate(inputs[1:], start=1):
        combined = combined.unionByName(
            df.withColumn("_side", F.lit(index)), allowMissingColumns=True
        )
    return (
        repartition_fixed(combined, keys)
        .groupBy(*keys)
        .applyInArrow(apply_kernel, schema)
    )
