"""Broadcast a bounded-size table computed on the executors."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyfit.llm.kernels import Columns, map_partitions
from tallyfit.llm.memory import release_memory


def broadcast_table(df: DataFrame) -> Callable[[], pa.Table]:
    """Broadcast ``df`` and return a function that tasks call to load it as an Arrow table, preserving row order.

    The caller must bound the size of ``df``. Rows are compressed on the executors and decompressed once per Python
    worker, so the driver holds only the compressed data.
    """
    schema = to_arrow_schema(df.schema)

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.table(batch), sink, compression="zstd", use_dictionary=False
            )
            yield {"piece": [sink.getvalue().to_pybytes()]}

    chunks = [
        row.piece
        for row in map_partitions(df, serialize_batches, "piece binary").collect()
    ]
    broadcast = df.sparkSession.sparkContext.broadcast({"pieces": chunks})

    def load_table() -> pa.Table:
        cache = broadcast.value
        if "table" not in cache:
            tables = [
                pq.ParquetFile(pa.BufferReader(chunk)).read(use_threads=False)
                for chunk in cache["pieces"]
            ]
            cache["table"] = (
                pa.concat_tables(tables) if tables else schema.empty_table()
            )
            del cache["pieces"]
            release_memory()
        return cache["table"]

    return load_table
