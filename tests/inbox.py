"""File source for Structured Streaming tests."""

import pyarrow.parquet as pq

from tests.builders import make_arrow_table
from tillbook.sources.warehouse import Warehouse


class StreamingFileSource:
    """A streaming source table that tests append to one Parquet file at a time."""

    def __init__(self, spark, folder, table="pos_transactions"):
        self._warehouse = Warehouse(spark, str(folder))
        self._table = table
        self._files = folder / f"{table}.parquet"
        self._files.mkdir(parents=True)

    def after(self, *rows):
        """Write ``rows`` to a new file and return a streaming DataFrame over the table."""
        file_name = f"{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), self._files / file_name)
        return self._warehouse.stream(self._table)
