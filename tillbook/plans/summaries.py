"""Pre-aggregated store-day summaries for counting orders without scanning transaction lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.calendar import ALL_DATES, DAY, DateRange
from tillbook.operators import order_sets, terminals
from tillbook.sinks.tables import PartitionLayout
from tillbook.sources.parquet import MissingTableError
from tillbook.sources.warehouse import Warehouse


class OrderSummaries:
    """The ``order_summaries`` table. Once created, it is updated by every rollup refresh."""

    NAME = "order_summaries"

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = warehouse.side_table(
            self.NAME, order_sets.SUMMARY_SCHEMA, PartitionLayout.by(DAY)
        )

    def exists(self) -> bool:
        return self._table.was_created_here()

    def replace_range(self, lines: DataFrame, dates: DateRange = ALL_DATES) -> int:
        """Overwrite only ``dates`` with summaries of ``lines`` and return the number of rows written.

        Open bounds default to the earliest or latest line date, so summaries can be retained
        longer than their source lines.
        """
        return self._table.replace_range(
            order_sets.summarise_orders(lines), dates.closed_by(lines)
        )

    def order_counts(
        self, dates: DateRange, stores: Collection[str] | None = None
    ) -> DataFrame:
        """Return order count, revenue and average ticket for a bounded range, per store and in total."""
        return order_sets.count_orders_in_range(self._read(dates, stores), dates)

    def calendar_order_counts(self) -> DataFrame:
        return order_sets.calendar_order_counts(self._read(ALL_DATES, None))

    def terminal_inventory(
        self,
        renames: DataFrame,
        dates: DateRange = ALL_DATES,
        stores: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the same result as ``terminals.terminal_inventory`` for the given dates and stores."""
        counts = order_sets.count_by_terminal(self._read(dates, stores))
        return terminals.resolve_terminal_names(counts, renames)

    def _read(self, dates: DateRange, stores: Collection[str] | None) -> DataFrame:
        if not self.exists():
            raise MissingTableError(
                f"There is no table {self.NAME}. Summarise the orders first."
            )
        df = self._table.read_range(dates)
        return df if stores is None else df.filter(F.col("store").isin(list(stores)))
