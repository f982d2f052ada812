"""Incremental updates to the staging table and marts from a stream of raw rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from forgelens.jobs.incremental import update_marts
from forgelens.jobs.refresh import DEFAULT_MART_SETTINGS, MartSettings
from forgelens.plans.staging import Run
from forgelens.sources.warehouse import Warehouse
from forgelens.streaming.runner import MicroBatchJob


class StreamingMarts(MicroBatchJob):
    """Stages each event once, however late its duplicates arrive, and updates the selected marts.

    `context_factory` is called for every batch, so the lookback window advances with the run date.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        context_factory: Callable[[], Run] = Run,
        settings: MartSettings = DEFAULT_MART_SETTINGS,
    ) -> None:
        super().__init__(warehouse.spark)
        self.warehouse = warehouse
        self.clock = context_factory
        self.settings = settings
        warehouse.declare()

    def apply(self, batch_df: DataFrame) -> None:
        update_marts(self.warehouse, batch_df, self.clock(), self.settings)

    def read(self) -> DataFrame:
        """Return the events staged so far. The marts are available as warehouse tables."""
        return self.warehouse.staged.read().drop("event_date")
