"""Streaming jobs that update the fact table and citywide monthly series from incidents and static map data.

The street index is persisted once next to the checkpoint, and each batch reads only the tiles near its incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline.analysis.facts import (
    FACT_INPUT_COLUMNS,
    FACT_SCHEMA,
    FactBuilder,
    filter_segment_facts,
)
from curbline.analysis.series import get_total_measures, with_arrest_rates
from curbline.functions.aggregates import sum_measures
from curbline.sources.tables import read_stored_table, overwrite_partitions
from curbline.sources.versioned_table import CountTable
from curbline.streaming.job import MAX_PATCHES, StreamJob


class FactStream(StreamJob):
    """Appends fact rows for incoming incidents to a table partitioned by year and batch ID."""

    def __init__(self, spark: SparkSession, path: str, builder: FactBuilder) -> None:
        super().__init__(spark, path, builder.settings)
        self._builder = builder.with_map_at(f"{path}/map")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*FACT_INPUT_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        facts = self._builder.build(batch, places=self._builder.match_places(batch))
        overwrite_partitions(
            facts.withColumn("batch", lit(batch_id)),
            f"{self.path}/facts",
            ["year", "batch"],
        )

    def result(self) -> DataFrame:
        return read_stored_table(self.spark, f"{self.path}/facts", FACT_SCHEMA)


class MonthlyTotalStream(StreamJob):
    """Incrementally maintains the result of `compute_monthly_totals`.

    Months are never finalized: a late-arriving record updates the month of its event date.
    """

    def __init__(self, spark: SparkSession, path: str, builder: FactBuilder) -> None:
        super().__init__(spark, path, builder.settings)
        self._builder = builder.with_map_at(f"{path}/map")
        self._totals = CountTable(
            spark, f"{path}/totals", ["year_month", "year"], "0", row_count="fact_rows"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*FACT_INPUT_COLUMNS).drop(
            "case_number", "beat", "district", "ward"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self._totals.position:
            measures = get_total_measures(self.settings)
            facts = self._builder.build(
                batch, columns=["trans_id", "year_month", "year", *measures.values()]
            )
            deltas = (
                filter_segment_facts(facts)
                .groupBy("year_month", "year")
                .agg(*sum_measures({**measures, "fact_rows": "1"}))
            )
            self._totals.add(deltas, batch_id)
            self._totals.compact(MAX_PATCHES)

    def result(self) -> DataFrame:
        return with_arrest_rates(self._totals.read().drop("fact_rows"))
