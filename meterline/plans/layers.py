"""Published layers that know what they were built from.

Every version records the newest load and the size of the raw table, and a digest of the zone
lookup, as they were at its build. Reports can then read a stored mart for as
long as these are the same, and monitoring sees what lags behind, neither of
them cleaning a single trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline import __version__
from meterline.operators import enrich, marts, staging
from meterline.sources.sinks import materialize_table, published_record, read_published

# Layer name -> its folder and table.
PUBLISHED = {"int": ("int", "int_trip_metrics"), "daily_summary": ("final", "daily_summary"),
             "hourly_patterns": ("final", "hourly_patterns"), "zone_analysis": ("final", "zone_analysis")}


def source_state(raw: DataFrame, zones: DataFrame) -> dict:
    """What identifies the sources of a build; two columns of the trips are read at most."""
    newest, rows = raw.agg(F.max("loaded_at"), F.count(F.lit(1))).first()
    digest = zones.agg(F.sum(F.xxhash64(*zones.columns).cast("decimal(38,0)"))).first()[0]
    return {"covers": str(newest) if newest else None, "raw_rows": rows, "zones": str(digest), "built_by": __version__}


def publish_layer(layer: str, table: DataFrame, root: str, state: dict) -> DataFrame:
    """Publish a rebuilt layer as a new version; the enriched trips are laid out by pickup month."""
    if layer != "int":
        return materialize_table(table, root, *PUBLISHED[layer], record=state)[0]
    written, _ = materialize_table(enrich.with_month_partition(table), root, *PUBLISHED[layer], partition_by=[enrich.MONTH_PARTITION], record=state)
    return enrich.without_month_partition(written)


def publish_layers(raw: DataFrame, zones: DataFrame, root: str, layers: Iterable[str] = tuple(PUBLISHED)) -> None:
    """Build and publish the named layers from raw trips; the marts read the enriched trips if those are among them."""
    state, trips = source_state(raw, zones), enrich.int_trip_metrics(staging.stg_trips(raw))
    for layer in sorted(layers, key=list(PUBLISHED).index):
        if layer == "int":
            trips = publish_layer(layer, trips, root, state)
        else:
            table = marts.zone_analysis(trips, zones) if layer == "zone_analysis" else getattr(marts, layer)(trips)
            publish_layer(layer, table, root, state)


def records(spark: SparkSession, root: str) -> dict[str, dict]:
    """What each layer's published version says of itself; empty if there is none."""
    return {layer: published_record(spark, root, *place) or {} for layer, place in PUBLISHED.items()}


def stored_layer(spark: SparkSession, root: str, layer: str, state: dict) -> DataFrame | None:
    """The published version of a layer, unless its sources have changed since it was built."""
    record = published_record(spark, root, *PUBLISHED[layer]) or {}
    if not record.items() >= state.items():
        return None
    table = read_published(spark, root, *PUBLISHED[layer])
    return enrich.without_month_partition(table) if layer == "int" else table
