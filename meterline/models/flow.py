"""PageRank over zones: the stationary distribution of cabs following the observed trips.

Trips are scanned once and aggregated to a count per route. A city's route graph is small, so power
iteration runs in a single task. Graphs above the task row limit use distributed joins instead.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterline import settings
from meterline.operators.grouping import sum_per_key
from meterline.operators.lookup import LookupTable
from meterline.sources.scratch import (
    materialize,
    materialize_as_table,
    temporary_folder,
)

_RANK_SCHEMA = "zone_name string, pickups long, dropoffs long, flow_rank double"


def compute_flow_ranks(
    trips: DataFrame, follow: float = 0.85, tolerance: float = 1e-13
) -> DataFrame:
    """Compute each zone's ``pickups``, ``dropoffs`` and stationary probability ``flow_rank``.

    ``follow`` is the damping factor: the probability that a cab takes a random trip from its zone.
    Otherwise, and always from zones with no outgoing trips, it teleports to a random zone.
    Iteration stops once the L1 change in ranks is within ``tolerance``. Trips with a null zone
    are excluded.
    """
    if not 0 <= follow < 1:
        raise ValueError(f"follow must be at least 0 and below 1, not {follow}")
    route_keys = ["pickup_zone", "dropoff_zone"]
    routes = materialize(trips.dropna(subset=route_keys).groupBy(*route_keys).count())
    fits_in_task = routes.count() <= settings.TASK_MAX_ROWS.of(trips.sparkSession)
    return (_iterate_in_task if fits_in_task else _iterate_with_joins)(
        routes, follow, tolerance
    )


def _iterate_in_task(routes: DataFrame, follow: float, tolerance: float) -> DataFrame:
    def run_pagerank(graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*graph["pickup_zone"].chunks, *graph["dropoff_zone"].chunks]
        )
        encoded = endpoints.dictionary_encode()
        zone_names, (sources, targets) = encoded.dictionary, np.split(
            encoded.indices.to_numpy(), 2
        )
        counts = graph["count"].to_numpy()
        num_zones = len(zone_names)
        pickups, dropoffs = (
            np.bincount(ids, counts, num_zones) for ids in (sources, targets)
        )
        transition_probs = follow * counts / pickups[sources]
        ranks = np.full(num_zones, 1 / num_zones)
        delta = math.inf
        while delta > tolerance:
            contributions = np.bincount(
                targets, ranks[sources] * transition_probs, num_zones
            )
            new_ranks = contributions + (1 - contributions.sum()) / num_zones
            # Each iteration scales delta by at most "follow"; enforce this despite rounding error.
            ranks, delta = new_ranks, min(
                np.abs(new_ranks - ranks).sum(), delta * follow
            )
        columns = [zone_names, pickups.astype("int64"), dropoffs.astype("int64"), ranks]
        return pa.table(columns, ["zone_name", "pickups", "dropoffs", "flow_rank"])

    return routes.groupBy().applyInArrow(run_pagerank, _RANK_SCHEMA)


def _iterate_with_joins(
    routes: DataFrame, follow: float, tolerance: float
) -> DataFrame:
    trip_count, zero = col("count"), lit(0)
    pickups = routes.select("pickup_zone", trip_count, zero).toDF(
        "zone_name", "pickups", "dropoffs"
    )
    dropoffs = routes.select("dropoff_zone", zero, trip_count)
    zones = materialize(sum_per_key(pickups.union(dropoffs), ["zone_name"]))
    num_zones = zones.count()
    ranks = zones.withColumn("flow_rank", lit(1 / num_zones))
    delta = math.inf
    with temporary_folder(routes.sparkSession, "flow") as temp_dir:
        while delta > tolerance:
            ranks = materialize_as_table(
                _update_ranks(ranks, routes, follow, num_zones), temp_dir
            )
            observed_delta = ranks.agg(
                F.sum(F.abs(col("flow_rank") - col("earlier")))
            ).first()[0]
            delta = min(observed_delta, delta * follow)
        return materialize(ranks.drop("earlier"))


def _update_ranks(
    ranks: DataFrame, routes: DataFrame, follow: float, num_zones: int
) -> DataFrame:
    """Run one PageRank iteration, keeping the previous ranks in ``earlier``."""
    rank = col("flow_rank")
    non_dangling_mass = ranks.filter(col("pickups") > 0).agg(F.sum(rank)).first()[0]
    teleport_prob = lit((1 - follow * non_dangling_mass) / num_zones)
    outgoing_routes = routes.withColumnRenamed("pickup_zone", "zone_name")
    contributions = (
        LookupTable(ranks, ["zone_name"])
        .attach(outgoing_routes)
        .select("dropoff_zone", follow * rank * col("count") / col("pickups"))
        .toDF("zone_name", "flow_rank")
    )
    base_ranks = ranks.withColumns({"earlier": rank, "flow_rank": teleport_prob})
    return sum_per_key(
        base_ranks.unionByName(contributions, allowMissingColumns=True), ["zone_name"]
    )
