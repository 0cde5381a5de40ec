"""Type curves by shape: k-means on each well's monthly shares of its first-year oil production.

MLlib's k-means does not accept initial centres. Initialising the clusters by peak month makes the
result deterministic and independent of partitioning, and never worse than that initial grouping.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    from_json,
    least,
    lit,
    map_from_entries,
    max_by,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from wellbook.models.first_year import (
    MONTHS_PER_YEAR,
    first_year_production,
    has_full_first_year,
    oil_in_first_months,
)
from wellbook.storage.workspace import materialize

log = logging.getLogger(__name__)

Centres = dict[int, list[float]]


def decline_shape_clusters(
    months: DataFrame, clusters: int = 4, tolerance: float = 0.01, max_steps: int = 100
) -> DataFrame:
    """Return each well's cluster (``forma``) and its squared distance to the cluster centre.

    Args:
        months: The output of ``history.well_months``.
        clusters: The number of clusters.
        tolerance: Stop once at most this fraction of wells would be reassigned to another cluster.
        max_steps: The maximum number of iterations.
    """
    shapes = materialize(
        first_year_production(months)
        .filter(has_full_first_year())
        .withColumn("year_oil", oil_in_first_months(MONTHS_PER_YEAR))
        .select(
            "idpozo",
            (array_position("oil", array_max("oil")) - 1).cast("int").alias("mes_pico"),
            transform("oil", lambda oil: oil / col("year_oil")).alias("shape"),
        )
    )
    assignment = least("mes_pico", lit(clusters - 1))
    centres, _ = _cluster_means(shapes, assignment, assignment)
    for step in range(max_steps if centres else 0):
        new_assignment = _nearest_centre(
            _reseed_empty_clusters(shapes, centres, clusters)
        )["id"]
        new_centres, reassigned_ratio = _cluster_means(
            shapes, new_assignment, assignment
        )
        if (
            step > 0
            and reassigned_ratio <= tolerance
            and len(new_centres) <= len(centres)
        ):
            break
        assignment, centres = new_assignment, new_centres
        if step == max_steps - 1:
            log.warning(
                "Clustering stopped with %.1f%% of the wells still moving",
                100 * reassigned_ratio,
            )

    assigned_centre = try_element_at(
        map_from_entries(_centres_literal(centres)), col("forma")
    )
    assigned = shapes.withColumn("forma", assignment)
    return assigned.select(
        "idpozo", "mes_pico", "forma", _distance(assigned_centre).alias("distancia")
    )


def _cluster_means(
    shapes: DataFrame, assignment: Column, previous_assignment: Column
) -> tuple[Centres, float]:
    """Return the mean shape of each non-empty cluster and the fraction of wells reassigned."""
    means = expr(
        f"array({', '.join(f'avg(shape[{age}])' for age in range(MONTHS_PER_YEAR))})"
    )
    rows = (
        shapes.select(
            "shape", assignment.alias("forma"), previous_assignment.alias("previous")
        )
        .groupBy("forma")
        .agg(
            means.alias("centre"),
            count("*").alias("wells"),
            count_if(col("forma") != col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_ratio = sum(row.moved for row in rows) / max(
        1, sum(row.wells for row in rows)
    )
    return {row.forma: row.centre for row in rows}, reassigned_ratio


def _reseed_empty_clusters(
    shapes: DataFrame, centres: Centres, clusters: int
) -> Centres:
    """Reseed each empty cluster with the shape of the well farthest from its nearest centre."""
    centres = dict(centres)
    for cluster_id in sorted(set(range(clusters)) - centres.keys()):
        farthest_shape = max_by(
            "shape", struct(_nearest_centre(centres)["distance"], "idpozo")
        )
        centres[cluster_id] = shapes.agg(farthest_shape).first()[0]
    return centres


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the squared ``distance`` to a well's nearest centre and its ``id``."""

    def distance_and_id(centre: Column) -> Column:
        return struct(
            _distance(centre["shape"]).alias("distance"), centre["id"].alias("id")
        )

    return array_min(transform(_centres_literal(centres), distance_and_id))


def _distance(centre: Column) -> Column:
    squared_diffs = zip_with("shape", centre, lambda x, mean: (x - mean) * (x - mean))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _centres_literal(centres: Centres) -> Column:
    entries = [
        {"id": cluster_id, "shape": shape}
        for cluster_id, shape in sorted(centres.items())
    ]
    return from_json(
        lit(json.dumps(entries)), "array<struct<id:int,shape:array<double>>>"
    )
