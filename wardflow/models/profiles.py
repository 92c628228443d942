"""Respiratory profiles: k-means over each patient's standardised mean vitals.

MLlib draws its first centres at random from each partition, so its clusters change with the layout of
the files. These start from equal groups by mean SpO2 instead, which makes them the same on any cluster
and never worse than that simple split. Each pass is one aggregate that returns a row per cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    floor,
    get,
    lit,
    sqrt,
    struct,
)

from wardflow.functions.literals import typed_literal
from wardflow.models.scaling import standardise_columns
from wardflow.operators.ordering import with_row_number
from wardflow.operators.summaries import MEAN_COLUMNS, compute_patient_means
from wardflow.storage.scratch import checkpointed

NUM_CLUSTERS = 3
# The clusters have settled once another pass would move no more than this share of the patients.
CONVERGENCE_THRESHOLD = 0.01
MAX_PASSES = 300

FEATURE_COLUMNS = tuple(f"{name}_z" for name in MEAN_COLUMNS)
Centroids = dict[int, list[float]]


def cluster_respiratory_profiles(
    readings: DataFrame, profiles: int = NUM_CLUSTERS
) -> DataFrame:
    """Each patient's ``cluster_no``, from 1 by rising mean SpO2, and ``distance`` from the cluster's centre."""
    means = checkpointed(compute_patient_means(readings).dropna())
    points = with_row_number(means, ["spo2_mean", "subject_id"], "place").withColumns(
        _standardise_features(means)
    )
    count = means.count()

    cluster = floor((col("place") - 1) * profiles / max(count, 1)).cast("int")
    centres, _ = _update_centroids(points, cluster, cluster)
    for _ in range(MAX_PASSES if centres else 0):
        seeds = _reseed_empty_cluster(points, centres, profiles)
        nearest = _nearest_centroid(seeds).getField("cluster")
        next_centres, moves = _update_centroids(points, nearest, cluster)
        if moves <= CONVERGENCE_THRESHOLD * count and len(seeds) == len(centres):
            break
        cluster, centres = nearest, next_centres
    else:
        if centres:
            raise RuntimeError(
                f"The respiratory profiles did not settle in {MAX_PASSES} passes"
            )

    numbers = {
        key: number
        for number, key in enumerate(sorted(centres, key=centres.get), start=1)
    }
    by_cluster = [
        {"no": numbers.get(key), "centre": centres.get(key)} for key in range(profiles)
    ]
    own = get(
        typed_literal(by_cluster, "array<struct<no int, centre array<double>>>"),
        cluster,
    )
    distance = sqrt(
        sum(
            (col(axis) - col("own.centre")[n]) ** 2
            for n, axis in enumerate(FEATURE_COLUMNS)
        )
    )
    return points.withColumn("own", own).select(
        "subject_id",
        *MEAN_COLUMNS,
        col("own.no").alias("cluster_no"),
        distance.alias("distance"),
    )


def _standardise_features(means: DataFrame) -> dict[str, Column]:
    return dict(
        zip(
            FEATURE_COLUMNS,
            standardise_columns(means, MEAN_COLUMNS).values(),
            strict=True,
        )
    )


def _nearest_centroid(centres: Centroids) -> Column:
    """The ``cluster`` whose centre is closest, and the ``square`` of the distance to it."""
    options = []
    for key, centre in centres.items():
        square = sum(
            (col(axis) - value) ** 2
            for axis, value in zip(FEATURE_COLUMNS, centre, strict=True)
        )
        options.append(struct(square.alias("square"), lit(key).alias("cluster")))
    return array_min(array(*options))


def _update_centroids(
    points: DataFrame, cluster: Column, previous: Column
) -> tuple[Centroids, int]:
    """The centres of an assignment, and how many points it places differently from the previous one."""
    assigned = points.withColumns({"cluster": cluster, "previous": previous})
    moved = count_if(col("cluster") != col("previous"))
    rows = (
        assigned.groupBy("cluster")
        .agg(array(*map(avg, FEATURE_COLUMNS)), moved)
        .collect()
    )
    return {key: centre for key, centre, _ in rows}, sum(moves for _, _, moves in rows)


def _reseed_empty_cluster(
    points: DataFrame, centres: Centroids, profiles: int
) -> Centroids:
    """Restart a cluster that ran empty at the point farthest from all centres, unless every point lies on one."""
    unused = set(range(profiles)) - set(centres)
    if not unused:
        return centres
    square, *point = points.agg(
        F.max(struct(_nearest_centroid(centres).getField("square"), *FEATURE_COLUMNS))
    ).first()[0]
    return centres | {min(unused): point} if square > 1e-18 else centres
