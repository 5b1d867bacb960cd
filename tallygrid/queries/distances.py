"""Distance queries over the ``numbers``, ``points`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallygrid.operators import line_distances
from tallygrid.operators.distance_histogram import count_pairs_by_magnitude
from tallygrid.sources.tables import EMBEDDING_DIMENSIONS, POINT_DIMENSIONS, read_table
from tallygrid.spatial import diameters, neighbours, sets
from tallygrid.spatial.points import filter_valid_points
from tallygrid.spatial.vector_diameter import max_vector_distance


def read_valid_points(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Read the ``points`` with complete coordinates as ``id`` and ``coords``, plus any ``keep`` columns."""
    return filter_valid_points(
        read_table(spark, data_dir, "points"),
        "point_id",
        "coords",
        POINT_DIMENSIONS,
        keep,
    )


def max_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum distance between any two values."""
    return line_distances.max_distance(read_table(spark, data_dir, "numbers"), "val")


MAX_DISTANCE_SQL = "SELECT max(val) - min(val) AS max_dist FROM numbers"


def group_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum distance between two values within each series."""
    return line_distances.max_distance(
        read_table(spark, data_dir, "numbers"), "val", ["series_id"]
    )


GROUP_DIAMETER_SQL = (
    "SELECT series_id, max(val) - min(val) AS max_dist FROM numbers GROUP BY series_id"
)


def cross_group_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of groups, return the maximum distance between a value in one and a value in the other."""
    return line_distances.cross_group_max_distance(
        read_table(spark, data_dir, "numbers"), "val", "grp"
    )


CROSS_GROUP_MAX_DISTANCE_SQL = """
WITH ends AS (SELECT grp, unnest([min(val), max(val)]) AS val FROM numbers WHERE val IS NOT NULL GROUP BY grp)
SELECT a.grp AS grp_a, b.grp AS grp_b, max(abs(a.val - b.val)) AS max_dist
FROM ends a JOIN ends b ON a.grp < b.grp GROUP BY a.grp, b.grp"""


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute difference in ``val`` for every pair of points within each set."""
    return line_distances.pairwise_distances(
        read_table(spark, data_dir, "points"), "point_id", "val", ["set_id"]
    )


PAIRWISE_DISTANCES_SQL = """
SELECT a.point_id AS id_a, b.point_id AS id_b, set_id, abs(a.val - b.val) AS dist
FROM points a JOIN points b USING (set_id) WHERE a.point_id < b.point_id AND a.val IS NOT NULL AND b.val IS NOT NULL"""


def nearest_farthest_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value's distance to the nearest and the farthest other record."""
    return line_distances.nearest_and_farthest(
        read_table(spark, data_dir, "numbers"), "val"
    )


NEAREST_FARTHEST_DISTANCE_SQL = """
WITH gaps AS (
    SELECT val, least(val - lag(val) OVER (ORDER BY val), lead(val) OVER (ORDER BY val) - val) AS nearest,
           greatest(val - min(val) OVER (), max(val) OVER () - val) AS farthest
    FROM numbers WHERE val IS NOT NULL)
SELECT val, min(nearest) AS nearest, max(farthest) AS farthest FROM gaps GROUP BY val"""


def neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other records within a radius of 1000 of each value, as a measure of local density."""
    return line_distances.count_within_radius(
        read_table(spark, data_dir, "numbers"), "val", radius=1000
    )


NEIGHBOUR_COUNTS_SQL = """
SELECT DISTINCT val, count(*) OVER (ORDER BY val::HUGEINT RANGE BETWEEN 1000 PRECEDING AND 1000 FOLLOWING) - 1 AS n_near
FROM numbers WHERE val IS NOT NULL"""


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing record ids, which indicate data lost during ingestion."""
    return line_distances.missing_ranges(
        read_table(spark, data_dir, "numbers"), "num_id"
    )


ID_GAPS_SQL = """
WITH steps AS (SELECT lag(num_id) OVER (ORDER BY num_id) AS below, num_id AS above FROM numbers)
SELECT below + 1 AS first_missing, above - 1 AS last_missing, (above::HUGEINT - below - 1)::DECIMAL(38, 0) AS n_missing
FROM steps WHERE above::HUGEINT - below > 1"""


def mean_pairwise_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean pairwise distance between the values in each group, as a measure of dispersion."""
    return line_distances.mean_pairwise_distance(
        read_table(spark, data_dir, "numbers"), "val", ["grp"]
    )


MEAN_PAIRWISE_DISTANCE_SQL = """
WITH placed AS (
    SELECT grp, val, row_number() OVER (PARTITION BY grp ORDER BY val) AS place, count(*) OVER (PARTITION BY grp) AS n
    FROM numbers WHERE val IS NOT NULL),
totals AS (
    SELECT grp, sum(place - 1) AS pairs, sum(val::HUGEINT * (2 * place - n - 1)) AS total FROM placed GROUP BY grp)
SELECT grp, pairs::DECIMAL(38, 0) AS n_pairs, total::DECIMAL(38, 0) AS total_dist,
       total::DOUBLE / nullif(pairs, 0)::DOUBLE AS mean_dist
FROM totals"""


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of all pairwise distances, bucketed by number of decimal digits."""
    return count_pairs_by_magnitude(read_table(spark, data_dir, "numbers"), "val")


DISTANCE_HISTOGRAM_SQL = """
WITH runs AS (
    SELECT val::HUGEINT AS val, count(*) AS n, sum(count(*)) OVER (ORDER BY val) AS up_to
    FROM numbers WHERE val IS NOT NULL GROUP BY val),
reaches AS (
    SELECT digits, n, up_to, val + ('0' || repeat('9', digits))::HUGEINT AS reach
    FROM (SELECT *, unnest(range(21)) AS digits FROM runs)),
closer AS (
    SELECT digits, sum(a.n * (b.up_to - a.up_to) + a.n * (a.n - 1) // 2) AS pairs
    FROM reaches a ASOF JOIN runs b ON a.reach >= b.val GROUP BY digits)
SELECT digits::INTEGER AS digits, (pairs - lag(pairs, 1, 0) OVER (ORDER BY digits))::DECIMAL(38, 0) AS n_pairs
FROM closer QUALIFY n_pairs > 0"""


def max_pairwise_distance_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact maximum Euclidean distance between any two ``embeddings``, computed blockwise."""
    vectors = filter_valid_points(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        EMBEDDING_DIMENSIONS,
    )
    return max_vector_distance(vectors)


MAX_VECTOR_DISTANCE_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64)
SELECT count(DISTINCT a.vec_id) AS n, max(list_distance(a.v, b.v)) AS max_dist
FROM usable a JOIN usable b ON a.vec_id <= b.vec_id"""

_VALID_POINTS = """usable AS (
    SELECT point_id, set_id, coords[1] AS x1, coords[2] AS x2, coords[3] AS x3,
           coords[4] AS x4, coords[5] AS x5, coords[6] AS x6
    FROM points WHERE len(coords) = 6 AND list_count(coords) = 6)"""
_AXIS_DIFFS = [f"abs(a.x{axis} - b.x{axis})" for axis in range(1, POINT_DIMENSIONS + 1)]
_SQUARED_DISTANCE = " + ".join(f"{diff} * {diff}" for diff in _AXIS_DIFFS)


def farthest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair of points with the largest Euclidean distance."""
    return diameters.find_farthest_pair(read_valid_points(spark, data_dir))


FARTHEST_PAIR_SQL = f"""WITH {_VALID_POINTS},
best AS (
    SELECT a.point_id AS id_a, b.point_id AS id_b, {_SQUARED_DISTANCE} AS sq_dist
    FROM usable a JOIN usable b ON a.point_id < b.point_id ORDER BY sq_dist DESC, id_a, id_b LIMIT 1)
SELECT min(id_a) AS id_a, min(id_b) AS id_b, coalesce(min(sq_dist), (SELECT min(0) FROM usable)) AS sq_dist FROM best"""


def set_diameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diameter of each point set under the squared Euclidean, Manhattan and Chebyshev distances."""
    return sets.compute_set_diameters(
        read_valid_points(spark, data_dir, "set_id"), "set_id"
    )


SET_DIAMETERS_SQL = f"""WITH {_VALID_POINTS}
SELECT set_id, count(DISTINCT a.point_id) AS n, max({_SQUARED_DISTANCE}) AS max_sq_euclid,
       max({" + ".join(_AXIS_DIFFS)}) AS max_manhattan, max(greatest({", ".join(_AXIS_DIFFS)})) AS max_chebyshev
FROM usable a JOIN usable b USING (set_id) GROUP BY set_id"""


def nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest neighbour across the whole table."""
    return neighbours.nearest_neighbours(
        read_valid_points(spark, data_dir)
    ).withColumnRenamed("id", "point_id")


NEAREST_NEIGHBOUR_SQL = f"""WITH {_VALID_POINTS},
pairs AS NOT MATERIALIZED (
    SELECT a.point_id, b.point_id AS other, {_SQUARED_DISTANCE} AS sq_dist
    FROM usable a LEFT JOIN usable b ON a.point_id <> b.point_id)
SELECT point_id, min(other) AS neighbour_id, sq_dist
FROM (SELECT point_id, min(sq_dist) AS sq_dist FROM pairs GROUP BY point_id) LEFT JOIN pairs USING (point_id, sq_dist)
GROUP BY point_id, sq_dist"""


def diameter_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cheap lower and upper bounds on the diameter of the points, with an approximate farthest pair."""
    return diameters.estimate_diameter(read_valid_points(spark, data_dir))
