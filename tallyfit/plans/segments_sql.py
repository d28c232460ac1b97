"""DuckDB reference queries that tests compare against some of the jobs in ``segments``.

The queries use the textbook definitions and compute all distances by brute force, so they only suit small tables.
"""

from tallyfit.plans.exams_sql import bin_number_sql

POINTS_CTE = """
finite AS (
    SELECT shopper_id, annual_income AS income, spending_score AS spending
    FROM shoppers WHERE isfinite(annual_income) AND isfinite(spending_score)
),
points AS (
    SELECT *, coalesce(nullif(stddev_pop(income) OVER (), 0), 1) AS income_scale,
           coalesce(nullif(stddev_pop(spending) OVER (), 0), 1) AS spending_scale,
           (income - avg(income) OVER ()) / income_scale AS x, (spending - avg(spending) OVER ()) / spending_scale AS y
    FROM finite
)"""

SEGMENTED_POINTS_CTE = f"""{POINTS_CTE},
measured AS (
    SELECT *, [sqrt(((income - c[1]) / income_scale) ** 2 + ((spending - c[2]) / spending_scale) ** 2)
               FOR c IN [[30, 25], [30, 75], [60, 50], [100, 20], [100, 80]]] AS distances
    FROM points
),
segmented AS (
    SELECT *, list_min(distances) ** 2 AS squared_distance,
           list_position([d <= list_min(distances) + 1e-9 FOR d IN distances], true) - 1 AS segment
    FROM measured
)"""


def build_density_labels_cte(radius: float = 0.5) -> str:
    """Build a ``WITH`` clause ending in ``labelled``: the segmented points with their DBSCAN cluster and role."""
    return f"""
WITH RECURSIVE {SEGMENTED_POINTS_CTE},
near AS (
    SELECT a.shopper_id AS a, b.shopper_id AS b
    FROM points a JOIN points b ON (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= {radius}::double ** 2
),
cores AS (SELECT a AS core FROM near GROUP BY a HAVING count(*) >= 5),
links AS (SELECT * FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)),
reached(root, core) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT root, b FROM reached JOIN links ON core = a
),
numbered AS (SELECT core, dense_rank() OVER (ORDER BY min(root)) - 1 AS cluster FROM reached GROUP BY core),
joined AS (SELECT a AS shopper_id, min(cluster) AS cluster FROM near JOIN numbered ON b = core GROUP BY a),
labelled AS (
    SELECT *, coalesce(cluster, -1) AS density_cluster,
           CASE WHEN shopper_id IN (FROM cores) THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END
           AS point_role
    FROM segmented LEFT JOIN joined USING (shopper_id)
)"""


GRID_BIN_COLUMNS = f"{bin_number_sql('income')} AS income_bin, {bin_number_sql('spending')} AS spending_bin"

STANDARDIZE_SHOPPERS = (
    f"WITH {POINTS_CTE} SELECT shopper_id, x AS income_z, y AS spending_z FROM points"
)

ASSIGN_SEGMENTS = f"""
WITH {SEGMENTED_POINTS_CTE}
SELECT shopper_id, segment, squared_distance FROM shoppers LEFT JOIN segmented USING (shopper_id)"""

SEGMENT_SPENDING_PROFILE = f"""
WITH {SEGMENTED_POINTS_CTE}
SELECT segment, count(*) AS n_points, avg(income) AS mean_income, avg(spending) AS mean_spending,
       sum(squared_distance) AS inertia,
       (row_number() OVER (ORDER BY round(avg(spending), 9) DESC, segment))::int AS spending_rank
FROM segmented GROUP BY segment"""

INCOME_SPENDING_GRID = f"""
WITH {POINTS_CTE} SELECT *, count(*) AS n_points FROM (SELECT {GRID_BIN_COLUMNS} FROM points) GROUP BY ALL"""

SEGMENT_GRID = f"""
WITH {SEGMENTED_POINTS_CTE} SELECT *, count(*) AS n_points FROM (SELECT {GRID_BIN_COLUMNS}, segment FROM segmented) GROUP BY ALL"""

SEGMENT_SILHOUETTE = f"""
WITH {SEGMENTED_POINTS_CTE},
means AS (
    SELECT a.shopper_id, a.segment = b.segment AS is_own, avg(sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2)) AS distance
    FROM segmented a JOIN segmented b ON a.shopper_id <> b.shopper_id GROUP BY a.shopper_id, a.segment, b.segment
),
scores AS (
    SELECT shopper_id, min(distance) FILTER (is_own) AS own, min(distance) FILTER (NOT is_own) AS other,
           coalesce((other - own) / nullif(greatest(own, other), 0), 0) AS score
    FROM means GROUP BY shopper_id
),
totals AS (
    SELECT segment, count(*) AS n_points, sum(score) AS total,
           count(*) OVER () > 1 AND max(count(*)) OVER () > 1 AS has_one
    FROM segmented LEFT JOIN scores USING (shopper_id) GROUP BY segment
)
SELECT segment, n_points, if(has_one, total / n_points, NULL) AS mean_silhouette,
       if(has_one, sum(total) OVER () / sum(n_points) OVER (), NULL) AS overall_silhouette
FROM totals"""

DENSITY_CLUSTERS = f"{build_density_labels_cte()} SELECT shopper_id, density_cluster, point_role FROM labelled"

DENSITY_CLUSTER_SIZES = f"""{build_density_labels_cte()}
SELECT density_cluster, count(*) AS n_points, count(*) FILTER (point_role = 'core') AS n_core,
       avg(income) AS mean_income, avg(spending) AS mean_spending
FROM labelled GROUP BY ALL"""

DENSITY_CLUSTER_GRID = f"""{build_density_labels_cte()}
SELECT *, count(*) AS n_points FROM (SELECT {GRID_BIN_COLUMNS}, density_cluster FROM labelled) GROUP BY ALL"""

DENSITY_RADIUS_SWEEP = " UNION ALL ".join(f"""({build_density_labels_cte(tenths / 10)}
SELECT {tenths} AS radius_tenths, count(DISTINCT cluster) AS n_clusters,
       count(*) FILTER (point_role = 'core') AS n_core,
       count(*) FILTER (point_role = 'border') AS n_border, count(*) FILTER (point_role = 'noise') AS n_noise
FROM labelled)""" for tenths in (1, 2, 3, 5))

SEGMENTS_BY_DENSITY_CLUSTER = f"""{build_density_labels_cte()}
SELECT segment, density_cluster, count(*) AS n_points,
       count(*) / sum(count(*)) OVER (PARTITION BY segment) AS segment_share
FROM labelled GROUP BY segment, density_cluster"""
