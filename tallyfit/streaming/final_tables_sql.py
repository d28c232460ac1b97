"""DuckDB reference queries that tests compare with the final output of selected streaming jobs."""

from tallyfit.plans.exams_sql import HOURS_MODELS_CTE
from tallyfit.plans.ratings_sql import (
    AGGREGATED_RATINGS_CTE,
    MOVIE_PAIRS,
    VALID_RATINGS_CTE,
)
from tallyfit.plans.recommendations_sql import (
    build_item_based_scores_cte,
    profiles,
    build_top_ten_cte,
)
from tallyfit.plans.segments_sql import SEGMENTED_POINTS_CTE

STREAM_RATING_CELLS = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_ratings, max(rating_id) AS last_rating_id
FROM valid GROUP BY ALL"""

STREAM_DAILY_MOVIE_RATINGS = f"""
WITH {VALID_RATINGS_CTE}
SELECT make_timestamp(rated_epoch * 1000000)::date AS rating_day, movie_id, count(*) AS n_ratings,
       avg(rating) AS mean_rating, count(*) FILTER (rating >= 4) AS n_liked
FROM valid WHERE rated_epoch > 0 AND rated_epoch < epoch(DATE '10000-01-01') GROUP BY ALL"""

STREAM_MOVIE_SIMILARITY = f"WITH {AGGREGATED_RATINGS_CTE}, {MOVIE_PAIRS} SELECT * FROM movie_pairs WHERE movie_a < movie_b"

STREAM_PROFILE_RECOMMENDATIONS = f"""
WITH {AGGREGATED_RATINGS_CTE}, {profiles()}, {build_item_based_scores_cte("profiles")}, {build_top_ten_cte("item_based", "profiles")}
SELECT user_id AS request_id, rec_rank, movie_id, score FROM item_based_lists"""

STREAM_EXAM_MODEL_REFIT = f"""
WITH split AS (
    SELECT 0 AS fold, *, false AS is_test FROM students WHERE isfinite(hours_studied) AND isfinite(exam_score)
),
{HOURS_MODELS_CTE},
weights AS (SELECT *, if(model_name = 'linear', [w0, w1], [w0, w1, w2]) AS weights FROM models)
SELECT model_name, (generate_subscripts(weights, 1) - 1)::int AS term_no, unnest(weights) AS weight,
       n_train AS n_rows, mean_value, scale_value
FROM weights"""

STREAM_SEGMENT_PROFILE = f"""
WITH {SEGMENTED_POINTS_CTE}
SELECT segment, count(*) AS n_points, avg(income) AS mean_income, avg(spending) AS mean_spending
FROM segmented GROUP BY ALL"""
