"""DuckDB reference queries that tests compare against the jobs in ``recommender_quality``."""

from tallyfit.plans.ratings_sql import TRAIN_TEST_SPLIT_CTE
from tallyfit.plans.recommendations_sql import ITEM_BASED_RECS_CTE, USER_BASED_RECS_CTE

HOLDOUT_CTE = f"""{TRAIN_TEST_SPLIT_CTE},
cells AS (SELECT user_id, movie_id, avg(rating) AS rating FROM split WHERE NOT is_test GROUP BY ALL),
users AS (SELECT DISTINCT user_id FROM cells),
tested AS (SELECT user_id, movie_id, max(rating) AS best_rating FROM split WHERE is_test GROUP BY ALL),
liked AS (SELECT user_id, movie_id FROM tested WHERE best_rating >= 4)"""

PRECISION_AT_TEN = """
SELECT (SELECT count(*) FROM split WHERE NOT is_test) AS n_train, (SELECT count(*) FROM split WHERE is_test) AS n_test,
       (SELECT count(*) FROM users) AS n_users, count(*) AS n_hits,
       count(*) / nullif((SELECT 10 * count(*) FROM users), 0) AS precision_at_10
FROM {lists} JOIN liked USING (user_id, movie_id)"""

EVALUATE_USER_BASED = f"WITH {HOLDOUT_CTE}, {USER_BASED_RECS_CTE} {PRECISION_AT_TEN.format(lists='user_based_lists')}"
EVALUATE_ITEM_BASED = f"WITH {HOLDOUT_CTE}, {ITEM_BASED_RECS_CTE} {PRECISION_AT_TEN.format(lists='item_based_lists')}"

EVALUATION_USERS = f"""
WITH {HOLDOUT_CTE},
reachable AS (
    SELECT * FROM liked ANTI JOIN cells USING (user_id, movie_id) WHERE movie_id IN (SELECT movie_id FROM cells)
)
SELECT user_id, (SELECT count(*) FROM cells WHERE user_id = u.user_id) AS n_seen,
       (SELECT count(*) FROM liked WHERE user_id = u.user_id) AS n_liked,
       (SELECT count(*) FROM reachable WHERE user_id = u.user_id) AS n_reachable
FROM users u ORDER BY user_id LIMIT 20"""

HITS_PER_USER = f"""
WITH {HOLDOUT_CTE}, {USER_BASED_RECS_CTE},
hits AS (SELECT * FROM user_based_lists JOIN liked USING (user_id, movie_id))
SELECT user_id, (SELECT count(*) FROM user_based_lists WHERE user_id = u.user_id) AS n_listed,
       (SELECT count(*) FROM liked WHERE user_id = u.user_id) AS n_liked,
       (SELECT count(*) FROM hits WHERE user_id = u.user_id) AS n_hits
FROM users u"""

PRECISION_BY_CUTOFF = f"""
WITH {HOLDOUT_CTE}, {USER_BASED_RECS_CTE},
hits AS (SELECT * FROM user_based_lists JOIN tested USING (user_id, movie_id)),
cases AS (SELECT k::int AS k, unnest([3, 4, 5]) AS liked_from FROM range(1, 11) lengths(k)),
counted AS (
    SELECT *, (SELECT count(*) FROM users) AS n_users,
           (SELECT count(*) FROM hits WHERE rec_rank <= k AND best_rating >= liked_from) AS n_hits
    FROM cases
)
SELECT *, n_hits / nullif(k * n_users, 0) AS precision_at_k FROM counted"""

RATING_ERRORS_TEMPLATE = """
SELECT '{method}' AS rec_method, count(score) AS n_scored,
       avg((rating - score) ** 2) AS mse, avg(abs(rating - score)) AS mae
FROM split JOIN {method}_candidates USING (user_id, movie_id) WHERE is_test"""

HELDOUT_RATING_ERRORS = f"""
WITH {HOLDOUT_CTE}, {USER_BASED_RECS_CTE}, {ITEM_BASED_RECS_CTE}
{RATING_ERRORS_TEMPLATE.format(method="user_based")} UNION ALL {RATING_ERRORS_TEMPLATE.format(method="item_based")}"""
