"""DuckDB reference queries that tests compare against the jobs in ``recommendations``.

The queries use the textbook formulas and enumerate every pair and candidate, so they only suit small tables.
"""

from tallyfit.plans.ratings_sql import AGGREGATED_RATINGS_CTE, MOVIE_PAIRS, USER_PAIRS


def build_top_ten_cte(method: str, ratings_table: str = "cells") -> str:
    """Build the ``<method>_lists`` CTE: each user's top 10 unseen movies by the scores in ``<method>``.

    A missing user-based score defaults to the user's mean rating.
    """
    score_expr = "mean + coalesce(score, 0)" if method == "user_based" else "score"
    return f"""
{method}_candidates AS (
    SELECT user_id, movie_id, {score_expr} AS score
    FROM (SELECT user_id, avg(rating) AS mean, unnest((SELECT list(DISTINCT movie_id) FROM cells)) AS movie_id
          FROM {ratings_table} GROUP BY user_id)
    ANTI JOIN {ratings_table} USING (user_id, movie_id) LEFT JOIN {method} USING (user_id, movie_id)
),
{method}_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC NULLS LAST, movie_id))::int
           AS rec_rank
    FROM {method}_candidates QUALIFY rec_rank <= 10
)"""


def build_item_based_scores_cte(ratings_table: str = "cells") -> str:
    """Build the ``item_based`` CTE: each user's ratings weighted by item-item cosine similarity from ``cells``."""
    return f"""{MOVIE_PAIRS},
item_based AS (
    SELECT user_id, movie_b AS movie_id, sum(similarity * rating) / sum(similarity) AS score
    FROM {ratings_table} JOIN movie_pairs ON movie_id = movie_a GROUP BY ALL
)"""


def build_user_based_offsets_cte(own_similarity: int = 0) -> str:
    """Build the ``user_based`` CTE: offsets from each user's mean rating, based on the neighbours in ``user_pairs``."""
    return f"""
centered AS (SELECT user_id AS user_b, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS gap FROM cells),
shares AS (
    SELECT user_a, user_b, similarity / ({own_similarity} + sum(similarity) OVER (PARTITION BY user_a)) AS share
    FROM user_pairs
),
user_based AS (
    SELECT user_a AS user_id, movie_id, sum(share * gap) AS score FROM shares JOIN centered USING (user_b) GROUP BY ALL
)"""


def profiles(condition: str = "true") -> str:
    """Build the ``profiles`` CTE: ratings from requests matching ``condition``, with ``request_id`` as ``user_id``."""
    return f"""{RESOLVED_PICKS_CTE},
profiles AS (
    SELECT request_id AS user_id, movie_id, rating::double AS rating FROM resolved WHERE status = 'ok' AND {condition}
)"""


RESOLVED_PICKS_CTE = """
requests AS (SELECT DISTINCT ON (request_id) * FROM profile_requests),
picks AS (
    SELECT request_id, rec_method, generate_subscripts(picks, 1)::int AS pick_no, unnest(picks) AS pick FROM requests
),
matched AS (
    SELECT request_id, rec_method, pick_no, coalesce(pick.rating, 3) AS rating,
           (SELECT min(movie_id) FROM movies WHERE title = pick.title) AS movie_id
    FROM picks
),
resolved AS (
    SELECT *, CASE WHEN movie_id IS NULL THEN 'unknown_title'
                   WHEN rating NOT BETWEEN 1 AND 5 THEN 'bad_rating'
                   WHEN pick_no < max(pick_no) FILTER (rating BETWEEN 1 AND 5) OVER (PARTITION BY request_id, movie_id)
                   THEN 'replaced' ELSE 'ok' END AS status
    FROM matched
)"""

USER_BASED_RECS_CTE = (
    f"{USER_PAIRS}, {build_user_based_offsets_cte()}, {build_top_ten_cte('user_based')}"
)
ITEM_BASED_RECS_CTE = (
    f"{build_item_based_scores_cte()}, {build_top_ten_cte('item_based')}"
)

RECOMMEND_ALL_USER_BASED = f"""
WITH {AGGREGATED_RATINGS_CTE}, {USER_BASED_RECS_CTE}
SELECT user_id, rec_rank, movie_id, title, score FROM user_based_lists LEFT JOIN movies USING (movie_id)"""

RECOMMEND_ALL_ITEM_BASED = f"""
WITH {AGGREGATED_RATINGS_CTE}, {ITEM_BASED_RECS_CTE}
SELECT user_id, rec_rank, movie_id, title, score FROM item_based_lists LEFT JOIN movies USING (movie_id)"""

RECOMMEND_PROFILES_USER_BASED = f"""
WITH {AGGREGATED_RATINGS_CTE}, {profiles("rec_method = 'user_based'")},
a AS (SELECT *, rating / sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS unit FROM profiles),
b AS (SELECT *, rating / sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS unit FROM cells),
user_pairs AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, sum(a.unit * b.unit) AS similarity
    FROM a JOIN b USING (movie_id) GROUP BY ALL
),
{build_user_based_offsets_cte(own_similarity=1)}, {build_top_ten_cte("user_based", "profiles")}
SELECT user_id AS request_id, rec_rank, movie_id, title, score FROM user_based_lists JOIN movies USING (movie_id)"""

RECOMMEND_PROFILES_ITEM_BASED = f"""
WITH {AGGREGATED_RATINGS_CTE}, {profiles("rec_method = 'item_based'")}, {MOVIE_PAIRS},
squares AS (SELECT movie_id, sum(rating * rating) AS square FROM cells GROUP BY ALL),
weights AS (
    SELECT user_id, movie_b, rating, similarity * sqrt(square / (square + rating * rating)) AS weight
    FROM profiles JOIN squares USING (movie_id) JOIN movie_pairs ON movie_id = movie_a
),
item_based AS (
    SELECT user_id, movie_b AS movie_id, sum(weight * rating) / sum(weight) AS score FROM weights GROUP BY ALL
),
{build_top_ten_cte("item_based", "profiles")}
SELECT user_id AS request_id, rec_rank, movie_id, title, score FROM item_based_lists JOIN movies USING (movie_id)"""

RESOLVE_PROFILE_TITLES = f"""
WITH {RESOLVED_PICKS_CTE}
SELECT request_id, pick_no, movie_id, rating, status FROM resolved
UNION ALL SELECT request_id, 0, NULL, NULL, 'empty_profile' FROM requests WHERE coalesce(len(picks), 0) = 0"""

APPEND_PROFILES = f"""
WITH {RESOLVED_PICKS_CTE}
SELECT rating_id, NULL::bigint AS request_id, user_id, movie_id, rating, rated_epoch FROM movie_ratings
UNION ALL
SELECT NULL, request_id,
       dense_rank() OVER (ORDER BY request_id) + (SELECT coalesce(max(user_id), 0) FROM movie_ratings),
       movie_id, rating, 0
FROM resolved WHERE status = 'ok'"""

RECOMMENDATION_REACH = f"""
WITH {AGGREGATED_RATINGS_CTE}, {USER_BASED_RECS_CTE}, {ITEM_BASED_RECS_CTE},
listed AS (
    SELECT movie_id, u.rec_rank AS by_user, i.rec_rank AS by_item
    FROM user_based_lists u FULL JOIN item_based_lists i USING (user_id, movie_id)
)
SELECT movie_id, count(by_user) AS n_user_based, count(by_item) AS n_item_based, count(by_user + by_item) AS n_both
FROM (SELECT DISTINCT movie_id FROM cells) LEFT JOIN listed USING (movie_id) GROUP BY ALL"""
