"""What the jobs in ``ratings`` return, stated plainly in DuckDB SQL. Tests compare the two."""

VALID_RATINGS_CTE = """
valid AS (
    SELECT * FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
)"""

AGGREGATED_RATINGS_CTE = f"""{VALID_RATINGS_CTE},
cells AS (SELECT user_id, movie_id, avg(rating) AS rating, count(*) AS n_ratings FROM valid GROUP BY ALL)"""


def is_test(id_column: str) -> str:
    """The fifth of the rows, rounded up, with the lowest digests."""
    return f"row_number() OVER (ORDER BY md5('42:' || {id_column}), {id_column}) <= (count(*) OVER () + 4) // 5"


def build_cosine_similarity_cte(side: str, shared: str) -> str:
    """The table ``<side>_pairs`` of the cosines between all users, or all movies, of ``cells``."""
    return f"""
{side}_units AS (SELECT *, rating / sqrt(sum(rating * rating) OVER (PARTITION BY {side}_id)) AS unit FROM cells),
{side}_pairs AS (
    SELECT a.{side}_id AS {side}_a, b.{side}_id AS {side}_b, sum(a.unit * b.unit) AS similarity, count(*) AS n_common
    FROM {side}_units a JOIN {side}_units b USING ({shared}_id) GROUP BY ALL
)"""


TRAIN_TEST_SPLIT_CTE = f"{VALID_RATINGS_CTE}, split AS (SELECT *, {is_test('rating_id')} AS is_test FROM valid)"
MOVIE_PAIRS = build_cosine_similarity_cte("movie", "user")
USER_PAIRS = build_cosine_similarity_cte("user", "movie")

RATING_CELLS = f"WITH {AGGREGATED_RATINGS_CTE} SELECT * FROM cells"

USER_RATING_MEANS = f"""
WITH {AGGREGATED_RATINGS_CTE}
SELECT user_id, count(*) AS n_movies, avg(rating) AS mean_rating, sqrt(sum(rating * rating)) AS vector_norm
FROM cells GROUP BY ALL"""

CENTERED_RATINGS = f"""
WITH {AGGREGATED_RATINGS_CTE}
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       if(abs(rating - user_mean) < 1e-9, 0, rating - user_mean) AS centered
FROM cells"""

SPLIT_RATINGS = f"WITH {TRAIN_TEST_SPLIT_CTE} SELECT rating_id, user_id, movie_id, rating, is_test FROM split"

TOP_LIKED_MOVIES = f"""
WITH {VALID_RATINGS_CTE},
fans AS (SELECT movie_id, count(DISTINCT user_id) AS n_fans FROM valid WHERE rating >= 4 GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n_fans DESC, movie_id))::int AS movie_rank, movie_id, title, n_fans
FROM fans LEFT JOIN movies USING (movie_id) QUALIFY movie_rank <= 10"""

MOVIE_SIMILARITY = f"WITH {AGGREGATED_RATINGS_CTE}, {MOVIE_PAIRS} SELECT * FROM movie_pairs WHERE movie_a <= movie_b"

SIMILAR_MOVIES = f"""
WITH {AGGREGATED_RATINGS_CTE}, {MOVIE_PAIRS}
SELECT movie_a AS movie_id,
       (row_number() OVER (PARTITION BY movie_a ORDER BY round(similarity, 9) DESC, movie_b))::int AS neighbour_rank,
       movie_b AS neighbour_id, title AS neighbour_title, similarity
FROM movie_pairs LEFT JOIN movies ON movies.movie_id = movie_b
WHERE movie_a <> movie_b QUALIFY neighbour_rank <= 10"""

SIMILAR_USER_PAIRS = f"""
WITH {AGGREGATED_RATINGS_CTE}, {USER_PAIRS} SELECT * FROM user_pairs WHERE user_a < user_b AND round(similarity, 9) >= 0.8"""

NEAREST_USERS = f"""
WITH {AGGREGATED_RATINGS_CTE}, {USER_PAIRS}
SELECT user_a AS user_id,
       (row_number() OVER (PARTITION BY user_a ORDER BY round(similarity, 9) DESC, user_b))::int AS neighbour_rank,
       user_b AS neighbour_id, similarity
FROM user_pairs WHERE user_a <> user_b QUALIFY neighbour_rank <= 10"""
