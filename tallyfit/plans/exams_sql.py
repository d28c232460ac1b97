"""What some jobs in ``exams`` return, stated plainly in DuckDB SQL. Tests compare the two.

The models on hours alone are solved in closed form, which needs at least three distinct values of hours.
"""

from tallyfit.plans.deliveries_sql import number
from tallyfit.plans.ratings_sql import is_test


def build_student_split_cte(*extras: str) -> str:
    """The tables ``usable`` and ``split`` for hours, the score and some extra features."""
    finite = " AND ".join(
        f"isfinite({name})" for name in ("hours_studied", "exam_score", *extras)
    )
    return f"""
usable AS (SELECT * FROM students WHERE {finite}),
split AS (SELECT 0 AS fold, *, {is_test("student_id")} AS is_test FROM usable)"""


def bin_number_sql(value: str) -> str:
    """The bin, of twenty, in which a value lies among all rows."""
    low = f"min({value}) OVER ()"
    high = f"max({value}) OVER ()"
    return f"if({low} = {high}, 11, least(floor(round(20 * ({value} - {low}) / ({high} - {low}), 9)) + 1, 20))::int"


HOURS_MODELS_CTE = """
scalers AS (
    SELECT fold, count(*) AS n_train, avg(hours_studied) AS mean_value, stddev_pop(hours_studied) AS scale_value
    FROM split WHERE NOT is_test GROUP BY ALL
),
scaled AS (
    SELECT *, (hours_studied - mean_value) / scale_value AS z, exam_score AS y FROM split JOIN scalers USING (fold)
),
sums AS (
    SELECT fold, avg(y) AS y0, avg(y * z) AS y1, avg(y * z * z) AS y2, avg(z ** 3) AS z3, avg(z ** 4) AS z4
    FROM scaled WHERE NOT is_test GROUP BY ALL
),
curvatures AS (
    SELECT *, unnest(['linear', 'poly']) AS model_name, unnest([0, (y2 - y0 - z3 * y1) / (z4 - 1 - z3 * z3)]) AS w2
    FROM sums
),
models AS (
    SELECT model_name, y0 - w2 AS w0, y1 - z3 * w2 AS w1, w2, scalers.* FROM curvatures JOIN scalers USING (fold)
),
predictions AS (
    SELECT fold, model_name, models.n_train, student_id, y AS actual, w0 + w1 * z + w2 * z * z AS predicted
    FROM scaled JOIN models USING (fold) WHERE is_test
),
errors AS (
    SELECT fold, model_name, n_train, count(*) AS n_test, avg((actual - predicted) ** 2) AS mse,
           avg(abs(actual - predicted)) AS mae, 1 - mse / nullif(var_pop(actual), 0) AS r2
    FROM predictions GROUP BY fold, model_name, n_train
)"""

TRAIN_EXAM_MODELS = f"WITH {build_student_split_cte()}, {HOURS_MODELS_CTE} SELECT * EXCLUDE (fold) FROM errors"

EXAM_CROSS_VALIDATION = f"""
WITH usable AS (SELECT * FROM students WHERE isfinite(hours_studied) AND isfinite(exam_score)),
copies AS (SELECT unnest([0, 1, 2, 3, 4]) AS fold, * FROM usable),
split AS (SELECT *, ('0x' || md5('42:' || student_id)[:8])::bigint % 5 = fold AS is_test FROM copies),
{HOURS_MODELS_CTE}
SELECT * FROM errors"""

EXAM_PREDICTED_VS_ACTUAL = f"""
WITH {build_student_split_cte()}, {HOURS_MODELS_CTE}
SELECT student_id, model_name, actual, predicted, min(actual) OVER () AS actual_min, max(actual) OVER () AS actual_max
FROM predictions"""

EXAM_PREDICTION_GRID = f"""
WITH {build_student_split_cte()}, {HOURS_MODELS_CTE},
binned AS (
    SELECT {bin_number_sql("actual")} AS actual_bin, {bin_number_sql("predicted")} AS predicted_bin, model_name FROM predictions
)
SELECT *, count(*) AS n_students FROM binned GROUP BY ALL"""

SCORE_EXAM_REQUESTS = f"""
WITH {build_student_split_cte()}, {HOURS_MODELS_CTE},
forms AS (
    SELECT DISTINCT request_id, if(model_choice = 'linear', 'linear', 'poly') AS model_name,
           {number("hours_studied")} AS hours
    FROM score_requests
)
SELECT request_id, model_name,
       w0 + w1 * (hours - mean_value) / scale_value + w2 * ((hours - mean_value) / scale_value) ** 2 AS predicted_score,
       if(hours IS NULL, 'bad_number', NULL) AS error_code
FROM forms LEFT JOIN models USING (model_name)"""

CLEAN_STUDENTS = f"""
WITH {build_student_split_cte("sleep_hours", "tutoring_sessions")}
SELECT student_id, hours_studied, sleep_hours, tutoring_sessions::double AS tutoring_sessions, exam_score FROM usable"""

HABIT_MOMENTS_CTE = f"""{build_student_split_cte("sleep_hours", "attendance")},
habits AS (UNPIVOT split ON hours_studied, sleep_hours, attendance INTO NAME feature VALUE amount),
moments AS (
    SELECT feature, count(amount) AS n_rows, avg(amount) AS mean_value, stddev_pop(amount) AS std_value,
           if(std_value = 0, 1, std_value) AS scale_value
    FROM (SELECT unnest(['hours_studied', 'sleep_hours', 'attendance']) AS feature)
    LEFT JOIN (SELECT * FROM habits WHERE NOT is_test) USING (feature) GROUP BY feature
)"""

STUDENT_FEATURE_MOMENTS = f"WITH {HABIT_MOMENTS_CTE} SELECT * FROM moments"

STUDENT_DESIGN_MATRIX = f"""
WITH {HABIT_MOMENTS_CTE},
scaled AS (SELECT *, (amount - mean_value) / scale_value AS z FROM habits JOIN moments USING (feature)),
wide AS (
    SELECT student_id, is_test, exam_score, max(z) FILTER (feature = 'hours_studied') AS a,
           max(z) FILTER (feature = 'sleep_hours') AS b, max(z) FILTER (feature = 'attendance') AS c
    FROM scaled GROUP BY ALL
)
SELECT student_id, is_test, [1, a, b, c, a * a, b * b, c * c, a * b, a * c, b * c] AS terms, exam_score FROM wide"""

EXAM_SCORE_HISTOGRAM = f"""
WITH {build_student_split_cte()},
binned AS (SELECT {bin_number_sql("exam_score")} AS bin_no FROM usable),
extent AS (SELECT min(exam_score) AS low, max(exam_score) AS high FROM usable HAVING count(*) > 0),
bins AS (
    SELECT unnest(range(1, 21))::int AS bin_no, if(low = high, low - 0.5, low) AS first_edge,
           if(low = high, 1, high - low) / 20 AS width
    FROM extent
)
SELECT bin_no, first_edge + (bin_no - 1) * width AS lower_edge, first_edge + bin_no * width AS upper_edge,
       (SELECT count(*) FROM binned WHERE bin_no = bins.bin_no) AS n_students
FROM bins"""

HOURS_SCORE_GRID = f"""
WITH {build_student_split_cte()},
binned AS (SELECT {bin_number_sql("hours_studied")} AS hours_bin, {bin_number_sql("exam_score")} AS score_bin FROM usable)
SELECT *, count(*) AS n_students FROM binned GROUP BY ALL"""

EXAM_MODELS_PER_SCHOOL = f"""
WITH {build_student_split_cte()},
lines AS (
    SELECT school_id, if(min(hours_studied) = max(hours_studied), 0, regr_slope(exam_score, hours_studied)) AS slope,
           avg(exam_score) - slope * avg(hours_studied) AS intercept
    FROM usable GROUP BY school_id
)
SELECT school_id, count(*) AS n_students, intercept, slope,
       avg((exam_score - intercept - slope * hours_studied) ** 2) AS mse,
       if(min(exam_score) = max(exam_score), NULL, 1 - mse / var_pop(exam_score)) AS r2
FROM usable JOIN lines USING (school_id) GROUP BY school_id, intercept, slope"""
