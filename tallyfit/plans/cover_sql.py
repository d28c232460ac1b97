"""What some jobs in ``cover`` and ``cover_inputs`` return, stated plainly in DuckDB SQL. Tests compare the two."""

from tallyfit.plans.cover_inputs import FORM_FEATURES, MEASUREMENTS
from tallyfit.plans.deliveries_sql import number
from tallyfit.plans.ratings_sql import is_test

SPLIT_PLOTS_CTE = f"""
split AS (
    SELECT *, cover_type - 1 AS class_id, {is_test("plot_id")} AS is_test
    FROM forest_plots WHERE cover_type BETWEEN 1 AND 7
)"""

BASELINE_PREDICTIONS_CTE = f"""{SPLIT_PLOTS_CTE},
banded AS (SELECT *, if(isfinite(elevation), floor(elevation / 100), 'inf') AS band FROM split),
counts AS (SELECT band, class_id, count(*) AS n FROM banded WHERE NOT is_test GROUP BY ALL),
bands AS (
    SELECT band, first(class_id ORDER BY n DESC, class_id) AS commonest, sum(n) AS n_band FROM counts GROUP BY ALL
),
predictions AS (
    SELECT class_id AS actual_class, coalesce(commonest, 0) AS predicted_class,
           (coalesce(n, 0) + 1) / (coalesce(n_band, 0) + 7) AS probability
    FROM banded LEFT JOIN bands USING (band) LEFT JOIN counts USING (band, class_id) WHERE is_test
)"""

LOAD_COVER_FEATURES = f"""
WITH {SPLIT_PLOTS_CTE}
SELECT plot_id, [if(isfinite(x), x, NULL) FOR x IN [{", ".join(FORM_FEATURES)}]] AS features, class_id, is_test
FROM split"""

ENCODE_COVER_REQUESTS = f"""
WITH typed AS (
    SELECT DISTINCT request_id, [{number("text")} FOR text IN [{", ".join(MEASUREMENTS)}]] AS measurements,
           list_position(['0', '1', '2', '3'], wilderness[1]) - 1 AS area,
           (SELECT min(soil_code) - 1 FROM soil_types WHERE soil_label = forms.soil_label)::int AS soil
    FROM cover_requests forms
),
judged AS (
    SELECT *, CASE WHEN list_count(measurements) < 5 THEN 'bad_number' WHEN area IS NULL THEN 'bad_wilderness'
                   WHEN soil IS NULL THEN 'bad_soil' END AS error_code,
           measurements || [(i = area)::double FOR i IN range(4)] || [(i = soil)::double FOR i IN range(40)] AS encoded
    FROM typed
)
SELECT request_id, if(error_code IS NULL, area, NULL) AS area_index, if(error_code IS NULL, soil, NULL) AS soil_index,
       if(error_code IS NULL, encoded, NULL) AS features, error_code
FROM judged"""

COVER_BASELINE_METRICS = f"""
WITH {BASELINE_PREDICTIONS_CTE}
SELECT (SELECT count(*) FROM split WHERE NOT is_test) AS n_train, count(*) AS n_test,
       count(*) FILTER (actual_class = predicted_class) AS n_correct, n_correct / nullif(n_test, 0) AS accuracy,
       avg(-ln(probability)) AS log_loss
FROM predictions"""

COVER_BASELINE_CONFUSION = f"""
WITH {BASELINE_PREDICTIONS_CTE},
classes AS (SELECT actual_class FROM predictions UNION SELECT predicted_class FROM predictions),
pairs AS (SELECT actual_class, unnest((SELECT list(actual_class) FROM classes)) AS predicted_class FROM classes)
SELECT *, (SELECT cover_label FROM cover_types WHERE cover_code = actual_class + 1) AS actual_label,
       (SELECT cover_label FROM cover_types WHERE cover_code = predicted_class + 1) AS predicted_label,
       (SELECT count(*) FROM predictions p
        WHERE p.actual_class = pairs.actual_class AND p.predicted_class = pairs.predicted_class) AS n_plots
FROM pairs"""
