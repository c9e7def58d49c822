"""Common table expressions (CTEs) shared by the SQL definitions of several queries."""


def in_vocabulary_sql(kind: str, column: str) -> str:
    return f"coalesce({column} IN (SELECT term FROM vocab_terms WHERE kind = '{kind}'), false)"


LISTED_PHOTOS_SQL = """
listed AS (
    SELECT path, term AS label, code AS class_idx, octet_length(content) AS n_bytes
    FROM photo_files
    JOIN vocab_terms ON kind = 'class' AND term = regexp_extract(path, '^([^/]+)/[^/]*[.](jpg|JPG|jpeg|png)$', 1)
)"""

PROFILES_SQL = "profiles AS (SELECT region, unnest(seasons, recursive := true) FROM climate_profiles)"

PRIORS_SQL = """
priors AS (
    SELECT label, crop, regions.key AS region, seasons.key AS season, seasons.value::DOUBLE AS base_risk
    FROM risk_priors, json_each(base_risk) AS regions, json_each(regions.value) AS seasons
)"""

COMPLETE_SAMPLES_SQL = """
complete AS (
    SELECT sample_id AS id, class.code AS class_idx,
           [avg_temperature_c, humidity_pct, rainfall_mm, soil_ph, soil.code, seasons.code, regions.code] AS features
    FROM leaf_samples
    JOIN vocab_terms class ON class.kind = 'class' AND class.term = label
    JOIN vocab_terms soil ON soil.kind = 'soil' AND soil.term = soil_type
    JOIN vocab_terms seasons ON seasons.kind = 'season' AND seasons.term = season
    JOIN vocab_terms regions ON regions.kind = 'region' AND regions.term = region
    WHERE isfinite(avg_temperature_c) AND isfinite(humidity_pct) AND isfinite(rainfall_mm) AND isfinite(soil_ph)
      AND isfinite(disease_probability)
)"""

MEASURED_REQUESTS_SQL = """
measured AS (
    SELECT DISTINCT request_id AS id, sent_at, coalesce(regions.term, 'unknown') AS region,
           [temperature, humidity, if(isfinite(rainfall), rainfall, 10), if(isfinite(soil_ph), soil_ph, 7.5),
            coalesce(soil.code, 0), coalesce(seasons.code, 0), coalesce(regions.code, 0)] AS features
    FROM diagnosis_requests requests
    LEFT JOIN vocab_terms soil ON soil.kind = 'soil' AND soil.term = soil_type
    LEFT JOIN vocab_terms seasons ON seasons.kind = 'season' AND seasons.term = season
    LEFT JOIN vocab_terms regions ON regions.kind = 'region' AND regions.term = requests.region
    WHERE isfinite(temperature) AND isfinite(humidity)
)"""

FEATURE_NAMES_SQL = """
feature_names(position, feature) AS (
    VALUES (0, 'avg_temperature_c'), (1, 'humidity_pct'), (2, 'rainfall_mm'), (3, 'soil_ph'),
           (4, 'soil_type_encoded'), (5, 'season_encoded'), (6, 'region_encoded')
)"""


def scaled_features_sql(source: str) -> str:
    """Build the `scaled(id, z)` CTE, which standardizes the `features` of `source` with the stored scaler."""
    return f"""
scaled AS (
    SELECT id, [(features[i] - means.weights[i]::DOUBLE) / scales.weights[i]::DOUBLE FOR i IN range(1, 8)] AS z
    FROM {source}
    JOIN model_weights means ON means.tensor = 'scaler.mean'
    JOIN model_weights scales ON scales.tensor = 'scaler.scale'
)"""


# Defines `forest(id, class_idx, probability)` by scoring the rows of `scaled`. Requires WITH RECURSIVE.
FOREST_SQL = """
tree_nodes AS (
    SELECT tree_id, class_codes, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
    FROM forest_trees
),
walk AS (
    SELECT id, z, unnest((SELECT list(tree_id) FROM forest_trees)) AS tree_id, 0 AS node FROM scaled
    UNION ALL
    SELECT id, z, tree_id, if(z[feature + 1] <= threshold, left_child, right_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature >= 0
),
shares AS (
    SELECT id, unnest(class_codes) AS class_idx, unnest(weights) / list_sum(weights) AS share
    FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature < 0
    UNION ALL
    SELECT id, unnest(range(8))::INT, 0 FROM scaled
),
forest AS (
    SELECT id, class_idx, sum(share) / (SELECT count(*) FROM forest_trees) AS probability
    FROM shares GROUP BY id, class_idx
)"""

SCORES_SQL = """
logged AS (
    SELECT *, list_position(logits, list_max(logits)) - 1 AS y_pred,
           [l - list_max(logits) - ln(list_sum([exp(m - list_max(logits)) FOR m IN logits])) FOR l IN logits] AS logs
    FROM (SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM epoch_scores)
    WHERE len(logits) = 8 AND len([l FOR l IN logits IF isfinite(l)]) = 8
),
valid AS (SELECT * FROM logged WHERE y_true BETWEEN 0 AND 7)"""


def class_metrics_sql(source: str, group_by: str) -> str:
    """Build the `tallies` CTE over `source`: support, predicted count, true positives and F1 per group and class."""
    return f"""
tallies AS (
    SELECT {group_by}, code, sum(is_true)::BIGINT AS support, sum(1 - is_true)::BIGINT AS predicted,
           sum(hit)::BIGINT AS hits, 2 * sum(hit) / count(*) AS f1
    FROM (
        SELECT {group_by}, y_true AS code, 1 AS is_true, (y_true = y_pred)::INT AS hit FROM {source}
        UNION ALL
        SELECT {group_by}, y_pred, 0, 0 FROM {source}
    )
    GROUP BY {group_by}, code
)"""
