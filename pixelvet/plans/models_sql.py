"""DuckDB reference SQL for the centroid scorer. Expects a view named after the source table."""

CENTROID_SCORES = """
WITH usable AS (
    SELECT DISTINCT * FROM image_features
    WHERE len(features) = 32 AND len([x FOR x IN features IF isfinite(x)]) = 32 AND class_index BETWEEN 0 AND 6),
cells AS (
    SELECT image_id, split, class_index, unnest(range(32)) AS place, unnest(features)::DOUBLE AS x FROM usable),
centroids AS (SELECT class_index AS k, place, avg(x) AS mean FROM cells WHERE split = 'train' GROUP BY ALL),
products AS (
    SELECT image_id, split, class_index, k, 10 * sum(x * mean) AS logit
    FROM cells JOIN centroids USING (place) WHERE split IN ('val', 'test') GROUP BY ALL),
listed AS (SELECT image_id, split, class_index, list(logit ORDER BY k) AS logits FROM products GROUP BY ALL),
powered AS (SELECT *, [exp(x - list_max(logits)) FOR x IN logits] AS powers FROM listed)
SELECT image_id, split, class_index, (list_position(logits, list_max(logits)) - 1)::INT AS predicted_index,
       [x / list_sum(powers) FOR x IN powers] AS probabilities
FROM powered"""
