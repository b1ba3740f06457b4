"""DuckDB reference SQL for the saliency query. Expects a view named after the source table."""

SALIENCY_MAPS = """
WITH cells AS (
    SELECT capture_id, img_size, unnest(range(len(input_gradients))) % (img_size * img_size) AS pixel,
           abs(unnest(input_gradients)::DOUBLE) AS slope
    FROM layer_captures
    WHERE len(input_gradients) = 3 * img_size * img_size
      AND len([x FOR x IN input_gradients IF isfinite(x)]) = len(input_gradients)),
pixels AS (
    SELECT capture_id, img_size, pixel, max(slope) - min(max(slope)) OVER capture AS height,
           max(max(slope)) OVER capture - min(max(slope)) OVER capture AS span
    FROM cells GROUP BY capture_id, img_size, pixel WINDOW capture AS (PARTITION BY capture_id))
SELECT capture_id, img_size, list(if(span = 0, 0, height / span) ORDER BY pixel) AS saliency
FROM pixels GROUP BY ALL"""
