"""DuckDB SQL reference implementations of the curation queries, over views named after the tables."""


def _build_file_metadata_sql(table: str) -> str:
    return rf"""(
    SELECT *,
           string_split(relative_path, '/') AS parts,
           parts[-1] AS file_name,
           lower(regexp_extract(file_name, '.(\.[^.]+)$', 1)) AS extension,
           extension IN ('.jpg', '.jpeg', '.png', '.bmp', '.tif', '.tiff', '.webp') AS is_image,
           sha256(content) AS sha256,
           octet_length(content) AS file_size_bytes
    FROM {table})"""


FILES_CTES = f"""
raw AS {_build_file_metadata_sql("raw_files")},
prepared AS {_build_file_metadata_sql("split_files")},
inbox AS {_build_file_metadata_sql("inbox_files")},
in_classes AS (
    SELECT *, parts[1] AS class_name FROM raw
    WHERE len(parts) > 1 AND NOT starts_with(parts[1], '.')
      AND lower(parts[1]) NOT IN ('train', 'val', 'validation', 'test')),
splits(split) AS (VALUES ('train'), ('val'), ('test')),
samples AS (
    SELECT *, parts[1] AS split, parts[2] AS class_name FROM prepared
    WHERE is_image AND len(parts) > 2 AND parts[1] IN (FROM splits)),
trees AS (
    SELECT 'raw_files' AS tree, parts, is_image FROM raw
    UNION ALL SELECT 'split_files', parts, is_image FROM prepared)"""

DUPLICATE_REPORT = f"""
WITH {FILES_CTES},
located AS (
    SELECT *, list_position([lower(p) IN ('train', 'val', 'validation', 'test') FOR p IN parts], true) AS place,
           replace(lower(parts[place]), 'validation', 'val') AS split,
           if(place IS NULL, parts[-2], parts[place + 1]) AS class_name
    FROM raw WHERE is_image),
copies AS (
    SELECT sha256, row_number() OVER (ORDER BY sha256) AS duplicate_group_id, count(*) AS num_files_in_group,
           min(relative_path) AS reference_relative_path, count(DISTINCT split) > 1 AS possible_split_leakage,
           coalesce(string_agg(DISTINCT split, ',' ORDER BY split), '') AS involved_splits
    FROM located GROUP BY sha256 HAVING count(*) > 1)
SELECT duplicate_group_id, row_number() OVER (PARTITION BY sha256 ORDER BY relative_path) AS duplicate_index,
       sha256, relative_path, file_name, file_size_bytes, split, class_name, reference_relative_path,
       relative_path = reference_relative_path AS is_reference, num_files_in_group, involved_splits,
       possible_split_leakage
FROM located JOIN copies USING (sha256)"""

DISTINCT_CONTENTS = f"""
WITH {FILES_CTES}
SELECT sha256, min(relative_path) AS relative_path, file_size_bytes, count(*) - 1 AS copies_removed
FROM raw WHERE is_image GROUP BY ALL"""

CLASS_DEDUP_COUNTS = f"""
WITH {FILES_CTES},
marked AS (
    SELECT class_name AS folder, relative_path = min(relative_path) OVER (PARTITION BY sha256) AS kept
    FROM in_classes WHERE is_image)
SELECT folder IS NULL AS is_total, coalesce(folder, 'Total') AS class_name, count(*) AS original_files,
       count(*) FILTER (kept) AS unique_files, count(*) FILTER (NOT kept) AS duplicates_removed
FROM marked GROUP BY ROLLUP (folder)"""

EXTENSION_COUNTS = f"""
WITH {FILES_CTES}
SELECT if(extension = '', '<no_extension>', extension) AS extension, count(*) AS num_files FROM raw GROUP BY 1"""

MERGED_MANIFEST = f"""
WITH {FILES_CTES},
entries AS (
    SELECT 'raw' AS origin, relative_path, sha256 FROM raw WHERE is_image
    UNION ALL
    SELECT 'inbox', relative_path, sha256 FROM inbox WHERE is_image AND content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY relative_path ORDER BY sent_at DESC, delivery_id DESC) = 1)
SELECT *, count(*) OVER (PARTITION BY sha256) AS num_files_in_group,
       row_number() OVER (PARTITION BY sha256 ORDER BY origin DESC, relative_path) = 1 AS is_reference
FROM entries"""

LEAKED_PAIRS = f"""
WITH {FILES_CTES}
SELECT a.file_id AS file_id_a, b.file_id AS file_id_b, a.relative_path AS path_a, b.relative_path AS path_b,
       a.split AS split_a, b.split AS split_b, a.sha256, a.class_name = b.class_name AS same_class
FROM samples a JOIN samples b ON a.sha256 = b.sha256 AND a.split < b.split"""

LEAKED_SAMPLES = f"""
WITH {FILES_CTES}
SELECT file_id, relative_path, split, class_name, sha256,
       count(*) FILTER (split = 'train') OVER copies AS train_copies,
       count(*) FILTER (split = 'val') OVER copies AS val_copies,
       count(*) FILTER (split = 'test') OVER copies AS test_copies
FROM samples WINDOW copies AS (PARTITION BY sha256) QUALIFY count(DISTINCT split) OVER copies > 1"""

SPLIT_OVERLAP = f"""
WITH {FILES_CTES},
pairs(split_a, split_b) AS (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')),
placed AS (SELECT split, sha256, list(DISTINCT split) OVER (PARTITION BY sha256) AS found_in FROM samples)
SELECT split_a, split_b,
       count(DISTINCT sha256) FILTER (found_in @> [split_a, split_b]) AS shared_contents,
       count(*) FILTER (found_in @> [split_a, split_b] AND split = split_a) AS files_in_a,
       count(*) FILTER (found_in @> [split_a, split_b] AND split = split_b) AS files_in_b,
       files_in_b / greatest(count(*) FILTER (split = split_b), 1) AS share_of_b
FROM pairs LEFT JOIN placed ON split IN (split_a, split_b) GROUP BY split_a, split_b"""

CLASS_FOLDERS = f"""
WITH {FILES_CTES}
SELECT class_name, (row_number() OVER (ORDER BY lower(class_name), class_name) - 1)::INT AS class_index,
       count(*) FILTER (is_image) AS num_images, sum(if(is_image, file_size_bytes, 0))::BIGINT AS total_bytes
FROM in_classes GROUP BY class_name"""

SPLIT_QUOTAS = f"""
WITH {FILES_CTES},
sizes AS (
    SELECT class_name, count(*) AS n_files, sum(count(*)) OVER () AS total, 7 * total // 10 AS quota
    FROM in_classes WHERE is_image GROUP BY class_name),
first_cut AS (
    SELECT class_name, n_files, total - quota AS rest, (rest + 1) // 2 AS rest_quota,
           quota * n_files // total + (row_number() OVER (ORDER BY quota * n_files % total DESC, class_name)
               <= quota - sum(quota * n_files // total) OVER ())::INT AS n_train,
           n_files - n_train AS n_rest
    FROM sizes),
second_cut AS (
    SELECT *, rest_quota * n_rest // rest + (row_number() OVER (ORDER BY rest_quota * n_rest % rest DESC, class_name)
               <= rest_quota - sum(rest_quota * n_rest // rest) OVER ())::INT AS n_test
    FROM first_cut)
SELECT class_name, n_files, n_train::BIGINT AS n_train, (n_rest - n_test)::BIGINT AS n_val, n_test::BIGINT AS n_test,
       count(*) OVER () >= 2 AND min(n_files) OVER () >= 3 AS can_stratify_first,
       count(*) FILTER (n_rest > 0) OVER () >= 2 AND NOT bool_or(n_rest = 1) OVER () AS can_stratify_second
FROM second_cut"""

SPLIT_TOTALS = f"""
WITH {FILES_CTES}
SELECT 'split_class' AS level, split, class_name, count(*) AS num_images FROM samples GROUP BY split, class_name
UNION ALL SELECT 'split', split, '(all)', count(file_id) FROM splits LEFT JOIN samples USING (split) GROUP BY split
UNION ALL SELECT 'class', '(all)', class_name, count(*) FROM samples GROUP BY class_name
UNION ALL SELECT 'total', '(all)', '(all)', count(*) FROM samples"""

LAYOUT_VALIDATION = f"""
WITH {FILES_CTES},
wanted AS (SELECT split, unnest(['raw_files', 'split_files']) AS tree FROM splits)
SELECT wanted.tree, split,
       count(DISTINCT parts[2]) FILTER (len(parts) > 2) AS num_class_folders,
       count(*) FILTER (len(parts) > 2 AND is_image) AS num_images,
       count(parts) - num_images AS num_ignored_files,
       CASE WHEN count(parts) = 0 THEN 'missing_split' WHEN num_class_folders = 0 THEN 'no_class_folders'
            ELSE 'ok' END AS status
FROM wanted LEFT JOIN trees ON trees.tree = wanted.tree AND parts[1] = split GROUP BY wanted.tree, split"""

CLASS_CONSISTENCY = f"""
WITH {FILES_CTES},
indexed AS (
    SELECT tree, parts[1] AS split, parts[2] AS class_name,
           (dense_rank() OVER (PARTITION BY tree, split ORDER BY class_name) - 1)::INT AS place
    FROM trees WHERE len(parts) > 2 AND parts[1] IN (FROM splits))
SELECT tree, class_name, max(place) FILTER (split = 'train') AS train_index,
       max(place) FILTER (split = 'val') AS val_index, max(place) FILTER (split = 'test') AS test_index,
       count(DISTINCT split) = 3 AND count(DISTINCT place) = 1 AS is_consistent
FROM indexed GROUP BY tree, class_name"""

LABELLED_SAMPLES = f"""
WITH {FILES_CTES},
indexed AS (
    SELECT file_id, (dense_rank() OVER (PARTITION BY parts[1] ORDER BY parts[2]) - 1)::INT AS class_index
    FROM prepared WHERE len(parts) > 2)
SELECT file_id, split, class_name, class_index,
       row_number() OVER (PARTITION BY split ORDER BY class_index, array_to_string(parts[:-2], '/'), file_name) - 1
           AS sample_index,
       sample_index // 8 AS batch_index
FROM samples JOIN indexed USING (file_id)"""

SPLIT_BALANCE = f"""
WITH {FILES_CTES},
grid AS (
    SELECT class_name, count(*) / (SELECT count(*) FROM samples) AS overall_share,
           unnest((SELECT list(DISTINCT split) FROM samples)) AS split
    FROM samples GROUP BY class_name),
counted AS (
    SELECT split, class_name, overall_share, count(file_id) AS num_images
    FROM grid LEFT JOIN samples USING (split, class_name) GROUP BY ALL)
SELECT split, class_name, num_images, (sum(num_images) OVER (PARTITION BY split))::BIGINT AS split_size,
       num_images / split_size AS class_share, overall_share, abs(class_share - overall_share) AS share_gap,
       max(num_images) OVER (PARTITION BY split) / nullif(num_images, 0) AS imbalance_ratio
FROM counted"""

CLASS_WEIGHTS = f"""
WITH {FILES_CTES},
sizes AS (
    SELECT parts[2] AS class_name, count(*) FILTER (is_image) AS num_samples
    FROM prepared WHERE parts[1] = 'train' AND len(parts) > 2 GROUP BY 1)
SELECT (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_index, class_name, num_samples,
       sum(num_samples) OVER () / (count(*) OVER () * num_samples) AS weight
FROM sizes"""
