"""DuckDB SQL for the media queries that require no decoding."""

BALANCED_SUBSET_SQL = """
    SELECT file_id, dataset, label, position FROM (
        SELECT *, row_number() OVER (class ORDER BY file_id)::INTEGER AS position,
               count(*) OVER class AS class_size
        FROM media_files WHERE label IS NOT NULL WINDOW class AS (PARTITION BY dataset, label)
    ) QUALIFY position <= least(1000, min(class_size) OVER (PARTITION BY dataset))"""

CLASS_WEIGHTS_SQL = """
    SELECT dataset, label, file_count, file_count / sum(file_count) OVER whole AS share,
           sum(file_count) OVER whole / (count(*) OVER whole * file_count) AS weight,
           max(file_count) OVER whole / sum(file_count) OVER whole AS majority_baseline
    FROM (
        SELECT dataset, label, count(*) AS file_count FROM media_files
        WHERE label IS NOT NULL GROUP BY ALL
    ) WINDOW whole AS (PARTITION BY dataset)"""
