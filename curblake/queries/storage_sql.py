"""DuckDB reference SQL for the storage queries."""

_SILVER_FILES = r"""files AS (
    SELECT *, TRY_CAST(regexp_extract(split_part(file_path, '/', 2),
                                      '^event_date=(\d{4}-\d\d-\d\d)$', 1) AS DATE) AS event_date
    FROM lake_files WHERE starts_with(file_path, 'silver/') AND ends_with(file_path, '.parquet'))"""

SMALL_FILE_AUDIT = """
SELECT split_part(file_path, '/', 1) AS layer, count(size) AS total_files,
       coalesce(sum(size), 0)::BIGINT AS total_bytes,
       (2000 * sum(size) + total_files * 1048576) // nullif(2 * total_files * 1048576, 0) / 1000
           AS avg_size_mb,
       count(*) FILTER (size < 1048576) AS files_under_1mb,
       if(total_files = 0 OR 2 * files_under_1mb > total_files, 'WARNING', 'PASS') AS status
FROM (SELECT *, if(ends_with(file_path, '.parquet'), size_bytes, NULL) AS size FROM lake_files)
GROUP BY layer"""

PARTITION_PRUNING_REPORT = f"""
WITH {_SILVER_FILES},
days AS (SELECT event_date FROM files WHERE event_date IS NOT NULL UNION SELECT DATE '2024-01-16'),
scans AS (
    SELECT event_date, count(file_path) AS scanned_files,
           coalesce(sum(size_bytes), 0)::BIGINT AS scanned_bytes,
           (SELECT count(*) FROM files) AS total_files
    FROM days LEFT JOIN files USING (event_date) GROUP BY event_date)
SELECT *, total_files - scanned_files AS skipped_files,
       if(skipped_files > 0, 'PASS', 'WARNING') AS status
FROM scans"""

COMPACTION_PLAN = f"""
WITH {_SILVER_FILES}
SELECT array_to_string(string_split(file_path, '/')[:-2], '/') AS folder, count(*) AS file_count,
       count(*) FILTER (size_bytes < 1048576) AS small_files,
       sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified,
       greatest(1, ceil(total_bytes / 134217728))::BIGINT AS target_files,
       2 * small_files > file_count AND file_count > target_files AS needs_compaction
FROM files GROUP BY folder"""

SILVER_FILE_LINEAGE = rf"""
WITH {_SILVER_FILES},
traced AS (
    SELECT file_path, event_date,
           TRY_CAST(regexp_extract(name, '^ingest_(\d{{4}}-\d\d-\d\d)_', 1) AS DATE) AS ingest_date,
           'bronze/ingest_date=' || ingest_date || '/' || name[19:] AS bronze_path
    FROM (SELECT *, split_part(file_path, '/', -1) AS name FROM files))
SELECT *, bronze_path IN (SELECT file_path FROM lake_files) AS bronze_exists FROM traced"""

STALE_FILE_REPORT = """
WITH old AS (
SELECT file_path,
       CASE WHEN ends_with(split_part(file_path, '/', 1), '_tmp') THEN 'abandoned_copy'
            WHEN ends_with(name, '.inprogress') THEN 'unfinished_write'
            WHEN ends_with(name, '.parquet') AND size_bytes = 0 THEN 'empty_file'
            WHEN name LIKE '._%.crc' AND left(file_path, -length(name)) || name[2:-5]
                 NOT IN (SELECT file_path FROM lake_files) THEN 'stray_crc' END AS reason,
       size_bytes, modified_at
FROM (SELECT *, split_part(file_path, '/', -1) AS name FROM lake_files)
QUALIFY modified_at + INTERVAL 24 HOUR <= max(modified_at) OVER ())
FROM old WHERE reason IS NOT NULL"""
