"""DuckDB reference SQL for the class index mapping derived from the train folders."""

EXPORT_CLASS_NAMES = """
SELECT CAST(row_number() OVER (ORDER BY folders[2]) - 1 AS INTEGER) AS label_index,
    folders[2] AS class_name, count(*) AS file_count
FROM (SELECT split(file_path, '/') AS folders FROM image_files)
WHERE folders[1] = 'train' AND len(folders) > 2 GROUP BY folders[2]
"""
