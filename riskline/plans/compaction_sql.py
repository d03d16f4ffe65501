"""Reference SQL (DuckDB) for the archive's compaction: files are compared by
their sorted lines."""

from __future__ import annotations

from riskline.plans.topic_sql import _valid_rows

_LINES = "SELECT archive_file AS msg_offset, CAST(NULL AS TIMESTAMPTZ) AS broker_ts, line AS txt FROM archive_lines"

ARCHIVE_COMPACTION_SQL = f"""
WITH valid AS (SELECT DISTINCT msg_offset AS archive_file FROM ({_valid_rows(_LINES)})),
files AS (
  SELECT archive_file, make_date(year, month, day) AS ingest_date, list(line ORDER BY line) AS content, count(*) AS lines
  FROM archive_lines GROUP BY ALL
), judged AS (
  SELECT *, archive_file IN (FROM valid) AND archive_file > min(archive_file) OVER (PARTITION BY content) AS copied FROM files
)
SELECT ingest_date, count(*) AS source_files, count(*) FILTER (WHERE copied) AS copied_files,
       CAST(sum(lines) AS BIGINT) AS lines_read, CAST(coalesce(sum(lines) FILTER (WHERE NOT copied), 0) AS BIGINT) AS lines_written
FROM judged GROUP BY 1
"""
