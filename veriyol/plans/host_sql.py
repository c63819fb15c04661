"""Expected-result SQL (DuckDB dialect) for the host-data jobs in ``veriyol.plans.host``.

Each constant reads views named after the stored tables and returns what the job of the same
name returns. ``FILE_LINES`` cuts every file into its lines once for the text jobs.
"""

FILE_LINES = """
WITH f AS (
  SELECT file_id, host, path,
    CASE WHEN content = '' THEN []::VARCHAR[]
         WHEN suffix(content, chr(10)) THEN string_split(content[1:length(content) - 1], chr(10))
         ELSE string_split(content, chr(10)) END AS lines
  FROM text_files),
fl AS (SELECT file_id, host, path, lines, len(lines) AS n_lines,
         unnest(range(1, len(lines) + 1)) AS line_no FROM f),
l AS (SELECT file_id, host, path, n_lines, line_no::INTEGER AS line_no, lines[line_no] AS line
      FROM fl)
"""

NUMBER_LINES = FILE_LINES + """
SELECT file_id, line_no, line, lpad(line_no::VARCHAR, 6, ' ') || chr(9) || line AS numbered
FROM l
"""

APPEND_LINES = FILE_LINES + """,
offs AS (SELECT file_id, coalesce(sum(len(lines)) OVER (PARTITION BY host ORDER BY path, file_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM f)
SELECT l.host, (offs.off + l.line_no)::BIGINT AS position, l.file_id, l.line_no, l.line
FROM l JOIN offs USING (file_id)
"""

SLICE_LINES = FILE_LINES + """
SELECT file_id, line_no, line FROM l WHERE line_no BETWEEN 6 AND 10
"""

GREP_CONTEXT = FILE_LINES + """,
m AS (SELECT *, contains(line, 'url') AS is_match FROM l),
w AS (SELECT *, max(is_match::INTEGER) OVER (PARTITION BY file_id ORDER BY line_no
        ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS near FROM m)
SELECT file_id, line_no, line, is_match FROM w WHERE near = 1
"""

PROJECT_FIELDS = FILE_LINES + """,
c AS (SELECT file_id, line_no,
        regexp_split_to_array(regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+')
          AS parts
      FROM l WHERE line_no > 1)
SELECT file_id, line_no, coalesce(parts[1], '') || chr(9) || coalesce(parts[2], '') AS projected
FROM c
"""

LOWERCASE_TEXT = """
SELECT file_id, translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  AS content
FROM text_files
"""

LISTING = """
WITH e AS (SELECT DISTINCT ON (host, listed_at, path) * FROM file_listing)
"""

FILTER_LINES = LISTING + """
SELECT DISTINCT host, path, regexp_extract(path, '([^/]*)$', 1) AS name FROM e
WHERE NOT is_dir AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '.txt')
"""

RECENT_FILES = LISTING + """
SELECT host, path, is_dir, timezone('UTC', modified_at) AS modified_at FROM e
WHERE timezone('UTC', modified_at) > timezone('UTC', listed_at) - INTERVAL 10 DAY
"""

SIZE_BY_PREFIX = LISTING + """,
p AS (SELECT host, size_bytes, is_dir, list_filter(string_split(path, '/'), lambda x: x <> '') AS parts
      FROM e),
t AS (SELECT host, size_bytes, '/' AS prefix FROM p
      UNION ALL
      SELECT host, size_bytes, '/' || parts[1] AS prefix FROM p
      WHERE len(parts) >= 2 OR len(parts) = 1 AND is_dir)
SELECT host, prefix, sum(size_bytes)::BIGINT AS size FROM t GROUP BY host, prefix
"""

CONF_SIZE_TOTAL = LISTING + """,
h AS (SELECT *, NOT is_dir AND regexp_extract(path, '^(.*)/[^/]*$', 1) = '/etc'
                AND suffix(regexp_extract(path, '([^/]*)$', 1), '.conf') AS hit FROM e)
SELECT host, count(*) FILTER (WHERE hit) AS n_files,
  coalesce(sum(size_bytes) FILTER (WHERE hit), 0)::BIGINT AS total_bytes
FROM h GROUP BY host
"""

LARGEST_ENTRIES = LISTING + """,
p AS (SELECT host, size_bytes, list_filter(string_split(path, '/'), lambda x: x <> '')[1] AS entry
      FROM e),
s AS (SELECT host, entry, sum(size_bytes)::BIGINT AS size FROM p WHERE entry IS NOT NULL
      GROUP BY host, entry),
r AS (SELECT *, row_number() OVER (PARTITION BY host ORDER BY size DESC, entry) AS rank FROM s)
SELECT host, rank::INTEGER AS rank, entry, size FROM r WHERE rank <= 3
"""

LOGIN_ALERT = """
WITH d AS (SELECT DISTINCT host, snapshot_at, user_name, terminal FROM logins),
g AS (SELECT host, snapshot_at, count(DISTINCT user_name) AS n_users,
        list_sort(list_distinct(list(user_name || chr(9) || terminal))) AS s
      FROM d GROUP BY host, snapshot_at)
SELECT host, timezone('UTC', snapshot_at) AS snapshot_at, n_users, n_users > 3 AS alert,
  CASE WHEN n_users > 3 THEN NULL ELSE s END AS sessions
FROM g
"""
