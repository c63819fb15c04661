"""Expected-result SQL (DuckDB dialect) for the jobs in ``veriyol.plans.register``."""

PARSED_LINES = """
WITH c AS (SELECT file_name, line_no, extracted_at, delivered_at,
             string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM dump_lines),
rec AS (SELECT * FROM c WHERE regexp_full_match(f[1], '[0-9]{1,18}')),
typed AS (SELECT file_name, line_no, extracted_at, delivered_at, f[1]::BIGINT AS uid,
  nullif(f[2], '') AS national_id, nullif(f[3], '') AS first, nullif(f[4], '') AS last,
  nullif(f[5], '') AS mother_first, nullif(f[6], '') AS father_first,
  nullif(f[7], '') AS gender, nullif(f[8], '') AS birth_city,
  nullif(f[9], '') AS date_of_birth, nullif(f[10], '') AS registration_city,
  nullif(f[11], '') AS registration_district, nullif(f[12], '') AS address_city,
  nullif(f[13], '') AS address_district, nullif(f[14], '') AS address_neighborhood,
  nullif(f[15], '') AS street_address, nullif(f[16], '') AS door_number,
  nullif(f[17], '') AS misc
  FROM rec)
"""

FIELDS = """national_id, first, last, mother_first, father_first, gender, birth_city,
  date_of_birth, registration_city, registration_district, address_city, address_district,
  address_neighborhood, street_address, door_number, misc"""

REGISTER_INGEST = PARSED_LINES + f"""
SELECT file_name, line_no, uid, {FIELDS} FROM typed
"""

REGISTER_DELTA_UPSERT = PARSED_LINES + f""",
latest AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY uid
             ORDER BY extracted_at DESC, delivered_at DESC, file_name DESC, line_no DESC) = 1),
base AS (SELECT * FROM citizens WHERE uid NOT IN (SELECT uid FROM typed)
         QUALIFY row_number() OVER (PARTITION BY uid ORDER BY
           national_id DESC NULLS LAST, first DESC NULLS LAST, last DESC NULLS LAST,
           mother_first DESC NULLS LAST, father_first DESC NULLS LAST, gender DESC NULLS LAST,
           birth_city DESC NULLS LAST, date_of_birth DESC NULLS LAST,
           registration_city DESC NULLS LAST, registration_district DESC NULLS LAST,
           address_city DESC NULLS LAST, address_district DESC NULLS LAST,
           address_neighborhood DESC NULLS LAST, street_address DESC NULLS LAST,
           door_number DESC NULLS LAST, misc DESC NULLS LAST) = 1)
SELECT uid, {FIELDS}, timezone('UTC', extracted_at) AS extracted_at FROM latest
UNION ALL
SELECT uid, {FIELDS}, NULL::TIMESTAMP AS extracted_at FROM base
"""

DUPLICATE_CITIZENS = """
SELECT uid, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions FROM
  (SELECT uid, copies FROM (SELECT *, count(*) AS copies FROM citizens GROUP BY ALL))
GROUP BY uid HAVING sum(copies) >= 2
"""

VECTOR_ADD_AND_SUM = """
SELECT count(*) AS n, sum(((a + b)::FLOAT)::DOUBLE) AS total FROM vector_pairs
"""

REGISTER_LINE_KINDS = """
WITH c AS (SELECT file_name, extracted_at,
             string_split(regexp_replace(line, '\\r$', ''), chr(9))[1] AS f0 FROM dump_lines)
SELECT file_name, timezone('UTC', extracted_at) AS extracted_at,
  CASE WHEN f0 = 'uid' THEN 'header' WHEN regexp_full_match(f0, '[0-9]{1,18}') THEN 'record'
       ELSE 'quarantine' END AS kind, count(*) AS n
FROM c GROUP BY ALL
"""

_REGISTER_COLUMNS = ["uid", "national_id", "first", "last", "mother_first", "father_first",
                     "gender", "birth_city", "date_of_birth", "registration_city",
                     "registration_district", "address_city", "address_district",
                     "address_neighborhood", "street_address", "door_number", "misc"]


def _quality_conditions() -> list[tuple[str, str, str]]:
    checks = [(c, "null", f"{c} IS NULL") for c in _REGISTER_COLUMNS]
    strings = _REGISTER_COLUMNS[1:]
    checks += [(c, "padded", f"{c} <> regexp_replace({c}, '^\\s+|\\s+$', '', 'g')")
               for c in strings]
    checks += [(c, "not_nfc", f"{c} <> nfc_normalize({c})") for c in strings]
    parts = "string_split(date_of_birth, '/')"
    checks += [
        ("gender", "bad_gender", "gender IS NOT NULL AND gender NOT IN ('E', 'K')"),
        ("date_of_birth", "bad_date", "date_of_birth IS NOT NULL AND NOT "
         "regexp_full_match(date_of_birth, '[^/]*/[^/]*/[0-9]{4}')"),
        ("date_of_birth", "no_month", f"len({parts}) >= 2 AND {parts}[2] = ''"),
        ("date_of_birth", "age_150_plus", f"len({parts}) = 3 AND "
         f"regexp_full_match({parts}[3], '[0-9]+') AND "
         f"TRY_CAST({parts}[3] AS BIGINT) BETWEEN 1 AND 1859"),
    ]
    return checks


REGISTER_QUALITY_REPORT = "WITH t AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, '{p}' AS problem, count(*) FILTER (WHERE {cond}) AS n "
    f"FROM citizens" for f, p, cond in _quality_conditions()) + """
UNION ALL
SELECT '*', 'repeated_row', (SELECT count(*) FROM citizens)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM citizens))
UNION ALL
SELECT 'uid', 'conflicting_uid', coalesce(sum(rows) FILTER (WHERE versions >= 2), 0) FROM (
  SELECT uid, sum(copies) AS rows, count(*) AS versions FROM (
    SELECT *, count(*) AS copies FROM citizens GROUP BY ALL) GROUP BY uid))
SELECT field, problem, n::BIGINT AS n FROM t WHERE n > 0
"""

REGISTER_CHANGE_HISTORY = PARSED_LINES + f""",
changed AS (SELECT DISTINCT uid FROM typed),
v AS (
  SELECT uid, NULL::TIMESTAMP AS extracted_at, NULL::TIMESTAMP AS delivered_at,
    NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no, {FIELDS}
  FROM (SELECT DISTINCT * FROM citizens WHERE uid IN (SELECT uid FROM changed))
  UNION ALL
  SELECT uid, timezone('UTC', extracted_at), timezone('UTC', delivered_at), file_name, line_no,
    {FIELDS}
  FROM typed)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY extracted_at NULLS FIRST,
    delivered_at NULLS FIRST, file_name NULLS FIRST, line_no NULLS FIRST,
    national_id NULLS FIRST, first NULLS FIRST, last NULLS FIRST, mother_first NULLS FIRST,
    father_first NULLS FIRST, gender NULLS FIRST, birth_city NULLS FIRST,
    date_of_birth NULLS FIRST, registration_city NULLS FIRST,
    registration_district NULLS FIRST, address_city NULLS FIRST, address_district NULLS FIRST,
    address_neighborhood NULLS FIRST, street_address NULLS FIRST, door_number NULLS FIRST,
    misc NULLS FIRST) AS version,
  extracted_at, delivered_at, file_name, line_no, {FIELDS}
FROM v
"""

CITY_POPULATION_ACCOUNTS = PARSED_LINES + """,
steps AS (SELECT uid, min(address_city) AS city, NULL AS extracted, NULL AS d, NULL AS f, NULL AS n
          FROM citizens GROUP BY uid
          UNION ALL
          SELECT uid, address_city, timezone('UTC', extracted_at), timezone('UTC', delivered_at),
            file_name, line_no FROM typed WHERE address_city IS NOT NULL),
moves AS (SELECT date_trunc('month', extracted)::DATE AS month, city,
            lag(city) OVER (PARTITION BY uid ORDER BY extracted NULLS FIRST, d, f, n) AS before FROM steps),
cities AS (SELECT address_city AS city FROM citizens UNION
           SELECT address_city FROM typed WHERE address_city IS NOT NULL),
span AS (SELECT date_trunc('month', min(timezone('UTC', extracted_at))) AS a,
           date_trunc('month', max(timezone('UTC', extracted_at))) AS b FROM typed),
months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE AS month FROM span),
start AS (SELECT city, count(*) AS n FROM moves WHERE month IS NULL GROUP BY city),
grid AS (SELECT month, city,
    (SELECT count(*) FROM moves m WHERE m.city = c.city AND m.month = t.month AND before IS NULL) AS added,
    (SELECT count(*) FROM moves m WHERE m.city = c.city AND m.month = t.month AND before <> m.city)
      AS arrivals,
    (SELECT count(*) FROM moves m WHERE m.before = c.city AND m.month = t.month AND before <> m.city)
      AS departures
  FROM cities c, months t),
run AS (SELECT grid.*, coalesce(start.n, 0) + sum(added + arrivals - departures)
          OVER (PARTITION BY city ORDER BY month) AS closing FROM grid LEFT JOIN start USING (city))
SELECT month, city, (closing - added - arrivals + departures)::BIGINT AS opening, added, arrivals,
  departures, closing::BIGINT AS closing FROM run
"""

# Empty text is written like null, so it comes back as null.
REGISTER_TSV_EXCHANGE = """
SELECT uid, """ + ", ".join(f"nullif({c.strip()}, '') AS {c.strip()}" for c in FIELDS.split(",")) + """
FROM citizens
"""

REGISTER_FEATURE_ENCODING = PARSED_LINES + """,
r AS (SELECT DISTINCT * FROM citizens),
seen AS (SELECT 1 AS c, address_district AS v FROM r UNION ALL SELECT 2, address_neighborhood FROM r
         UNION ALL SELECT 3, first FROM r),
counted AS (SELECT c, v, count(*) AS n FROM seen WHERE v IS NOT NULL GROUP BY c, v),
numbered AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY n DESC, v) - 1 AS i,
               count(*) OVER (PARTITION BY c) AS size FROM counted),
starts AS (SELECT c, coalesce(sum(size - 1) OVER (ORDER BY c ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS start FROM (SELECT DISTINCT c, size FROM numbered)),
n AS (SELECT c, v, CASE WHEN i < size - 1 THEN (start + i)::INTEGER END AS p FROM numbered JOIN starts USING (c))
SELECT file_name, line_no, uid, (SELECT count(p) FROM n)::INTEGER AS size,
  list_filter([a.p, b.p, d.p], lambda x: x IS NOT NULL) AS positions,
  list_filter([CASE WHEN address_district IS NOT NULL AND a.v IS NULL THEN 'address_district' END,
               CASE WHEN address_neighborhood IS NOT NULL AND b.v IS NULL THEN 'address_neighborhood' END,
               CASE WHEN first IS NOT NULL AND d.v IS NULL THEN 'first' END], lambda x: x IS NOT NULL) AS unseen
FROM typed LEFT JOIN n a ON a.c = 1 AND a.v = address_district
LEFT JOIN n b ON b.c = 2 AND b.v = address_neighborhood LEFT JOIN n d ON d.c = 3 AND d.v = first
"""

# Buckets only decide what is written again, not what the register holds.
REGISTER_BUCKET_MERGE = REGISTER_DELTA_UPSERT
