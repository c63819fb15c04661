"""Expected-result SQL (DuckDB dialect) for the register statistics jobs.

Each constant computes, over a view ``citizens`` of the stored register, the same result as the
job of the same name in ``veriyol.plans.population``. The tests run both and compare them. The
shared prefix applies the register rules once: exact repeated rows count once, the birth date
is cut into day/month/year parts, and the gender code is trimmed and upper-cased.
"""

REGISTER_PREFIX = """
WITH r AS (SELECT DISTINCT * FROM citizens),
p AS (SELECT *, string_split(date_of_birth, '/') AS _parts FROM r),
reg AS (
  SELECT * EXCLUDE (_parts),
    CASE WHEN len(_parts) = 3 AND regexp_full_match(_parts[1], '[0-9]+')
              AND TRY_CAST(_parts[1] AS BIGINT) BETWEEN 1 AND 31
         THEN TRY_CAST(_parts[1] AS INTEGER) END AS birth_day,
    CASE WHEN len(_parts) = 3 AND regexp_full_match(_parts[2], '[0-9]+')
              AND TRY_CAST(_parts[2] AS BIGINT) BETWEEN 1 AND 12
         THEN TRY_CAST(_parts[2] AS INTEGER) END AS birth_month,
    CASE WHEN len(_parts) = 3 AND regexp_full_match(_parts[3], '[0-9]+')
              AND TRY_CAST(_parts[3] AS BIGINT) BETWEEN 1 AND 2009
         THEN TRY_CAST(_parts[3] AS INTEGER) END AS birth_year,
    upper(trim(gender)) AS g
  FROM p),
reg2 AS (SELECT *, 2009 - birth_year + 1 AS age FROM reg)
"""

GENDER_COUNTS = REGISTER_PREFIX + """
SELECT count(*) FILTER (WHERE g = 'E') AS male, count(*) FILTER (WHERE g = 'K') AS female
FROM reg2
"""

AGE_HISTOGRAM = REGISTER_PREFIX + """,
bins AS (SELECT unnest(range(0, 6)) AS bin),
binned AS (
  SELECT CASE WHEN age <= 18 THEN 0 WHEN age <= 28 THEN 1 WHEN age <= 38 THEN 2
              WHEN age <= 48 THEN 3 WHEN age <= 59 THEN 4 ELSE 5 END AS bin
  FROM reg2 WHERE age IS NOT NULL)
SELECT bins.bin::INTEGER AS bin, count(binned.bin) AS n
FROM bins LEFT JOIN binned ON bins.bin = binned.bin GROUP BY bins.bin
"""

BIRTH_MONTHS_BY_GENDER = REGISTER_PREFIX + """
SELECT g AS gender, birth_month, count(*) AS n FROM reg2 WHERE g IN ('E', 'K')
GROUP BY g, birth_month
"""

CITY_POPULATION = REGISTER_PREFIX + """
SELECT address_city AS city, count(*) AS n FROM reg2 GROUP BY address_city
"""

CITY_STATS = """,
stats AS (
  SELECT address_city AS city, count(*) AS population,
    count(*) FILTER (WHERE g = 'E') AS male, count(*) FILTER (WHERE g = 'K') AS female,
    avg(age) AS avg_age, count(age) AS n_aged,
    count(*) FILTER (WHERE age >= 60) AS n_60, count(*) FILTER (WHERE age >= 65) AS n_65
  FROM reg2 GROUP BY address_city)
"""

SEX_RATIO_BY_CITY = REGISTER_PREFIX + CITY_STATS + """
SELECT city, male, female, male::DOUBLE / nullif(female, 0) AS ratio FROM stats
"""

AVERAGE_AGE_BY_CITY = REGISTER_PREFIX + CITY_STATS + """
SELECT city, avg_age, n_aged FROM stats
"""

AGING_CITIES = REGISTER_PREFIX + CITY_STATS + """
SELECT city, n_60::DOUBLE / population AS share_60, n_65::DOUBLE / population AS share_65,
  (n_60::DOUBLE / population > 0.10) OR (n_65::DOUBLE / population > 0.07) AS is_aging
FROM stats
"""

MIGRATION_COUNTS = REGISTER_PREFIX + """
SELECT count(*) AS population,
  count(*) FILTER (WHERE registration_city IS DISTINCT FROM address_city) AS city_migrants,
  count(*) FILTER (WHERE registration_district IS DISTINCT FROM address_district)
    AS district_migrants
FROM reg2
"""

REGISTER_PROFILE = REGISTER_PREFIX + """
SELECT count(*) AS population,
  count(*) FILTER (WHERE g = 'E') AS male, count(*) FILTER (WHERE g = 'K') AS female,
  count(*) FILTER (WHERE registration_city IS DISTINCT FROM address_city) AS city_migrants,
  count(*) FILTER (WHERE registration_district IS DISTINCT FROM address_district)
    AS district_migrants,
  count(*) FILTER (WHERE birth_year IS NULL) AS no_birth_year
FROM reg2
"""

BIRTH_DATE_FREQUENCIES = REGISTER_PREFIX + """
SELECT date_of_birth, count(*) AS n FROM reg2 GROUP BY date_of_birth
"""

TOP_BIRTH_DATES = REGISTER_PREFIX + """
SELECT row_number() OVER (ORDER BY n DESC, date_of_birth)::INTEGER AS rank, date_of_birth, n
FROM (SELECT date_of_birth, count(*) AS n FROM reg2 WHERE date_of_birth IS NOT NULL
      GROUP BY date_of_birth)
ORDER BY n DESC, date_of_birth LIMIT 10
"""

LARGEST_CITIES = REGISTER_PREFIX + """
SELECT row_number() OVER (ORDER BY n DESC, city)::INTEGER AS rank, city, n
FROM (SELECT address_city AS city, count(*) AS n FROM reg2 GROUP BY address_city)
ORDER BY n DESC, city LIMIT 10
"""

CITY_PROFILE = REGISTER_PREFIX + CITY_STATS + """
SELECT s.city, population, male, female, male::DOUBLE / nullif(female, 0) AS ratio, avg_age,
  n_60::DOUBLE / population AS share_60, n_65::DOUBLE / population AS share_65,
  (n_60::DOUBLE / population > 0.10) OR (n_65::DOUBLE / population > 0.07) AS is_aging,
  a.area_km2::INTEGER AS area, population::DOUBLE / a.area_km2 AS density
FROM stats s LEFT JOIN city_areas a ON s.city = a.city
"""

POPULATION_DENSITY = REGISTER_PREFIX + """
SELECT c.city, c.n AS population, a.area_km2::INTEGER AS area, c.n::DOUBLE / a.area_km2 AS density
FROM (SELECT address_city AS city, count(*) AS n FROM reg2 GROUP BY address_city) c
JOIN city_areas a ON c.city = a.city
"""

MIGRATION_FLOWS = REGISTER_PREFIX + """
SELECT registration_city AS origin_city, address_city AS city, count(*) AS n FROM reg2
WHERE registration_city IS DISTINCT FROM address_city
GROUP BY registration_city, address_city
"""

BIRTH_PARTS = REGISTER_PREFIX + """
SELECT uid, date_of_birth, birth_day, birth_month, birth_year, age::INTEGER AS age FROM reg2
"""

COHORT_FILTER = REGISTER_PREFIX + """
SELECT uid, national_id, first, last, mother_first, father_first, gender, birth_city,
  date_of_birth, registration_city, registration_district, address_city, address_district,
  address_neighborhood, street_address, door_number, misc, age::INTEGER AS age
FROM reg2 WHERE g = 'E' AND age >= 18 AND age < 60
"""

PLACE_MIGRANTS = REGISTER_PREFIX + """,
top AS (SELECT address_city AS city FROM reg2 GROUP BY address_city
        ORDER BY count(*) DESC, address_city LIMIT 1),
flags AS (
  SELECT reg2.*,
    coalesce(registration_city = top.city AND registration_district = 'MERKEZ', false) AS o,
    coalesce(address_city = top.city AND address_district = 'MERKEZ', false) AS a
  FROM reg2, top)
SELECT uid, registration_city, registration_district, address_city, address_district,
  date_of_birth, CASE WHEN a THEN 'arrival' ELSE 'departure' END AS direction
FROM flags WHERE o <> a
"""

LARGEST_CITY_RESIDENTS = REGISTER_PREFIX + """,
top AS (SELECT address_city AS city FROM reg2 GROUP BY address_city
        ORDER BY count(*) DESC, address_city LIMIT 10)
SELECT uid, national_id, first, last, mother_first, father_first, gender, birth_city,
  date_of_birth, registration_city, registration_district, address_city, address_district,
  address_neighborhood, street_address, door_number, misc
FROM reg2 WHERE address_city IN (SELECT city FROM top)
"""

BIRTHS_PER_YEAR = REGISTER_PREFIX + """
SELECT birth_year AS year, count(*) AS n FROM reg2 WHERE birth_year >= 1920 GROUP BY birth_year
"""

TOP_BIRTH_MONTHS_PER_CITY = REGISTER_PREFIX + """,
top AS (SELECT address_city AS city FROM reg2 GROUP BY address_city
        ORDER BY count(*) DESC, address_city LIMIT 10),
c AS (SELECT address_city AS city, birth_month, count(*) AS n FROM reg2
      WHERE address_city IN (SELECT city FROM top) AND birth_month IS NOT NULL
      GROUP BY address_city, birth_month),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, birth_month) AS rank
           FROM c)
SELECT city, rank::INTEGER AS rank, birth_month, n FROM ranked WHERE rank <= 2
"""

SURNAMES = """,
sn AS (SELECT *, nfc_normalize(regexp_replace(last, '^\\s+|\\s+$', '', 'g')) AS last_name
       FROM reg2),
sn2 AS (SELECT * FROM sn WHERE last_name IS NOT NULL AND length(last_name) > 0)
"""

TOP_SURNAMES_PER_CITY = REGISTER_PREFIX + SURNAMES + """,
top AS (SELECT address_city AS city FROM reg2 GROUP BY address_city
        ORDER BY count(*) DESC, address_city LIMIT 10),
c AS (SELECT address_city AS city, last_name, count(*) AS n FROM sn2
      WHERE address_city IN (SELECT city FROM top) GROUP BY address_city, last_name),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, last_name) AS rank
           FROM c)
SELECT city, rank::INTEGER AS rank, last_name, n FROM ranked WHERE rank <= 3
"""

SURNAME_RANKING_BY_GENDER = REGISTER_PREFIX + SURNAMES + """,
c AS (SELECT g AS gender, last_name, count(*) AS n FROM sn2 WHERE g IN ('E', 'K')
      GROUP BY g, last_name)
SELECT gender, row_number() OVER (PARTITION BY gender ORDER BY n DESC, last_name) AS rank,
  last_name, n
FROM c
"""

ELDEST_PERSON = REGISTER_PREFIX + """
SELECT uid, first, last, birth_year, age::INTEGER AS age FROM reg2
WHERE g = 'E' AND age < 150
ORDER BY birth_year, uid, national_id NULLS FIRST, first NULLS FIRST, last NULLS FIRST,
  mother_first NULLS FIRST, father_first NULLS FIRST, gender NULLS FIRST,
  birth_city NULLS FIRST, date_of_birth NULLS FIRST, registration_city NULLS FIRST,
  registration_district NULLS FIRST, address_city NULLS FIRST, address_district NULLS FIRST,
  address_neighborhood NULLS FIRST, street_address NULLS FIRST, door_number NULLS FIRST,
  misc NULLS FIRST
LIMIT 1
"""

NAME_CHARACTERS = REGISTER_PREFIX + """,
chars AS (SELECT uid, regexp_extract_all(coalesce(first, '') || coalesce(last, ''), '(?s).', 0)
                 AS cs FROM reg2)
SELECT uid, i::INTEGER AS position, cs[i] AS ch
FROM chars, LATERAL (SELECT unnest(range(1, len(cs) + 1)) AS i)
"""

TOP_NAME_CHARACTERS = REGISTER_PREFIX + """,
chars AS (SELECT unnest(regexp_extract_all(coalesce(first, '') || coalesce(last, ''),
                                           '(?s).', 0)) AS ch FROM reg2)
SELECT ch, count(*) AS n FROM chars GROUP BY ch ORDER BY n DESC, ch LIMIT 1
"""

MOST_POPULOUS_STREETS = REGISTER_PREFIX + """,
c AS (SELECT address_city AS city, address_district AS district,
        address_neighborhood AS neighborhood, street_address AS street, count(*) AS n
      FROM reg2 GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY n DESC, city NULLS LAST, district NULLS LAST,
                             neighborhood NULLS LAST, street NULLS LAST) AS rank
FROM c
"""

TOP_ELDERLY_SHARE_CITIES = REGISTER_PREFIX + """,
s AS (SELECT address_city AS city,
        (count(*) FILTER (WHERE age >= 60))::DOUBLE / count(*) AS share
      FROM reg2 GROUP BY address_city)
SELECT row_number() OVER (ORDER BY share DESC, city)::INTEGER AS rank, city, share
FROM s ORDER BY share DESC, city LIMIT 10
"""

SEX_RATIO_EXTREMES = REGISTER_PREFIX + CITY_STATS + """,
ratios AS (SELECT city, male::DOUBLE / female AS ratio FROM stats WHERE female > 0),
lo AS (SELECT 'lowest' AS side, row_number() OVER (ORDER BY ratio, city) AS rank, city, ratio
       FROM ratios),
hi AS (SELECT 'highest' AS side, row_number() OVER (ORDER BY ratio DESC, city) AS rank, city,
         ratio FROM ratios)
SELECT side, rank::INTEGER AS rank, city, ratio FROM lo WHERE rank <= 5
UNION ALL
SELECT side, rank::INTEGER AS rank, city, ratio FROM hi WHERE rank <= 5
"""

CITY_FLOWS_BY_COHORT = REGISTER_PREFIX + """
SELECT (floor(birth_year / 10) * 10)::INTEGER AS cohort, registration_city AS origin_city,
  address_city AS city, count(*) AS n
FROM reg2 WHERE registration_city IS DISTINCT FROM address_city
GROUP BY ALL
"""

MIGRATION_BY_PLACE = REGISTER_PREFIX + """,
f AS (SELECT birth_year AS year, address_city AS ac, address_district AS ad,
        registration_city AS oc, registration_district AS od,
        coalesce(address_city = registration_city AND address_district = registration_district,
                 false) AS stayed FROM reg2),
e AS (SELECT ac AS city, ad AS district, year, 1 AS lives, (NOT stayed)::INT AS arrives, 0 AS leaves
      FROM f WHERE ac IS NOT NULL AND ad IS NOT NULL
      UNION ALL
      SELECT oc, od, year, 0, 0, (NOT stayed)::INT FROM f WHERE oc IS NOT NULL AND od IS NOT NULL),
y AS (SELECT city, district, year, sum(arrives + leaves) AS n FROM e WHERE year >= 1920
      GROUP BY ALL HAVING sum(arrives + leaves) > 0),
m AS (SELECT city, district, count(*) AS years, covar_pop(n, year) AS c, stddev_pop(year) AS sx,
        stddev_pop(n) AS sy, min(n) = max(n) AS flat FROM y GROUP BY ALL),
places AS (SELECT city, district, sum(lives)::BIGINT AS residents, sum(arrives)::BIGINT AS arrivals,
        sum(leaves)::BIGINT AS departures FROM e GROUP BY ALL)
SELECT places.*, arrivals - departures AS net,
  CASE WHEN years >= 2 THEN CASE WHEN flat THEN 0.0 ELSE
    sign(c) * greatest(abs(c) / sx - 0.24, 0) / (sx * (1 + 0.06 / sy)) END END AS trend
FROM places LEFT JOIN m USING (city, district)
"""

HOUSEHOLD_PROFILE = REGISTER_PREFIX + """,
homes AS (SELECT address_city AS city, count(*) AS people, count(*) FILTER (WHERE age >= 65) AS old,
            address_district IS NOT NULL AND address_neighborhood IS NOT NULL AND street_address IS NOT NULL
              AND door_number IS NOT NULL AS known
          FROM reg2
          GROUP BY address_city, address_district, address_neighborhood, street_address, door_number)
SELECT city, sum(people)::BIGINT AS residents, coalesce(sum(people) FILTER (WHERE known), 0)::BIGINT AS housed,
  count(*) FILTER (WHERE known) AS households, avg(people) FILTER (WHERE known) AS avg_size,
  count(*) FILTER (WHERE known AND people = 1) AS one_person,
  coalesce(max(people) FILTER (WHERE known), 0) AS largest,
  count(*) FILTER (WHERE known AND people = 1 AND old = 1) AS elderly_alone
FROM homes GROUP BY city
"""

CITY_SURNAME_SIMILARITY = REGISTER_PREFIX + """,
named AS (SELECT address_city AS city, count(*) AS total FROM reg2 WHERE last IS NOT NULL GROUP BY ALL),
shares AS (SELECT address_city AS city, last, count(*) / any_value(total) AS share
           FROM reg2 JOIN named ON city = address_city WHERE last IS NOT NULL GROUP BY address_city, last),
pairs AS (SELECT a.city AS city_a, b.city AS city_b FROM named a JOIN named b ON a.city < b.city),
overlap AS (SELECT a.city AS city_a, b.city AS city_b, count(*) AS n, sum(a.share * b.share) AS isonymy
         FROM shares a JOIN shares b ON a.last = b.last AND a.city < b.city GROUP BY ALL),
lengths AS (SELECT city, sum(share * share) AS s FROM shares GROUP BY city)
SELECT city_a, city_b, coalesce(n, 0) AS shared_surnames, coalesce(isonymy, 0) AS isonymy,
  coalesce(isonymy, 0) / sqrt(x.s * y.s) AS similarity,
  (SELECT count(*) FROM reg2 WHERE registration_city = city_a AND address_city = city_b
     OR registration_city = city_b AND address_city = city_a) AS movers
FROM pairs LEFT JOIN overlap USING (city_a, city_b)
JOIN lengths x ON x.city = city_a JOIN lengths y ON y.city = city_b
"""
