"""Expected-result SQL (DuckDB dialect) for the model jobs in ``veriyol.plans.models``.

The split is the same MD5 rule as ``veriyol.operators.models.hash_split``; naive Bayes is the
closed form (smoothing 1) scored per distinct feature combination; trend lines are the closed
form of the one-feature penalised line in population moments.
"""

from veriyol.operators.models import SPLIT_DIGITS, split_thresholds
from veriyol.plans.models import ROW_SALT, YEAR_SALT
from veriyol.plans.population_sql import REGISTER_PREFIX


def _split_case(key_sql: str, salt: str) -> str:
    h = f"('0x' || substr(md5('{salt}:' || ({key_sql})::VARCHAR), 1, {SPLIT_DIGITS}))::BIGINT"
    (train, t1), (validation, t2) = split_thresholds()
    return (f"CASE WHEN {h} < {t1} THEN '{train}' WHEN {h} < {t2} THEN '{validation}' "
            f"ELSE 'test' END")


def _trend(series_sql: str, mix: float) -> str:
    return REGISTER_PREFIX + f""",
series AS ({series_sql}),
sp AS (SELECT *, {_split_case('year', YEAR_SALT)} AS split FROM series),
m AS (SELECT covar_pop(year, n) AS c, stddev_pop(year) AS sx, stddev_pop(n) AS sy,
        avg(year) AS mx, avg(n) AS my FROM sp WHERE split = 'train'),
line AS (SELECT CASE WHEN sx = 0 OR sy = 0 THEN 0.0
           ELSE sign(c) * greatest(abs(c) / sx - 0.3 * {mix}, 0)
                / (sx * (1 + 0.3 * (1 - {mix}) / sy)) END AS slope, mx, my FROM m)
SELECT year::INTEGER AS year, n::BIGINT AS n, split,
  (my - slope * mx) + slope * year AS prediction
FROM sp, line
"""


BIRTHS_SERIES = ("SELECT birth_year AS year, count(*) AS n FROM reg2 WHERE birth_year >= 1920 "
                 "GROUP BY birth_year")

BIRTH_TREND_ELASTIC_NET = _trend(BIRTHS_SERIES, 0.8)

BIRTH_TREND_GLM = _trend(BIRTHS_SERIES, 0.0)

MIGRATION_TREND = _trend("""
  WITH top AS (SELECT address_city AS city FROM reg2 GROUP BY address_city
               ORDER BY count(*) DESC, address_city LIMIT 1),
  f AS (SELECT reg2.birth_year,
          coalesce(registration_city = top.city AND registration_district = 'MERKEZ', false) AS o,
          coalesce(address_city = top.city AND address_district = 'MERKEZ', false) AS a
        FROM reg2, top)
  SELECT birth_year AS year, count(*) AS n FROM f
  WHERE o <> a AND birth_year >= 1920 GROUP BY birth_year""", 0.8)

SURNAME_BASELINE_ACCURACY = REGISTER_PREFIX + f""",
rows AS (SELECT last, {_split_case('uid', ROW_SALT)} AS split FROM reg2),
top AS (SELECT last, row_number() OVER (ORDER BY count(*) DESC, last) AS r FROM rows
        WHERE split = 'train' AND last IS NOT NULL GROUP BY last ORDER BY count(*) DESC, last
        LIMIT 5),
t AS (SELECT rows.last, top.r FROM rows LEFT JOIN top ON rows.last = top.last
      WHERE split = 'test'),
ks AS (SELECT unnest(range(1, 6)) AS k)
SELECT k::INTEGER AS k, count(*) FILTER (WHERE t.r <= k) AS hits, count(*) AS total,
  (count(*) FILTER (WHERE t.r <= k))::DOUBLE / count(*) AS accuracy
FROM ks, t GROUP BY k
"""


def _naive_bayes(rows_sql: str, features: list[str]) -> str:
    """CTEs ``ind`` (rows with indicator flags), ``cls2`` (classes with index) and ``prob``
    (per feature combination: scores, prediction and probability)."""
    fs = [f"f{i + 1}" for i in range(len(features))]
    cats = ",\n".join(
        f"cat{i} AS (SELECT {f} AS v, count(*) AS n FROM rows WHERE {f} IS NOT NULL "
        f"GROUP BY {f}),\n"
        f"last{i} AS (SELECT v FROM cat{i} ORDER BY n ASC, v DESC LIMIT 1)"
        for i, f in enumerate(fs))
    dims = " + ".join(f"(SELECT greatest(count(*) - 1, 0) FROM cat{i})" for i in range(len(fs)))
    flags = ", ".join(
        f"coalesce({f} IS NOT NULL AND {f} <> (SELECT v FROM last{i}), false) AS h{i}"
        for i, f in enumerate(fs))
    ind_sum = " + ".join(f"h{i}::INTEGER" for i in range(len(fs)))
    evs = ",\n".join(
        f"ev{i} AS (SELECT label, {f}, count(*) AS n_cj FROM tr WHERE h{i} GROUP BY label, {f})"
        for i, f in enumerate(fs))
    combo_cols = ", ".join(fs + [f"h{i}" for i in range(len(fs))])
    terms = " + ".join(
        f"CASE WHEN c.h{i} THEN ln(coalesce(ev{i}.n_cj, 0) + 1) - ln(k.m_c + (SELECT d FROM dims)) "
        f"ELSE 0 END" for i in range(len(fs)))
    ev_joins = "\n".join(
        f"LEFT JOIN ev{i} ON ev{i}.label = k.label AND ev{i}.{f} = c.{f}"
        for i, f in enumerate(fs))
    same = " AND ".join(f"a.{f} IS NOT DISTINCT FROM b.{f}" for f in fs)
    return f""",
rows AS ({rows_sql}),
{cats},
dims AS (SELECT {dims} AS d),
ind AS (SELECT rows.*, {flags} FROM rows),
allc AS (SELECT label, count(*) AS n_all FROM rows GROUP BY label),
tr AS (SELECT * FROM ind WHERE split = 'train'),
cls AS (SELECT label, count(*) AS n_c, sum({ind_sum}) AS m_c FROM tr GROUP BY label),
cls2 AS (SELECT cls.*, row_number() OVER (ORDER BY allc.n_all DESC, cls.label) - 1 AS idx,
           (SELECT sum(n_c) FROM cls) AS n_tot, (SELECT count(*) FROM cls) AS n_cls
         FROM cls JOIN allc USING (label)),
{evs},
combos AS (SELECT DISTINCT {combo_cols} FROM ind),
sc AS (SELECT c.*, k.label AS cls_label, k.idx,
         round(ln(k.n_c + 1) - ln(k.n_tot + k.n_cls) + {terms}, 9) AS s
       FROM combos c CROSS JOIN cls2 k
       {ev_joins}),
best AS (SELECT * FROM sc QUALIFY row_number() OVER (PARTITION BY {combo_cols}
           ORDER BY s DESC, idx) = 1),
prob AS (SELECT b.{', b.'.join(fs)}, b.cls_label AS predicted, 1.0 / sum(exp(a.s - b.s)) AS p
         FROM sc a JOIN best b ON {same}
         GROUP BY b.{', b.'.join(fs)}, b.cls_label)
"""


_GENDER_ROWS = (f"SELECT uid, g AS label, first AS f1, {_split_case('uid', ROW_SALT)} AS split "
                f"FROM reg2 WHERE g IN ('E', 'K')")

_CITY_ROWS = (f"SELECT uid, address_city AS label, address_district AS f1, "
              f"address_neighborhood AS f2, {_split_case('uid', ROW_SALT)} AS split FROM reg2")

GENDER_CLASSIFIER = REGISTER_PREFIX + _naive_bayes(_GENDER_ROWS, ["first"]) + """
SELECT ind.uid, ind.split, ind.label AS gender, prob.predicted AS predicted_gender,
  prob.p AS probability
FROM ind JOIN prob ON ind.f1 IS NOT DISTINCT FROM prob.f1
"""

GENDER_CLASSIFIER_EVALUATION = REGISTER_PREFIX + _naive_bayes(_GENDER_ROWS, ["first"]) + """
SELECT ind.split, count(*) FILTER (WHERE prob.predicted = ind.label) AS hits, count(*) AS total,
  (count(*) FILTER (WHERE prob.predicted = ind.label))::DOUBLE / count(*) AS accuracy
FROM ind JOIN prob ON ind.f1 IS NOT DISTINCT FROM prob.f1
WHERE ind.split <> 'train' GROUP BY ind.split
"""

CITY_CLASSIFIER = REGISTER_PREFIX + _naive_bayes(_CITY_ROWS, ["d", "n"]) + """
SELECT ind.uid, ind.split, ind.label AS city, prob.predicted AS predicted_city,
  prob.p AS probability
FROM ind JOIN prob ON ind.f1 IS NOT DISTINCT FROM prob.f1 AND ind.f2 IS NOT DISTINCT FROM prob.f2
"""

CITY_CLASSIFIER_EVALUATION = REGISTER_PREFIX + _naive_bayes(_CITY_ROWS, ["d", "n"]) + """,
truth AS (SELECT ind.split, ind.label, t.s AS s_true, t.idx AS idx_true, ind.f1, ind.f2
          FROM ind LEFT JOIN sc t ON t.cls_label = ind.label
            AND t.f1 IS NOT DISTINCT FROM ind.f1 AND t.f2 IS NOT DISTINCT FROM ind.f2
          WHERE ind.split <> 'train'),
ranked AS (SELECT truth.split,
             CASE WHEN truth.s_true IS NULL THEN NULL ELSE 1 + (
               SELECT count(*) FROM sc o WHERE o.f1 IS NOT DISTINCT FROM truth.f1
                 AND o.f2 IS NOT DISTINCT FROM truth.f2
                 AND (o.s > truth.s_true OR (o.s = truth.s_true AND o.idx > truth.idx_true)))
             END AS r
           FROM truth),
ks AS (SELECT unnest(range(1, 6)) AS k)
SELECT split, k::INTEGER AS k, count(*) FILTER (WHERE r <= k) AS hits, count(*) AS total,
  (count(*) FILTER (WHERE r <= k))::DOUBLE / count(*) AS accuracy
FROM ranked, ks WHERE split = 'test' OR k = 1 GROUP BY split, k
"""
