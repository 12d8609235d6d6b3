"""Reference SQL for the queries whose result plain SQL can state.

Each constant is DuckDB SQL over the tables registered as views under their
own names (``wine_samples``, ``csv_lines``, ``model_scores``,
``saved_models``, ``wineries``).  The test suite runs the Spark query and
its constant side by side and compares the results; the SQL states *what*
is computed, independently of how the Spark plan computes it.
"""

from __future__ import annotations

# ----------------------------------------------------------------- shared parts

SAMPLE_COLUMNS = (
    "sample_id, winery_id, lab_code, color, dataset, fixed_acidity, volatile_acidity, "
    "citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, "
    "density, ph, sulphates, alcohol, quality, grade, measured_at, received_at, notes")

FEATURE_LIST = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
    "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]

_ORDER_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in SAMPLE_COLUMNS.split(", "))

CURRENT_SAMPLES = f"""
cur AS (
  SELECT {SAMPLE_COLUMNS} FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id
                                 ORDER BY received_at DESC, {_ORDER_DESC}) AS rn
    FROM wine_samples) WHERE rn = 1)"""

_VALID = " AND ".join(f"({c} IS NOT NULL AND NOT isnan({c}))" for c in FEATURE_LIST)

COUNTED_SCORES = """
sc AS (
  SELECT model_id, sample_id, quality, prediction, probability, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY model_id, sample_id
                                 ORDER BY scored_at DESC, prediction DESC) AS rn
    FROM model_scores) WHERE rn = 1)"""


def unit_hash_sql(prefix: str, key: str) -> str:
    return f"(('0x' || substr(md5('{prefix}' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"


def _metrics(source: str, group: str) -> str:
    """rows, accuracy, weighted_f1 per ``group`` over labelled rows of ``source``."""
    g = f"{group}, " if group else ""
    return f"""
conf AS (SELECT {g}quality, prediction, count(*) AS rows FROM {source}
         WHERE quality IS NOT NULL GROUP BY ALL),
cls AS (
  SELECT {g}c, sum(n) AS n, sum(p) AS p, sum(t) AS t FROM (
    SELECT {g}CAST(quality AS DOUBLE) AS c, rows AS n, 0 AS p,
           CASE WHEN CAST(quality AS DOUBLE) = prediction THEN rows ELSE 0 END AS t FROM conf
    UNION ALL
    SELECT {g}prediction AS c, 0 AS n, rows AS p, 0 AS t FROM conf) GROUP BY ALL),
met AS (
  SELECT {g}CAST(sum(n) AS BIGINT) AS rows, sum(t) / sum(n) AS accuracy,
         sum(n * 2.0 * t / (n + p)) / sum(n) AS weighted_f1
  FROM cls GROUP BY ALL)"""


# ------------------------------------------------------------ lab-table queries

ROW_COUNT = "SELECT count(*) AS rows, count(DISTINCT sample_id) AS samples FROM wine_samples"

SAMPLE_UPSERT = f"WITH {CURRENT_SAMPLES} SELECT * FROM cur"

CLASS_FILTER = f"WITH {CURRENT_SAMPLES} SELECT sample_id, dataset, quality FROM cur WHERE quality = 3"

NUMERIC_LABEL = f"WITH {CURRENT_SAMPLES} SELECT sample_id, quality AS label FROM cur"

LABEL_MAPPING = f"""WITH {CURRENT_SAMPLES},
g AS (SELECT grade, count(*) AS rows FROM cur WHERE grade IS NOT NULL GROUP BY grade)
SELECT grade, rows, CAST(row_number() OVER (ORDER BY rows DESC, grade ASC) - 1 AS DOUBLE) AS label
FROM g"""

INDEX_LABEL = f"""WITH {CURRENT_SAMPLES},
g AS (SELECT grade, count(*) AS rows FROM cur WHERE grade IS NOT NULL GROUP BY grade),
m AS (SELECT grade, CAST(row_number() OVER (ORDER BY rows DESC, grade ASC) - 1 AS DOUBLE) AS label FROM g)
SELECT sample_id, grade, label FROM cur JOIN m USING (grade)"""

ASSEMBLE_FEATURES = f"""WITH {CURRENT_SAMPLES}
SELECT sample_id, [{", ".join(FEATURE_LIST)}] AS features FROM cur WHERE {_VALID}"""

FEATURE_VALIDATION = f"""WITH {CURRENT_SAMPLES}
SELECT sample_id, dataset,
       list_filter([{", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN '{c}' END" for c in FEATURE_LIST)}],
                   lambda x: x IS NOT NULL) AS bad_features
FROM cur WHERE NOT ({_VALID})"""

CLASS_DISTRIBUTION = f"""WITH {CURRENT_SAMPLES},
pool AS (SELECT * FROM cur WHERE dataset IN ('training', 'validation'))
SELECT quality AS label, count(*) AS cls_count,
       count(*) * 100.0 / (SELECT count(*) FROM pool) AS percentage
FROM pool GROUP BY quality ORDER BY quality NULLS FIRST"""

BALANCE_PLAN = f"""WITH {CURRENT_SAMPLES},
c AS (SELECT quality AS label, count(*) AS cls_count FROM cur
      WHERE dataset IN ('training', 'validation') AND quality IS NOT NULL GROUP BY quality)
SELECT label, cls_count, max(cls_count) OVER () AS max_count,
       (max(cls_count) OVER () - cls_count) / cls_count AS extra_fraction
FROM c ORDER BY label"""

CLASS_DISTRIBUTION_BY_DATASET = f"""WITH {CURRENT_SAMPLES},
c AS (SELECT dataset, quality, count(*) AS rows FROM cur GROUP BY ALL)
SELECT dataset, quality, rows, rows * 100.0 / sum(rows) OVER (PARTITION BY dataset) AS percentage FROM c"""

CLASS_DISTRIBUTION_BY_COLOR = f"""WITH {CURRENT_SAMPLES},
c AS (SELECT lower(trim(color)) AS color, quality, count(*) AS rows FROM cur
      WHERE quality IS NOT NULL GROUP BY ALL)
SELECT color, quality, rows, rows * 100.0 / sum(rows) OVER (PARTITION BY color) AS percentage FROM c"""

_POOL_COPIES = f"""WITH {CURRENT_SAMPLES},
pool AS (SELECT sample_id, quality FROM cur
         WHERE dataset IN ('training', 'validation') AND quality IS NOT NULL),
n AS (SELECT quality, count(*) AS n FROM pool GROUP BY quality),
m AS (SELECT max(n) AS m FROM n),
copies AS (
  SELECT p.sample_id, p.quality,
         CAST(m.m // n.n + CASE WHEN {unit_hash_sql('over:42:', 'p.sample_id')}
                                     < (m.m % n.n) / n.n THEN 1 ELSE 0 END AS INTEGER) AS copies
  FROM pool p JOIN n USING (quality) CROSS JOIN m)"""

OVERSAMPLE = _POOL_COPIES + "\nSELECT sample_id, quality, copies FROM copies"

BALANCE_REPORT = _POOL_COPIES + """,
per AS (SELECT quality AS label, count(*) AS before_count, CAST(sum(copies) AS BIGINT) AS after_count
        FROM copies GROUP BY quality)
SELECT label, before_count, after_count,
       before_count * 100.0 / sum(before_count) OVER () AS before_pct,
       after_count * 100.0 / sum(after_count) OVER () AS after_pct,
       after_count * 100.0 / sum(before_count) OVER () AS reference_pct
FROM per"""

TRAIN_TEST_SPLIT = f"""WITH {CURRENT_SAMPLES}
SELECT sample_id,
       CASE WHEN {unit_hash_sql('split:42:', 'sample_id')} < 0.8 THEN 'training' ELSE 'holdout' END AS side
FROM cur WHERE dataset IN ('training', 'validation')"""

SAMPLE_WITH_REPLACEMENT = f"""WITH {CURRENT_SAMPLES},
k AS (SELECT range AS k FROM range(0, 80)),
pmf AS (SELECT k, exp(-1.5 + k * ln(1.5) - lgamma(k + 1)) AS p FROM k),
cdf AS (SELECT k, sum(p) OVER (ORDER BY k) AS c FROM pmf),
u AS (SELECT sample_id, {unit_hash_sql('sample:42:', 'sample_id')} AS u FROM cur)
SELECT sample_id, CAST(count(*) AS INTEGER) AS copies
FROM u JOIN cdf ON cdf.c <= u.u GROUP BY sample_id"""


def _feature_rows(select_per_feature: str) -> str:
    return "\nUNION ALL\n".join(select_per_feature.format(f=f) for f in FEATURE_LIST)


FEATURE_PROFILE = f"""WITH {CURRENT_SAMPLES}
""" + _feature_rows(
    "SELECT '{f}' AS feature, count(*) AS rows, count(*) FILTER ({f} IS NULL) AS nulls, "
    "count(*) FILTER (isnan({f})) AS nans, min({f}) FILTER (NOT isnan({f})) AS min, "
    "max({f}) FILTER (NOT isnan({f})) AS max, avg({f}) FILTER (NOT isnan({f})) AS mean, "
    "stddev_samp({f}) FILTER (NOT isnan({f})) AS stddev FROM cur")

FEATURE_CORRELATION = f"""WITH {CURRENT_SAMPLES}
""" + _feature_rows(
    "SELECT '{f}' AS feature, count(*) AS pairs, "
    "CASE WHEN count(*) >= 2 AND var_samp({f}) > 0 AND var_samp(quality) > 0 "
    "THEN corr({f}, CAST(quality AS DOUBLE)) END AS r "
    "FROM cur WHERE quality IS NOT NULL AND {f} IS NOT NULL AND NOT isnan({f})")

FEATURE_DRIFT = f"""WITH {CURRENT_SAMPLES}
SELECT feature, train_mean, train_stddev, test_mean,
       CASE WHEN train_stddev <> 0 THEN (test_mean - train_mean) / train_stddev END AS shift
FROM (""" + _feature_rows(
    "SELECT '{f}' AS feature, "
    "avg({f}) FILTER (dataset IN ('training', 'validation')) AS train_mean, "
    "stddev_samp({f}) FILTER (dataset IN ('training', 'validation')) AS train_stddev, "
    "avg({f}) FILTER (dataset = 'test') AS test_mean "
    "FROM cur WHERE {f} IS NOT NULL AND NOT isnan({f})") + ")"

DUPLICATE_DELIVERIES = f"""
WITH full_rows AS (SELECT {SAMPLE_COLUMNS}, count(*) AS n FROM wine_samples GROUP BY ALL)
SELECT sample_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS distinct_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM full_rows GROUP BY sample_id HAVING sum(n) > 1"""

_LATE = ("epoch_us(measured_at) >= 946684800000000 AND "
         "(epoch_us(received_at) - epoch_us(measured_at)) / 3600000000.0 > 48")

LATE_SAMPLES = f"""
SELECT DISTINCT sample_id, measured_at, received_at,
       (epoch_us(received_at) - epoch_us(measured_at)) / 3600000000.0 AS delay_hours
FROM wine_samples WHERE {_LATE}"""

_UTC_DAY = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"

DAILY_INTAKE = f"""
SELECT {_UTC_DAY.format(c='received_at')} AS day, dataset, count(*) AS deliveries,
       count(DISTINCT sample_id) AS samples, count(*) FILTER ({_LATE}) AS late
FROM wine_samples GROUP BY ALL"""

MONTHLY_QUALITY_TREND = f"""WITH {CURRENT_SAMPLES}
SELECT CAST(date_trunc('month', {_UTC_DAY.format(c='measured_at')}) AS DATE) AS month, lower(trim(color)) AS color,
       count(*) AS samples, avg(quality) AS mean_quality,
       avg(CASE WHEN quality >= 7 THEN 1.0 ELSE 0.0 END) AS high_share
FROM cur WHERE quality IS NOT NULL AND epoch_us(measured_at) >= 946684800000000 GROUP BY ALL"""

LAB_QUALITY_SUMMARY = f"""WITH {CURRENT_SAMPLES}
SELECT upper(trim(lab_code)) AS lab_code, count(*) AS samples, count(quality) AS labelled,
       avg(quality) AS mean_quality, count(*) FILTER (NOT ({_VALID})) AS incomplete
FROM cur GROUP BY ALL"""

WINERY_QUALITY_SUMMARY = f"""WITH {CURRENT_SAMPLES},
s AS (SELECT winery_id, count(*) AS samples, count(quality) AS labelled, avg(quality) AS mean_quality,
             CASE WHEN count(quality) > 0
                  THEN count(*) FILTER (quality >= 7) * 1.0 / count(quality) END AS high_share
      FROM cur GROUP BY winery_id)
SELECT s.winery_id, trim(w.winery_name) AS winery_name, w.region, samples, labelled, mean_quality,
       high_share
FROM s LEFT JOIN wineries w ON s.winery_id = w.winery_id"""

MEASUREMENT_FAULTS = f"""WITH {CURRENT_SAMPLES},
m AS (SELECT sample_id, lower(trim(color, ' ')) AS color, unnest({FEATURE_LIST}) AS feature,
             unnest([{", ".join(FEATURE_LIST)}]) AS value FROM cur),
v AS (SELECT * FROM m WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT feature, color, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL),
b AS (SELECT feature, color, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high FROM q)
SELECT sample_id, v.feature, value, low, high
FROM v JOIN b ON v.feature = b.feature AND v.color IS NOT DISTINCT FROM b.color
WHERE value < 0 OR value < low - 1e-9 OR value > high + 1e-9"""

IMPUTE_MEASUREMENTS = f"""WITH {CURRENT_SAMPLES},
m AS (SELECT sample_id, dataset, lower(trim(color, ' ')) AS color, unnest({FEATURE_LIST}) AS feature,
             unnest([{", ".join(FEATURE_LIST)}]) AS value FROM cur),
p AS (SELECT * REPLACE (CASE WHEN NOT isnan(value) AND value NOT IN (-1.0, 9999.0) THEN value END AS value) FROM m),
known AS (SELECT * FROM p WHERE dataset IN ('training', 'validation') AND value IS NOT NULL),
own AS (SELECT feature, color, quantile_cont(value, 0.5) AS middle FROM known GROUP BY ALL),
every AS (SELECT feature, quantile_cont(value, 0.5) AS middle FROM known GROUP BY ALL),
f AS (SELECT sample_id, p.feature, value IS NULL AS missing, coalesce(value, own.middle, every.middle) AS value
      FROM p LEFT JOIN own ON p.feature = own.feature AND p.color IS NOT DISTINCT FROM own.color
      LEFT JOIN every ON p.feature = every.feature)
SELECT sample_id, {", ".join(f"max(value) FILTER (feature = '{c}') AS {c}" for c in FEATURE_LIST)},
       coalesce(list(feature ORDER BY list_position({FEATURE_LIST}, feature)) FILTER (missing), []) AS filled
FROM f GROUP BY sample_id"""

# What the monthly backtest fits and tests on; its metrics need a forest.
BACKTEST_SIZES = f"""WITH {CURRENT_SAMPLES},
months AS (SELECT DISTINCT date_trunc('month', received_at) AS m FROM wine_samples),
past AS (
  SELECT m, s.*, row_number() OVER (PARTITION BY m, sample_id ORDER BY received_at DESC, {_ORDER_DESC}) AS rn
  FROM months JOIN wine_samples s ON received_at < m),
fitted AS (SELECT m, count(*) AS training_rows FROM past
           WHERE rn = 1 AND dataset IN ('training', 'validation') AND quality IS NOT NULL AND {_VALID} GROUP BY m),
first AS (SELECT sample_id, date_trunc('month', min(received_at)) AS m FROM wine_samples GROUP BY sample_id),
tested AS (SELECT m, count(*) AS test_rows FROM first JOIN cur USING (sample_id)
           WHERE dataset IN ('training', 'validation') AND quality IS NOT NULL AND {_VALID} GROUP BY m)
SELECT CAST(m AS DATE) AS month, training_rows, test_rows FROM fitted JOIN tested USING (m)"""

TOP_WINERIES = f"""WITH {CURRENT_SAMPLES},
s AS (SELECT winery_id, count(*) AS labelled, avg(quality) AS mean_quality FROM cur
      WHERE winery_id IS NOT NULL AND quality IS NOT NULL GROUP BY winery_id HAVING count(*) >= 30),
r AS (SELECT *, row_number() OVER (ORDER BY mean_quality DESC, labelled DESC, winery_id) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, r.winery_id, trim(w.winery_name) AS winery_name, labelled, mean_quality
FROM r LEFT JOIN wineries w ON r.winery_id = w.winery_id WHERE rank <= 10"""

UNSCORED_SAMPLES = f"""WITH {CURRENT_SAMPLES}
SELECT sample_id, quality, received_at FROM cur
WHERE dataset = 'test' AND sample_id NOT IN (SELECT sample_id FROM model_scores)"""

# ----------------------------------------------------------------- score queries

MODEL_EVALUATION = f"WITH {COUNTED_SCORES}, {_metrics('sc', 'model_id')} SELECT * FROM met"

ACCURACY = f"WITH {COUNTED_SCORES}, {_metrics('sc', 'model_id')} SELECT model_id, accuracy FROM met"

WEIGHTED_F1 = f"WITH {COUNTED_SCORES}, {_metrics('sc', 'model_id')} SELECT model_id, weighted_f1 FROM met"

EVALUATE = f"""WITH {COUNTED_SCORES},
one AS (SELECT * FROM sc WHERE model_id = (SELECT min(model_id) FROM model_scores)),
{_metrics('one', '')}
SELECT (SELECT min(model_id) FROM model_scores) AS model_id, coalesce(rows, 0) AS rows, accuracy, weighted_f1
FROM (SELECT 1) LEFT JOIN met ON true"""

CONFUSION_MATRIX = f"""WITH {COUNTED_SCORES}
SELECT model_id, quality, prediction, count(*) AS rows FROM sc WHERE quality IS NOT NULL GROUP BY ALL"""

PER_CLASS_METRICS = f"""WITH {COUNTED_SCORES}, {_metrics('sc', 'model_id')}
SELECT model_id, CAST(c AS INTEGER) AS class, CAST(n AS BIGINT) AS support, CAST(p AS BIGINT) AS predicted,
       CAST(t AS BIGINT) AS hits, CASE WHEN p > 0 THEN t * 1.0 / p END AS precision,
       CASE WHEN n > 0 THEN t * 1.0 / n END AS recall, 2.0 * t / (n + p) AS f1
FROM cls"""

PREDICTION_PREVIEW = f"""WITH {COUNTED_SCORES}
SELECT sample_id, prediction FROM sc WHERE model_id = (SELECT min(model_id) FROM model_scores)
ORDER BY sample_id LIMIT 20"""

PREDICTION_DISTRIBUTION = f"""WITH {COUNTED_SCORES},
c AS (SELECT model_id, prediction, count(*) AS rows FROM sc GROUP BY ALL)
SELECT model_id, prediction, rows, rows * 1.0 / sum(rows) OVER (PARTITION BY model_id) AS share FROM c"""

MODEL_CALIBRATION = f"""WITH {COUNTED_SCORES}
SELECT model_id, CAST(least(floor(list_max(probability) * 10), 9) AS INTEGER) AS band, count(*) AS rows,
       avg(list_max(probability)) AS mean_confidence,
       avg(CASE WHEN CAST(quality AS DOUBLE) = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM sc WHERE quality IS NOT NULL AND probability IS NOT NULL AND len(probability) > 0 GROUP BY ALL"""

# The area under the curve by the sum of the high wines' ranks.
HIGH_QUALITY_RANKING = f"""WITH {COUNTED_SCORES},
s AS (SELECT model_id, quality >= 7 AS is_high, round(coalesce(list_sum(probability[8:]), 0), 6) AS chance
      FROM sc WHERE quality IS NOT NULL AND len(probability) > 0),
r AS (SELECT *, rank() OVER (PARTITION BY model_id ORDER BY chance)
             + (count(*) OVER (PARTITION BY model_id, chance) - 1) / 2.0 AS place FROM s),
t AS (SELECT model_id, count(*) FILTER (is_high) AS high, count(*) FILTER (NOT is_high) AS other,
             sum(place) FILTER (is_high) AS places FROM r GROUP BY model_id)
SELECT model_id, high, other, CASE WHEN high > 0 AND other > 0
       THEN (places - high * (high + 1) / 2.0) / (CAST(high AS DOUBLE) * other) END AS auc FROM t"""

METRICS_BY_COLOR = f"""WITH {COUNTED_SCORES}, {CURRENT_SAMPLES},
j AS (SELECT sc.model_id, lower(trim(cur.color)) AS color, sc.quality, sc.prediction
      FROM sc LEFT JOIN cur ON sc.sample_id = cur.sample_id),
{_metrics('j', 'model_id, color')}
SELECT * FROM met"""

METRICS_BY_REGION = f"""WITH {COUNTED_SCORES}, {CURRENT_SAMPLES},
j AS (SELECT sc.model_id, w.region, sc.quality, sc.prediction
      FROM sc LEFT JOIN cur ON sc.sample_id = cur.sample_id
      LEFT JOIN wineries w ON cur.winery_id = w.winery_id),
{_metrics('j', 'model_id, region')}
SELECT * FROM met"""

MODEL_DISAGREEMENT = f"""WITH {COUNTED_SCORES}
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared,
       count(*) FILTER (a.prediction <> b.prediction) AS differ,
       count(*) FILTER (a.prediction <> b.prediction) * 1.0 / count(*) AS rate
FROM sc a JOIN sc b ON a.sample_id = b.sample_id AND a.model_id < b.model_id GROUP BY ALL"""

_MODEL_META = """
meta AS (
  SELECT model_id, model_path, saved_at, rtrim(model_path, '/') AS directory,
         CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
                   AND json_type(metadata, '$.class') = 'VARCHAR'
              THEN split_part(json_extract_string(metadata, '$.class'), '.', -1) END AS model_type,
         CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT'
              THEN json_extract_string(metadata, '$.class') END AS model_class,
         CASE WHEN json_valid(metadata) AND json_type(metadata, '$.paramMap.numTrees') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(metadata, '$.paramMap.numTrees') AS INTEGER) END AS num_trees,
         CASE WHEN json_valid(metadata) AND json_type(metadata, '$.paramMap.maxDepth') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(metadata, '$.paramMap.maxDepth') AS INTEGER) END AS max_depth,
         CASE WHEN json_valid(metadata) AND json_type(metadata, '$.paramMap.maxBins') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(metadata, '$.paramMap.maxBins') AS INTEGER) END AS max_bins
  FROM saved_models)"""

_CURRENT_MODELS = """
curm AS (
  SELECT directory AS model_path, model_id, saved_at, model_type FROM (
    SELECT *, row_number() OVER (PARTITION BY directory ORDER BY saved_at DESC, model_id DESC) AS rn
    FROM meta) WHERE rn = 1)"""

MODEL_METADATA = f"WITH {_MODEL_META} SELECT model_id, model_path, model_type, num_trees FROM meta"

CURRENT_MODELS = f"WITH {_MODEL_META}, {_CURRENT_MODELS} SELECT * FROM curm"

UNSUPPORTED_MODELS = f"""WITH {_MODEL_META}, {_CURRENT_MODELS}
SELECT model_path, model_id, model_type,
       CASE WHEN model_type IS NULL THEN 'unreadable' ELSE 'unsupported_type' END AS reason
FROM curm WHERE model_type IS NULL
   OR model_type NOT IN ('RandomForestClassificationModel', 'LogisticRegressionModel')"""

MODEL_VERSIONS = f"""WITH {_MODEL_META},
v AS (SELECT model_id, directory AS model_path, saved_at,
             CAST(row_number() OVER (PARTITION BY directory ORDER BY saved_at, model_id) AS INTEGER) AS version,
             count(*) OVER (PARTITION BY directory) AS saves FROM meta)
SELECT model_id, model_path, saved_at, version, version = saves AS current FROM v"""

CURRENT_MODEL_METRICS = f"""WITH {_MODEL_META}, {_CURRENT_MODELS}, {COUNTED_SCORES}, {_metrics('sc', 'model_id')}
SELECT curm.model_path, curm.model_id, curm.model_type, coalesce(met.rows, 0) AS rows,
       met.accuracy, met.weighted_f1
FROM curm LEFT JOIN met ON curm.model_id = met.model_id"""

MODEL_LEADERBOARD = f"""WITH {_MODEL_META}, {COUNTED_SCORES}, {_metrics('sc', 'model_id')}
SELECT CAST(row_number() OVER (ORDER BY accuracy DESC, weighted_f1 DESC, met.model_id) AS INTEGER) AS rank,
       met.model_id, meta.model_type, rows, accuracy, weighted_f1
FROM met LEFT JOIN meta ON met.model_id = meta.model_id WHERE rows >= 30"""

MODEL_PARAM_SUMMARY = f"""WITH {_MODEL_META}, {COUNTED_SCORES}, {_metrics('sc', 'model_id')}
SELECT num_trees, max_depth, max_bins, count(*) AS models, CAST(sum(rows) AS BIGINT) AS rows,
       avg(accuracy) AS mean_accuracy
FROM meta JOIN met ON meta.model_id = met.model_id
WHERE model_class LIKE '%.RandomForestClassificationModel'
  AND num_trees IS NOT NULL AND max_depth IS NOT NULL AND max_bins IS NOT NULL
GROUP BY ALL"""

MODEL_ACCURACY_BY_MONTH = f"""WITH {COUNTED_SCORES},
m AS (SELECT model_id, CAST(date_trunc('month', {_UTC_DAY.format(c='scored_at')}) AS DATE) AS month,
             quality, prediction FROM sc),
{_metrics('m', 'model_id, month')}
SELECT * FROM met"""

# ---------------------------------------------------------------- upload queries

_FEATURE_NAMES_SQL = ", ".join(f"'{c}'" for c in FEATURE_LIST)

_UPLOAD_LINES = f"""
lines AS (SELECT DISTINCT file_name, line_no, line FROM csv_lines),
hdr AS (
  SELECT file_name, string_split(line, ';') AS raw_names,
         list_transform(string_split(line, ';'),
                        lambda x: replace(lower(replace(x, '"', '')), ' ', '_')) AS names
  FROM lines WHERE line_no = 1),
hdr2 AS (
  SELECT *, len(raw_names) AS n_fields,
         list_bool_and(list_transform([{_FEATURE_NAMES_SQL}],
                       lambda f: len(list_filter(names, lambda x: x = f)) = 1)) AS header_ok,
         coalesce(list_position(names, 'quality'), 0) AS pos_quality
  FROM hdr),
data AS (
  SELECT l.file_name, l.line_no, l.line, h.header_ok, h.n_fields, h.names, h.pos_quality,
         list_transform(string_split(l.line, ';'), lambda x: trim(x)) AS fields
  FROM lines l LEFT JOIN hdr2 h ON l.file_name = h.file_name
  WHERE l.line_no > 1 AND l.line <> ''),
vals AS (
  SELECT *, {", ".join(
      f"CASE WHEN list_position(names, '{c}') > 0 THEN fields[list_position(names, '{c}')] END AS t_{c}"
      for c in FEATURE_LIST)},
         CASE WHEN pos_quality > 0 THEN fields[pos_quality] END AS t_quality
  FROM data),
classified AS (
  SELECT file_name, line_no, line,
         nullif(regexp_extract(file_name, 'uploads/([^/]+)/', 1), '') AS dataset,
         {", ".join(f"TRY_CAST(t_{c} AS DOUBLE) AS {c}" for c in FEATURE_LIST)},
         TRY_CAST(t_quality AS INTEGER) AS quality,
         CASE WHEN NOT coalesce(header_ok, false) THEN 'bad_header'
              WHEN len(fields) <> n_fields THEN 'field_count'
              WHEN NOT ({" AND ".join(f"coalesce(regexp_full_match(t_{c}, '[+-]?[0-9]+(\\.[0-9]+)?'), false)" for c in FEATURE_LIST)})
                   THEN 'not_numeric'
              WHEN NOT (pos_quality = 0 OR (coalesce(regexp_full_match(t_quality, '[+-]?[0-9]+'), false)
                                            AND TRY_CAST(t_quality AS INTEGER) IS NOT NULL))
                   THEN 'bad_quality'
         END AS reason
  FROM vals)"""

CSV_INGEST = f"""WITH {_UPLOAD_LINES}
SELECT file_name, line_no, dataset, {", ".join(FEATURE_LIST)}, quality FROM classified WHERE reason IS NULL"""

CSV_QUARANTINE = f"""WITH {_UPLOAD_LINES}
SELECT file_name, line_no, reason, line FROM classified WHERE reason IS NOT NULL"""

PREPARE_TABLE = f"""WITH {_UPLOAD_LINES}
SELECT file_name, line_no, [{", ".join(FEATURE_LIST)}] AS features, quality AS label
FROM classified WHERE reason IS NULL"""

UNION_ALL = f"""WITH {_UPLOAD_LINES}
SELECT 'samples' AS origin, dataset, {", ".join(FEATURE_LIST)}, quality FROM wine_samples
WHERE dataset IN ('training', 'validation')
UNION ALL
SELECT 'uploads' AS origin, dataset, {", ".join(FEATURE_LIST)}, quality FROM classified
WHERE reason IS NULL AND dataset IN ('training', 'validation')"""

MULTI_FILE_LOAD = f"""WITH {_UPLOAD_LINES},
picked AS (SELECT min(file_name) AS f FROM csv_lines WHERE file_name LIKE 'uploads/training/%'
           UNION ALL
           SELECT min(file_name) FROM csv_lines WHERE file_name LIKE 'uploads/validation/%')
SELECT file_name, line_no, {", ".join(FEATURE_LIST)}, quality FROM classified
WHERE reason IS NULL AND file_name IN (SELECT f FROM picked)"""

QUARANTINE_REASONS = f"""WITH {_UPLOAD_LINES}
SELECT dataset, reason, count(*) AS lines, count(DISTINCT file_name) AS files
FROM classified WHERE reason IS NOT NULL GROUP BY ALL"""

CLEAN_HEADERS = """
WITH h AS (SELECT DISTINCT file_name, line FROM csv_lines WHERE line_no = 1)
SELECT file_name, CAST(p.i AS INTEGER) AS position, string_split(line, ';')[p.i] AS raw_name,
       replace(string_split(line, ';')[p.i], '"', '') AS clean_name
FROM h, LATERAL (SELECT range AS i FROM range(1, len(string_split(line, ';')) + 1)) p"""

CSV_HEADER_PROFILE = """
WITH h AS (SELECT DISTINCT file_name, line FROM csv_lines WHERE line_no = 1)
SELECT array_to_string(list_transform(string_split(line, ';'), lambda x: replace(x, '"', '')), ';') AS layout,
       count(*) AS files
FROM h GROUP BY 1"""

CSV_FILE_SUMMARY = f"""WITH {_UPLOAD_LINES},
canon AS (SELECT ['fixed acidity', 'volatile acidity', 'citric acid', 'residual sugar', 'chlorides',
                  'free sulfur dioxide', 'total sulfur dioxide', 'density', 'pH', 'sulphates',
                  'alcohol'] AS c),
h AS (SELECT file_name, CAST(n_fields AS INTEGER) AS columns, pos_quality > 0 AS has_quality,
             list_transform(raw_names, lambda x: replace(x, '"', '')) AS clean FROM hdr2),
h2 AS (SELECT h.*, clean <> CASE WHEN has_quality THEN list_append(canon.c, 'quality') ELSE canon.c END
                   AS reordered FROM h, canon),
g AS (SELECT file_name, count(*) FILTER (reason IS NULL) AS good_lines,
             count(*) FILTER (reason IS NOT NULL) AS bad_lines FROM classified GROUP BY file_name),
e AS (SELECT file_name, count(*) FILTER (line_no > 1 AND line = '') AS empty_lines FROM lines GROUP BY file_name)
SELECT e.file_name, nullif(regexp_extract(e.file_name, 'uploads/([^/]+)/', 1), '') AS dataset,
       h2.columns, h2.has_quality, h2.reordered, coalesce(g.good_lines, 0) AS good_lines,
       coalesce(g.bad_lines, 0) AS bad_lines, e.empty_lines
FROM e LEFT JOIN h2 ON e.file_name = h2.file_name LEFT JOIN g ON e.file_name = g.file_name"""

CSV_SCAN = """
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM csv_lines),
h AS (SELECT file_name, string_split(line, ';') AS names FROM lines WHERE line_no = 1),
pos AS (SELECT file_name, CAST(p.i AS INTEGER) AS position, names[p.i] AS raw_name
        FROM h, LATERAL (SELECT range AS i FROM range(1, len(names) + 1)) p),
d AS (SELECT file_name, string_split(line, ';') AS fields FROM lines WHERE line_no > 1 AND line <> ''),
cells AS (SELECT pos.file_name, pos.position,
                 nullif(CASE WHEN pos.position <= len(d.fields) THEN d.fields[pos.position] END, '') AS v
          FROM pos JOIN d ON pos.file_name = d.file_name),
st AS (SELECT file_name, position, count(*) FILTER (v IS NULL) AS null_count, count(v) AS vals,
              count(*) FILTER (v IS NOT NULL AND NOT (regexp_full_match(v, '[+-]?[0-9]+')
                                                      AND TRY_CAST(v AS INTEGER) IS NOT NULL)) AS not_int,
              count(*) FILTER (v IS NOT NULL AND NOT regexp_full_match(v, '[+-]?[0-9]+(\\.[0-9]+)?')) AS not_num
       FROM cells GROUP BY ALL)
SELECT pos.file_name, pos.position, pos.raw_name,
       CASE WHEN coalesce(vals, 0) = 0 THEN 'string' WHEN not_int = 0 THEN 'int'
            WHEN not_num = 0 THEN 'double' ELSE 'string' END AS inferred_type,
       coalesce(null_count, 0) AS null_count
FROM pos LEFT JOIN st ON pos.file_name = st.file_name AND pos.position = st.position"""

# -------------------------------------------------------------- streaming results

SAMPLE_STREAM_INGEST = "SELECT DISTINCT * FROM wine_samples"

STREAM_CLASS_COUNTS = f"""
SELECT {_UTC_DAY.format(c='received_at')} AS day, quality, count(*) AS rows
FROM (SELECT DISTINCT * FROM wine_samples) GROUP BY ALL"""

STREAM_MODEL_METRICS = MODEL_EVALUATION

STREAM_CSV_INGEST = CSV_INGEST


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and isinstance(sql, str) and name not in _PARTS}


_PARTS = {"SAMPLE_COLUMNS", "CURRENT_SAMPLES", "COUNTED_SCORES", "_ORDER_DESC", "_VALID",
          "_POOL_COPIES", "_LATE", "_UTC_DAY", "_MODEL_META", "_CURRENT_MODELS",
          "_FEATURE_NAMES_SQL", "_UPLOAD_LINES", "BACKTEST_SIZES"}
