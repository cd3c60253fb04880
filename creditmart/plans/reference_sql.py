"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each statement runs over the source tables registered as views under their names
(``raw_loans``, ``loan_status_feed``, ``state_regions``) with the session time zone
set to UTC; tests compare each Spark query with its statement. The shared steps
(data lines, Bronze typing, Silver features, imputation) are common table
expressions built from the same column lists as the Spark code.
"""

from __future__ import annotations

from creditmart.schema import (
    BRONZE_COLUMNS,
    DEFAULT_STATUSES,
    EMP_LENGTH_YEARS,
    FEED_STATUSES,
    FLOAT_COLUMNS,
    IMPUTABLE_INTEGER_COLUMNS,
    MISSING_TOKENS,
    MONTH_COLUMNS,
    PAID_STATUSES,
    PERCENT_COLUMNS,
    RISK_BANDS,
    SILVER_COLUMNS,
    WHITESPACE,
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _float(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, {_DECIMAL}) THEN CAST(CAST({expr} AS DOUBLE) AS FLOAT) END"


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _month(expr: str) -> str:
    s = _strip(expr)
    pos = f"strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower(substr({s}, 1, 3)))"
    idx = f"(TRY_CAST(substr({s}, 5, 4) AS INTEGER) * 12 + ({pos} - 1) // 3)"
    ok = f"regexp_full_match({s}, '[A-Za-z]{{3}}-[0-9]{{4}}') AND {pos} % 3 = 1"
    rng = f"{idx} BETWEEN {1677 * 12 + 9} AND {2262 * 12 + 3}"
    return f"CASE WHEN {ok} AND {rng} THEN make_date({idx} // 12, {idx} % 12 + 1, 1) END"


def _risk_band(expr: str) -> str:
    parts = " ".join(f"WHEN {expr} > {lo} AND {expr} <= {hi} THEN {_q(label)}" for lo, hi, label in RISK_BANDS)
    return f"CASE {parts} END"


def _band_ordinal(expr: str) -> str:
    parts = " ".join(f"WHEN {expr} = {_q(label)} THEN {i}" for i, (_, _, label) in enumerate(RISK_BANDS, start=1))
    return f"CASE {parts} END"


_EMP = "CASE " + " ".join(f"WHEN s_emp = {_q(k)} THEN {v}" for k, v in EMP_LENGTH_YEARS.items()) + " END"

_DATA_LINES = """
positions AS (SELECT source_file, line_no FROM raw_loans GROUP BY source_file, line_no),
ranked_positions AS (
  SELECT source_file, line_no,
         row_number() OVER (PARTITION BY source_file ORDER BY line_no DESC) AS from_end
  FROM positions),
lines AS (
  SELECT * EXCLUDE (copy_no) FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.source_file, r.line_no) AS copy_no
    FROM raw_loans r JOIN ranked_positions p USING (source_file, line_no)
    WHERE p.from_end > 2)
  WHERE copy_no = 1)"""


def _bronze_select() -> str:
    cols = []
    for c in BRONZE_COLUMNS:
        cell = f"CAST({c} AS VARCHAR)"
        if c in FLOAT_COLUMNS:
            cols.append(f"{_float(cell)} AS {c}")
        else:
            cols.append(f"CASE WHEN {cell} IN {_in(MISSING_TOKENS)} THEN NULL ELSE {cell} END AS {c}")
    return ",\n    ".join(cols)


_BRONZE = f"""
bronze AS (
  SELECT source_file, line_no,
    {_bronze_select()}
  FROM lines)"""


def _features_select() -> str:
    cols = []
    for c in BRONZE_COLUMNS:
        if c in FLOAT_COLUMNS:
            cols.append(c)
        elif c in PERCENT_COLUMNS:
            without_percent = "replace(" + c + ", '%', '')"
            cols.append(f"{_float(_strip(without_percent))} AS {c}")
        elif c in MONTH_COLUMNS:
            cols.append(f"{_month(c)} AS {c}")
        else:
            cols.append(f"{_strip(c)} AS {c}")
    return ",\n    ".join(cols)


_FEATURES = f"""
parsed AS (
  SELECT source_file, line_no,
    {_features_select()}
  FROM bronze),
features AS (
  SELECT *,
    CAST(year(issue_d) AS SMALLINT) AS issue_year,
    CAST(quarter(issue_d) AS TINYINT) AS issue_quarter,
    CAST(month(issue_d) AS TINYINT) AS issue_month,
    CAST(round_even(date_diff('day', earliest_cr_line, issue_d) / 30.0, 0) AS SMALLINT) AS credit_history_months,
    CAST({_EMP.replace("s_emp", "emp_length")} AS TINYINT) AS emp_length_num,
    TRY_CAST(regexp_extract(term, '([0-9]+)', 1) AS SMALLINT) AS term_months,
    CAST(CASE WHEN loan_status IN {_in(DEFAULT_STATUSES)} THEN 1
              WHEN loan_status IN {_in(PAID_STATUSES)} THEN 0 END AS TINYINT) AS is_default,
    CAST((fico_range_low + fico_range_high) / 2 AS FLOAT) AS fico_mid,
    {_risk_band("CAST((fico_range_low + fico_range_high) / 2 AS FLOAT)")} AS risk_band
  FROM parsed)"""

_NUMERIC = tuple(FLOAT_COLUMNS) + tuple(PERCENT_COLUMNS) + tuple(IMPUTABLE_INTEGER_COLUMNS) + ("fico_mid",)
_INTEGER_TYPES = {
    "issue_year": "SMALLINT", "issue_quarter": "TINYINT", "issue_month": "TINYINT",
    "credit_history_months": "SMALLINT", "emp_length_num": "TINYINT", "term_months": "SMALLINT",
    "is_default": "TINYINT",
}


def _stats_select() -> str:
    parts = ["count(*) AS n_rows"]
    for c in _NUMERIC:
        parts.append(f"count(*) FILTER (WHERE {c} IS NULL) AS nulls_{c}")
        parts.append(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS med_{c}")
    return ",\n    ".join(parts)


def _silver_select() -> str:
    cols = []
    for c in SILVER_COLUMNS:
        if c in _NUMERIC:
            share = f"(s.nulls_{c} / s.n_rows)"
            med = f"round_even(s.med_{c}, 0)" if c in _INTEGER_TYPES else f"s.med_{c}"
            typ = _INTEGER_TYPES.get(c, "FLOAT")
            cols.append(f"CASE WHEN {share} > 0 AND {share} <= 0.05 THEN coalesce(u.{c}, CAST({med} AS {typ})) "
                        f"ELSE u.{c} END AS {c}")
        else:
            cols.append(f"u.{c}")
    return ",\n    ".join(cols)


_SILVER = f"""
usable AS (SELECT * FROM features WHERE loan_amnt IS NOT NULL AND loan_status IS NOT NULL AND issue_d IS NOT NULL),
stats AS (
  SELECT {_stats_select()}
  FROM usable),
silver AS (
  SELECT {_silver_select()}
  FROM usable u, stats s),
settled AS (SELECT * FROM silver WHERE is_default IS NOT NULL)"""

SILVER_CTES = "WITH " + ",".join([_DATA_LINES, _BRONZE, _FEATURES, _SILVER]) + "\n"


def _rate(d: str, n: str) -> str:
    return f"round_even(CAST({d} AS DOUBLE) / NULLIF({n}, 0) * 100 * 100, 0) / 100"


CREDIT_SUMMARY_SQL = SILVER_CTES + f"""
, base AS (
  SELECT issue_year, issue_quarter, issue_month,
    count(id) AS total_loans,
    coalesce(sum(funded_amnt), 0) AS total_funded,
    avg(loan_amnt) AS avg_loan_amnt, avg(int_rate) AS avg_int_rate, avg(dti) AS avg_dti,
    avg(fico_mid) AS avg_fico_mid,
    CAST(sum(is_default) AS BIGINT) AS total_defaults,
    count(*) FILTER (WHERE is_default = 1) AS d_n,
    sum(funded_amnt) FILTER (WHERE is_default = 1) AS d_f,
    sum(recoveries) FILTER (WHERE is_default = 1) AS d_r
  FROM settled
  WHERE issue_year IS NOT NULL AND issue_quarter IS NOT NULL AND issue_month IS NOT NULL
  GROUP BY ALL)
SELECT issue_year, issue_quarter, issue_month, total_loans, CAST(total_funded AS DOUBLE) AS total_funded,
  avg_loan_amnt, avg_int_rate, avg_dti, avg_fico_mid, total_defaults,
  {_rate("total_defaults", "total_loans")} AS default_rate,
  CASE WHEN d_n = 0 THEN NULL WHEN coalesce(d_f, 0) <= 0 THEN 0.0
       ELSE coalesce(d_r, 0) / d_f * 100 END AS avg_recovery_rate
FROM base
"""

VINTAGE_ANALYSIS_SQL = SILVER_CTES + f"""
SELECT CAST(issue_year AS VARCHAR) || '-Q' || CAST(issue_quarter AS VARCHAR) AS vintage_quarter, grade,
  count(id) AS cohort_size, CAST(sum(is_default) AS BIGINT) AS total_defaults,
  avg(int_rate) AS avg_int_rate, avg(loan_amnt) AS avg_loan_amnt,
  CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS total_exposure,
  {_rate("sum(is_default)", "count(id)")} AS default_rate
FROM settled
WHERE issue_year IS NOT NULL AND issue_quarter IS NOT NULL AND grade IS NOT NULL
GROUP BY 1, 2
"""

DOMINANT_RISK_BAND_SQL = SILVER_CTES + f"""
, counts AS (
  SELECT sub_grade, risk_band, {_band_ordinal("risk_band")} AS ord, count(*) AS n
  FROM settled WHERE sub_grade IS NOT NULL GROUP BY ALL),
best AS (
  SELECT sub_grade, risk_band,
    row_number() OVER (PARTITION BY sub_grade ORDER BY n DESC, ord) AS pick
  FROM counts WHERE risk_band IS NOT NULL)
SELECT c.sub_grade, CAST(coalesce(sum(c.n) FILTER (WHERE c.risk_band IS NOT NULL), 0) AS BIGINT) AS band_loans,
  any_value(b.risk_band) AS risk_band_dominant
FROM counts c LEFT JOIN best b ON b.sub_grade = c.sub_grade AND b.pick = 1
GROUP BY c.sub_grade
"""

GRADE_PERFORMANCE_SQL = SILVER_CTES + f"""
, counts AS (
  SELECT sub_grade, risk_band, {_band_ordinal("risk_band")} AS ord, count(*) AS n
  FROM settled WHERE sub_grade IS NOT NULL AND risk_band IS NOT NULL GROUP BY ALL),
best AS (
  SELECT sub_grade, risk_band FROM (
    SELECT *, row_number() OVER (PARTITION BY sub_grade ORDER BY n DESC, ord) AS pick FROM counts)
  WHERE pick = 1)
SELECT grade, s.sub_grade, count(id) AS loan_count, CAST(sum(is_default) AS BIGINT) AS total_defaults,
  avg(int_rate) AS avg_int_rate, avg(dti) AS avg_dti, avg(fico_mid) AS avg_fico_mid, avg(loan_amnt) AS avg_loan_amnt,
  CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS total_exposure,
  {_rate("sum(is_default)", "count(id)")} AS default_rate,
  any_value(b.risk_band) AS risk_band_dominant
FROM settled s LEFT JOIN best b ON b.sub_grade = s.sub_grade
WHERE grade IS NOT NULL AND s.sub_grade IS NOT NULL
GROUP BY grade, s.sub_grade
"""

DOMINANT_PURPOSE_SQL = SILVER_CTES + """
, counts AS (SELECT addr_state, purpose, count(*) AS n FROM settled WHERE addr_state IS NOT NULL GROUP BY ALL),
best AS (
  SELECT addr_state, purpose FROM (
    SELECT *, row_number() OVER (PARTITION BY addr_state ORDER BY n DESC, purpose) AS pick
    FROM counts WHERE purpose IS NOT NULL)
  WHERE pick = 1)
SELECT c.addr_state, CAST(coalesce(sum(c.n) FILTER (WHERE c.purpose IS NOT NULL), 0) AS BIGINT) AS purpose_loans,
  any_value(b.purpose) AS dominant_purpose
FROM counts c LEFT JOIN best b USING (addr_state)
GROUP BY c.addr_state
"""

GEO_DISTRIBUTION_SQL = SILVER_CTES + f"""
, counts AS (SELECT addr_state, purpose, count(*) AS n FROM settled
             WHERE addr_state IS NOT NULL AND purpose IS NOT NULL GROUP BY ALL),
best AS (
  SELECT addr_state, purpose FROM (
    SELECT *, row_number() OVER (PARTITION BY addr_state ORDER BY n DESC, purpose) AS pick FROM counts)
  WHERE pick = 1)
SELECT s.addr_state, count(id) AS loan_count, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS total_funded,
  avg(int_rate) AS avg_int_rate, avg(loan_amnt) AS avg_loan_amnt, CAST(sum(is_default) AS BIGINT) AS total_defaults,
  {_rate("sum(is_default)", "count(id)")} AS default_rate, any_value(b.purpose) AS dominant_purpose
FROM settled s LEFT JOIN best b USING (addr_state)
WHERE s.addr_state IS NOT NULL
GROUP BY s.addr_state
"""

RECOVERY_RATE_BY_MONTH_SQL = SILVER_CTES + """
SELECT issue_year, issue_quarter, issue_month,
  count(*) FILTER (WHERE is_default = 1) AS defaulted_loans,
  CASE WHEN count(*) FILTER (WHERE is_default = 1) = 0 THEN NULL
       WHEN coalesce(sum(funded_amnt) FILTER (WHERE is_default = 1), 0) <= 0 THEN 0.0
       ELSE coalesce(sum(recoveries) FILTER (WHERE is_default = 1), 0)
            / sum(funded_amnt) FILTER (WHERE is_default = 1) * 100 END AS recovery_rate
FROM settled
WHERE issue_year IS NOT NULL AND issue_quarter IS NOT NULL AND issue_month IS NOT NULL
GROUP BY ALL
"""

PORTFOLIO_KPIS_SQL = SILVER_CTES + f"""
SELECT count(id) AS total_loans, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS total_funded,
  CAST(coalesce(sum(is_default), 0) AS BIGINT) AS total_defaults,
  {_rate("coalesce(sum(is_default), 0)", "count(id)")} AS default_rate,
  avg(int_rate) AS avg_int_rate, avg(loan_amnt) AS avg_loan_amnt
FROM settled
"""

PERIOD_TREND_SQL = SILVER_CTES + f"""
, g AS (SELECT unnest(['month', 'quarter', 'year']) AS grain)
SELECT grain, CAST(CASE grain WHEN 'month' THEN date_trunc('month', issue_d)
                            WHEN 'quarter' THEN date_trunc('quarter', issue_d)
                            ELSE date_trunc('year', issue_d) END AS DATE) AS period_start, count(id) AS loans,
  CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS funded, CAST(sum(is_default) AS BIGINT) AS defaults,
  {_rate("sum(is_default)", "count(id)")} AS default_rate
FROM settled, g
WHERE issue_d IS NOT NULL
GROUP BY 1, 2
"""

GRADE_MIX_SQL = SILVER_CTES + f"""
, per_grade AS (
  SELECT grade, count(id) AS loans, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS funded,
    avg(int_rate) AS avg_int_rate, CAST(sum(is_default) AS BIGINT) AS defaults
  FROM settled WHERE grade IS NOT NULL GROUP BY grade)
SELECT grade, loans, {_rate("loans", "sum(loans) OVER ()")} AS loan_share, funded, avg_int_rate, defaults,
  {_rate("defaults", "loans")} AS default_rate
FROM per_grade
"""

REGION_ROLLUP_SQL = SILVER_CTES + f"""
SELECT r.region, count(s.id) AS loans, CAST(coalesce(sum(s.funded_amnt), 0) AS DOUBLE) AS funded,
  CAST(sum(s.is_default) AS BIGINT) AS defaults, {_rate("sum(s.is_default)", "count(s.id)")} AS default_rate,
  count(DISTINCT s.addr_state) AS states
FROM settled s JOIN state_regions r ON r.addr_state = s.addr_state
GROUP BY r.region
"""

SEGMENT_DEFAULT_RATES_SQL = SILVER_CTES + f"""
, long AS (
  SELECT id, funded_amnt, is_default, dimension, value FROM (
    SELECT id, funded_amnt, is_default,
      CAST(term_months AS VARCHAR) AS term_months, CAST(emp_length_num AS VARCHAR) AS emp_length_num,
      home_ownership, verification_status, purpose, application_type
    FROM settled)
  UNPIVOT (value FOR dimension IN (term_months, emp_length_num, home_ownership, verification_status, purpose,
                                   application_type)))
SELECT dimension, value, count(id) AS loans, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS funded,
  CAST(sum(is_default) AS BIGINT) AS defaults, {_rate("sum(is_default)", "count(id)")} AS default_rate
FROM long WHERE value IS NOT NULL
GROUP BY 1, 2
"""

BINNED_DEFAULT_RATES_SQL = SILVER_CTES + f"""
, long AS (
  SELECT id, is_default, int_rate, measure, bin_start FROM (
    SELECT id, is_default, int_rate,
      floor(CAST(fico_mid AS DOUBLE) / 20.0) * 20.0 AS fico_mid,
      floor(CAST(dti AS DOUBLE) / 5.0) * 5.0 AS dti,
      floor(CAST(annual_inc AS DOUBLE) / 10000.0) * 10000.0 AS annual_inc
    FROM settled)
  UNPIVOT (bin_start FOR measure IN (fico_mid, dti, annual_inc)))
SELECT measure, CAST(bin_start AS DOUBLE) AS bin_start, count(id) AS loans, CAST(sum(is_default) AS BIGINT) AS defaults,
  {_rate("sum(is_default)", "count(id)")} AS default_rate, avg(int_rate) AS avg_int_rate
FROM long WHERE bin_start IS NOT NULL
GROUP BY 1, 2
"""

RISK_BAND_GRADE_MATRIX_SQL = SILVER_CTES + f"""
, cells AS (
  SELECT grade, risk_band, count(id) AS loans, CAST(sum(is_default) AS BIGINT) AS defaults
  FROM settled WHERE grade IS NOT NULL AND risk_band IS NOT NULL GROUP BY ALL)
SELECT grade, risk_band, loans, defaults, {_rate("defaults", "loans")} AS default_rate,
  {_rate("loans", "sum(loans) OVER (PARTITION BY grade)")} AS share_of_grade
FROM cells
"""

STATE_MONTH_VOLUME_SQL = SILVER_CTES + """
SELECT addr_state, issue_d, count(*) AS loans, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS funded,
  avg(int_rate) AS avg_int_rate, count(*) FILTER (WHERE is_default IS NULL) AS active
FROM silver WHERE addr_state IS NOT NULL AND issue_d IS NOT NULL
GROUP BY 1, 2
"""

RECOVERY_BY_GRADE_SQL = SILVER_CTES + """
, g AS (
  SELECT grade, count(*) FILTER (WHERE is_default = 1) AS defaulted_loans,
    CAST(coalesce(sum(funded_amnt) FILTER (WHERE is_default = 1), 0) AS DOUBLE) AS defaulted_funded,
    CAST(coalesce(sum(recoveries) FILTER (WHERE is_default = 1), 0) AS DOUBLE) AS recovered
  FROM settled WHERE grade IS NOT NULL GROUP BY grade)
SELECT grade, defaulted_loans, defaulted_funded, recovered,
  CASE WHEN defaulted_loans = 0 THEN NULL WHEN defaulted_funded <= 0 THEN 0.0
       ELSE recovered / defaulted_funded * 100 END AS recovery_rate
FROM g
"""

CUMULATIVE_FUNDING_SQL = SILVER_CTES + """
, monthly AS (
  SELECT grade, issue_d, count(*) AS loans, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS funded
  FROM silver WHERE issue_d IS NOT NULL AND grade IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT 'ALL', issue_d, count(*), CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE)
  FROM silver WHERE issue_d IS NOT NULL GROUP BY 2)
SELECT grade, issue_d, loans, funded,
  CAST(sum(loans) OVER (PARTITION BY grade ORDER BY issue_d) AS BIGINT) AS cumulative_loans,
  sum(funded) OVER (PARTITION BY grade ORDER BY issue_d) AS cumulative_funded
FROM monthly
"""

YOY_FUNDING_GROWTH_SQL = SILVER_CTES + """
, monthly AS (SELECT issue_d, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS funded
              FROM silver WHERE issue_d IS NOT NULL GROUP BY issue_d)
SELECT m.issue_d, m.funded, p.funded AS prior_funded,
  CASE WHEN p.funded IS NULL OR p.funded = 0 THEN NULL
       ELSE round_even((m.funded - p.funded) / p.funded * 100 * 100, 0) / 100 END AS growth_pct
FROM monthly m LEFT JOIN monthly p ON p.issue_d = CAST(m.issue_d - INTERVAL 12 MONTH AS DATE)
"""

MONTHS_TO_DEFAULT_SQL = SILVER_CTES + """
, d AS (
  SELECT CAST(year(issue_d) AS VARCHAR) || '-Q' || CAST(quarter(issue_d) AS VARCHAR) AS vintage_quarter,
    CASE WHEN last_pymnt_d IS NOT NULL THEN
      (year(last_pymnt_d) - year(issue_d)) * 12 + (month(last_pymnt_d) - month(issue_d)) END AS m
  FROM silver WHERE is_default = 1 AND issue_d IS NOT NULL)
SELECT vintage_quarter, count(m) AS loans, avg(m) AS mean_months,
  quantile_cont(m, 0.25) AS p25, quantile_cont(m, 0.5) AS p50, quantile_cont(m, 0.75) AS p75,
  count(*) FILTER (WHERE m IS NULL) AS never_paid
FROM d GROUP BY vintage_quarter
"""

TOP_STATES_BY_DEFAULT_RATE_SQL = SILVER_CTES + """
, s AS (
  SELECT addr_state, count(id) AS loans, CAST(sum(is_default) AS BIGINT) AS defaults,
    CAST(sum(is_default) AS DOUBLE) / count(id) * 100 AS rate
  FROM settled WHERE addr_state IS NOT NULL GROUP BY addr_state HAVING count(id) >= 100)
SELECT CAST(row_number() OVER (ORDER BY rate DESC, loans DESC, addr_state) AS INTEGER) AS rank,
  addr_state, loans, defaults, round_even(rate * 100, 0) / 100 AS default_rate
FROM s QUALIFY rank <= 10
"""

ACTIVE_BOOK_BY_STATUS_SQL = SILVER_CTES + """
SELECT loan_status, count(*) AS loans, CAST(coalesce(sum(funded_amnt), 0) AS DOUBLE) AS funded,
  CAST(coalesce(sum(total_pymnt), 0) AS DOUBLE) AS paid_to_date, avg(int_rate) AS avg_int_rate
FROM silver WHERE is_default IS NULL GROUP BY loan_status
"""

VINTAGE_DEFAULT_CURVE_SQL = SILVER_CTES + """
, rows_ AS (
  SELECT CAST(year(issue_d) AS VARCHAR) || '-Q' || CAST(quarter(issue_d) AS VARCHAR) AS vintage_quarter,
    is_default,
    CASE WHEN last_pymnt_d IS NULL THEN 0 ELSE greatest(0,
      (year(last_pymnt_d) - year(issue_d)) * 12 + (month(last_pymnt_d) - month(issue_d))) END AS m
  FROM silver WHERE issue_d IS NOT NULL),
cohorts AS (
  SELECT vintage_quarter, count(*) AS cohort_size, max(m) FILTER (WHERE is_default = 1) AS last_m
  FROM rows_ GROUP BY vintage_quarter),
grid AS (
  SELECT vintage_quarter, cohort_size, unnest(range(0, last_m + 1)) AS months_on_book
  FROM cohorts WHERE last_m IS NOT NULL)
SELECT g.vintage_quarter, CAST(g.months_on_book AS INTEGER) AS months_on_book, g.cohort_size,
  (SELECT count(*) FROM rows_ r WHERE r.vintage_quarter = g.vintage_quarter AND r.is_default = 1
     AND r.m <= g.months_on_book) AS defaults,
  (SELECT count(*) FROM rows_ r WHERE r.vintage_quarter = g.vintage_quarter AND r.is_default = 1
     AND r.m <= g.months_on_book) * 100.0 / g.cohort_size AS cumulative_default_pct
FROM grid g
"""

DEFAULT_FLAG_COUNTS_SQL = SILVER_CTES + """
SELECT is_default, count(*) AS loans FROM features GROUP BY is_default
"""

ROW_AUDIT_SQL = SILVER_CTES + """
SELECT count(*) AS rows_in,
  count(*) FILTER (WHERE loan_amnt IS NOT NULL AND loan_status IS NOT NULL AND issue_d IS NOT NULL) AS rows_out,
  count(*) - count(*) FILTER (WHERE loan_amnt IS NOT NULL AND loan_status IS NOT NULL AND issue_d IS NOT NULL)
    AS rows_dropped,
  count(*) FILTER (WHERE loan_amnt IS NULL) AS no_amount,
  count(*) FILTER (WHERE loan_status IS NULL) AS no_status,
  count(*) FILTER (WHERE issue_d IS NULL) AS no_issue_date
FROM features
"""

CATEGORY_LEVELS_SQL = SILVER_CTES + """
, long AS (
  SELECT "column", level FROM (
    SELECT grade, sub_grade, home_ownership, verification_status, purpose, loan_status, application_type FROM silver)
  UNPIVOT (level FOR "column" IN (grade, sub_grade, home_ownership, verification_status, purpose, loan_status,
                                  application_type)))
SELECT "column", level, CAST(row_number() OVER (PARTITION BY "column" ORDER BY level COLLATE "C") - 1 AS INTEGER)
  AS code, count AS loans
FROM (SELECT "column", level, count(*) AS count FROM long WHERE level IS NOT NULL GROUP BY ALL)
"""

REDELIVERED_LINES_SQL = """
SELECT source_file, line_no, count(*) AS copies, max(id) AS id
FROM raw_loans GROUP BY source_file, line_no HAVING count(*) > 1
"""

REPEATED_LOAN_IDS_SQL = SILVER_CTES + """
SELECT id, count(*) AS lines, count(DISTINCT source_file) AS files, count(DISTINCT loan_status) AS statuses,
  min(source_file COLLATE "C") AS first_file, max(source_file COLLATE "C") AS last_file
FROM bronze GROUP BY id HAVING count(*) > 1
"""

GRADE_CONSISTENCY_CHECK_SQL = SILVER_CTES + """
SELECT grade, sub_grade, count(*) AS loans FROM silver
WHERE grade IS NULL OR sub_grade IS NULL OR NOT regexp_full_match(sub_grade, '[A-G][1-5]')
   OR substr(sub_grade, 1, 1) <> grade
GROUP BY ALL
"""

LATEST_LOAN_LISTING_SQL = SILVER_CTES + """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY source_file COLLATE "C" DESC, line_no DESC) AS pick,
    count(*) OVER (PARTITION BY id) AS listings
  FROM bronze)
SELECT id, source_file, line_no, loan_status, issue_d, last_credit_pull_d, listings FROM ordered WHERE pick = 1
"""

_FEED_STATUS = "CASE " + " ".join(
    f"WHEN lower({_strip('loan_status')}) = {_q(s.lower())} THEN {_q(s)}" for s in FEED_STATUSES
) + " END"

FEED_CTES = f"""WITH dedup AS (
  SELECT event_id, loan_id, reported_at, received_at, loan_status, {_FEED_STATUS} AS status,
    total_pymnt, recoveries, last_pymnt_d
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS copy_no FROM loan_status_feed)
  WHERE copy_no = 1),
valid AS (SELECT * FROM dedup WHERE status IS NOT NULL),
monthly AS (
  SELECT loan_id, month, arg_max(status, (reported_at, received_at, event_id)) AS status FROM (
    SELECT *, CAST(date_trunc('month', reported_at AT TIME ZONE 'UTC') AS DATE) AS month FROM valid)
  GROUP BY loan_id, month),
pairs AS (
  SELECT a.loan_id, a.month, a.status AS from_status, b.status AS to_status
  FROM monthly a JOIN monthly b ON b.loan_id = a.loan_id AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))
"""

FEED_DEDUP_SQL = FEED_CTES + "SELECT * FROM dedup"

CURRENT_STATUS_SNAPSHOT_SQL = FEED_CTES + """
SELECT loan_id,
  arg_max(status, (reported_at, received_at, event_id)) AS status,
  max(reported_at) AS reported_at,
  arg_max(event_id, (reported_at, received_at, event_id)) AS event_id,
  arg_max(total_pymnt, (reported_at, received_at, event_id)) FILTER (WHERE total_pymnt IS NOT NULL) AS total_pymnt,
  arg_max(recoveries, (reported_at, received_at, event_id)) FILTER (WHERE recoveries IS NOT NULL) AS recoveries,
  arg_max(last_pymnt_d, (reported_at, received_at, event_id)) FILTER (WHERE last_pymnt_d IS NOT NULL)
    AS last_pymnt_d,
  count(*) AS reports
FROM valid GROUP BY loan_id
"""

STATUS_TRANSITION_MATRIX_SQL = FEED_CTES + """
SELECT month, from_status, to_status, count(*) AS loans,
  count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY month, from_status) AS share
FROM pairs GROUP BY month, from_status, to_status
"""

CURE_RATE_SQL = FEED_CTES + """
SELECT month, count(*) AS behind, count(*) FILTER (WHERE to_status = 'Current') AS cured,
  round_even(count(*) FILTER (WHERE to_status = 'Current') * 100.0 / count(*) * 100, 0) / 100 AS cure_rate
FROM pairs WHERE from_status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')
GROUP BY month
"""

DELINQUENCY_AGING_SQL = FEED_CTES + """
SELECT month, status, count(*) AS loans,
  round_even(count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY month) * 100, 0) / 100 AS share
FROM monthly GROUP BY month, status
"""

LATE_REPORT_AUDIT_SQL = FEED_CTES + """
SELECT CAST(date_trunc('month', reported_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS messages,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reported_at) > 2592000000000) AS late,
  max(epoch_us(received_at) - epoch_us(reported_at)) / 3600000000.0 AS max_delay_hours,
  count(*) FILTER (WHERE received_at < reported_at) AS early
FROM dedup GROUP BY 1
"""

LOAN_STATUS_HISTORY_SQL = FEED_CTES + """
, counting AS (
  SELECT loan_id, reported_at, status FROM dedup WHERE status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id, reported_at ORDER BY received_at DESC, event_id DESC) = 1)
, marked AS (
  SELECT *, CASE WHEN status IS DISTINCT FROM lag(status) OVER (PARTITION BY loan_id ORDER BY reported_at) THEN 1 ELSE 0 END AS fresh
  FROM counting)
, placed AS (SELECT *, sum(fresh) OVER (PARTITION BY loan_id ORDER BY reported_at) AS period FROM marked)
, periods AS (
  SELECT loan_id, period, any_value(status) AS status, min(reported_at) AS valid_from, count(*) AS reports
  FROM placed GROUP BY loan_id, period)
SELECT loan_id, status, valid_from, lead(valid_from) OVER (PARTITION BY loan_id ORDER BY period) AS valid_to, reports
FROM periods
"""

FEED_ORPHANS_SQL = SILVER_CTES.replace("WITH ", "WITH " + FEED_CTES[5:] + ",", 1) + """
SELECT loan_id, count(*) AS messages, min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM dedup WHERE loan_id NOT IN (SELECT id FROM bronze WHERE id IS NOT NULL)
GROUP BY loan_id
"""

ORACLES: dict[str, str] = {
    "credit_summary": CREDIT_SUMMARY_SQL,
    "vintage_analysis": VINTAGE_ANALYSIS_SQL,
    "grade_performance": GRADE_PERFORMANCE_SQL,
    "geo_distribution": GEO_DISTRIBUTION_SQL,
    "recovery_rate_by_month": RECOVERY_RATE_BY_MONTH_SQL,
    "dominant_risk_band": DOMINANT_RISK_BAND_SQL,
    "dominant_purpose": DOMINANT_PURPOSE_SQL,
    "portfolio_kpis": PORTFOLIO_KPIS_SQL,
    "period_trend": PERIOD_TREND_SQL,
    "grade_mix": GRADE_MIX_SQL,
    "region_rollup": REGION_ROLLUP_SQL,
    "segment_default_rates": SEGMENT_DEFAULT_RATES_SQL,
    "binned_default_rates": BINNED_DEFAULT_RATES_SQL,
    "risk_band_grade_matrix": RISK_BAND_GRADE_MATRIX_SQL,
    "state_month_volume": STATE_MONTH_VOLUME_SQL,
    "recovery_by_grade": RECOVERY_BY_GRADE_SQL,
    "cumulative_funding": CUMULATIVE_FUNDING_SQL,
    "yoy_funding_growth": YOY_FUNDING_GROWTH_SQL,
    "months_to_default": MONTHS_TO_DEFAULT_SQL,
    "top_states_by_default_rate": TOP_STATES_BY_DEFAULT_RATE_SQL,
    "active_book_by_status": ACTIVE_BOOK_BY_STATUS_SQL,
    "vintage_default_curve": VINTAGE_DEFAULT_CURVE_SQL,
    "default_flag_counts": DEFAULT_FLAG_COUNTS_SQL,
    "row_audit": ROW_AUDIT_SQL,
    "category_levels": CATEGORY_LEVELS_SQL,
    "redelivered_lines": REDELIVERED_LINES_SQL,
    "repeated_loan_ids": REPEATED_LOAN_IDS_SQL,
    "grade_consistency_check": GRADE_CONSISTENCY_CHECK_SQL,
    "latest_loan_listing": LATEST_LOAN_LISTING_SQL,
    "feed_dedup": FEED_DEDUP_SQL,
    "current_status_snapshot": CURRENT_STATUS_SNAPSHOT_SQL,
    "status_transition_matrix": STATUS_TRANSITION_MATRIX_SQL,
    "cure_rate": CURE_RATE_SQL,
    "delinquency_aging": DELINQUENCY_AGING_SQL,
    "late_report_audit": LATE_REPORT_AUDIT_SQL,
    "feed_orphans": FEED_ORPHANS_SQL,
    "loan_status_history": LOAN_STATUS_HISTORY_SQL,
}
