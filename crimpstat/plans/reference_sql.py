"""Reference SQL (DuckDB dialect) for the published tables.

Each ``*_SQL`` constant states, as one self-contained query over the raw
tables registered as views under their names (``inspection_log``,
``preassembly_log``, ``workbooks``, ``sheet_rows``), what the Spark job of the
same name returns. The test suite runs both and compares the results; the SQL
is written for clarity, with plain whole-table windows, not for scale.
"""

from __future__ import annotations

from crimpstat.functions.text import NUMBER_PATTERN, TIME_PATTERN, WHITESPACE_CHARS
from crimpstat.profile import CHARTED_LINES, SHEET_FIELD_FRAGMENTS

_WS = WHITESPACE_CHARS
_WS_CLASS = "[" + _WS + "]"


def _q(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _clean(c: str) -> str:
    s = f"trim({c}, '{_WS}')"
    return f"(CASE WHEN {s} IN ('', 'nan', 'None', 'nan.0') THEN NULL ELSE {s} END)"


def _num(c: str) -> str:
    t = _clean(c)
    return f"(CASE WHEN regexp_matches({t}, '^{NUMBER_PATTERN}\\z') THEN TRY_CAST({t} AS DOUBLE) END)"


def _time(c: str) -> str:
    t = _clean(c)
    return f"(CASE WHEN regexp_matches({t}, '^{TIME_PATTERN}\\z') THEN TRY_CAST({t} AS TIMESTAMP) END)"


def _canon(clean_text: str, variant: str) -> str:
    t = (f"nullif(trim(regexp_replace(translate(upper({clean_text}), '.-/_', '    '), "
         f"'{_WS_CLASS}+', ' ', 'g')), '')")
    sq = f"replace({t}, ' ', '')"
    rules = [
        (f"contains({t}, 'NACS') AND contains({t}, 'DC')", "NACS DC"),
        (f"{t} IN ('NAC', 'NACS')", "NACS"),
        (f"contains({sq}, 'UNIINLET') OR {t} = 'INLET'", "INLET"),
        (f"contains({sq}, 'CCSD')", "CCS D"),
        (f"contains({t}, 'HPC') AND contains({t}, 'UNCOOL')", "HPC UNCOOLED"),
        (f"contains({t}, 'HPC') AND contains({t}, '1')", "HPC 1.0"),
        (f"contains({t}, 'HPC') AND contains({t}, '2')", "HPC 2.0"),
    ]
    if variant == "spc":
        rules.append((f"contains({t}, 'GM') AND contains({t}, 'C121')", "GM C121"))
    rules += [
        (f"contains({t}, 'PREASSY') AND contains({t}, 'GEN 3')", "PREASSY GEN 3"),
        (f"contains({t}, 'PREASSY') AND (contains({t}, 'GEN 2') OR contains({t}, 'GEN2'))",
         "PREASSY GEN 2"),
    ]
    head = f"WHEN lower({clean_text}) IN ('nan', 'none') THEN NULL " if variant == "report" else ""
    body = " ".join(f"WHEN {c} THEN '{v}'" for c, v in rules)
    return f"(CASE WHEN {t} IS NULL THEN NULL {head}{body} ELSE {t} END)"


def _nread(a="h_pull", b="h_micro", c="h_visual") -> str:
    return f"(CAST({a} IS NOT NULL AS INTEGER) + CAST({b} IS NOT NULL AS INTEGER) + CAST({c} IS NOT NULL AS INTEGER))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_SEQ = "PARTITION BY source_id ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_SERIES = ("line", "block", "wire_type", "cross_section")
_SER = ", ".join(_SERIES)
_CHARTED = _q(CHARTED_LINES)


def _ser_eq(a: str, b: str, keys=_SERIES) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in keys)


# ------------------------------------------------------------------ typed logs

TYPED_MAIN_CTE = f"""typed_main AS (
  SELECT source_id, CAST(row_seq AS BIGINT) AS row_seq,
    {_clean('order_id')} AS order_id, {_clean('line')} AS line, {_time('started_at')} AS started_at,
    {_clean('wire_type')} AS wire_type, {_clean('contact')} AS contact, {_clean('machine')} AS machine,
    {_clean('cross_section')} AS cross_section, {_num('lsl')} AS lsl, {_num('usl')} AS usl,
    {_num('h_pull')} AS h_pull, {_num('h_micro')} AS h_micro, {_num('h_visual')} AS h_visual,
    line AS raw_line
  FROM inspection_log)"""

TYPED_INSPECTION_LOG_SQL = _with(TYPED_MAIN_CTE) + f"""
SELECT source_id, row_seq, order_id, line, started_at, wire_type, contact, machine, cross_section,
  lsl, usl, h_pull, h_micro, h_visual, {_nread()} AS n_readings
FROM typed_main"""

FILLED_MAIN_CTE = f"""filled_raw AS (
  SELECT *, last_value(order_id IGNORE NULLS) OVER w AS f_order,
    last_value(line IGNORE NULLS) OVER w AS f_line,
    last_value(started_at IGNORE NULLS) OVER w AS f_time
  FROM typed_main WINDOW w AS ({_SEQ})),
filled_main AS (
  SELECT source_id, row_seq, f_order AS order_id, {_canon('f_line', 'spc')} AS line,
    f_time AS started_at, CAST(f_time AS DATE) AS day,
    CAST(isoyear(f_time) AS INTEGER) AS iso_year, CAST(week(f_time) AS INTEGER) AS iso_week,
    wire_type, contact, machine, cross_section, lsl, usl, h_pull, h_micro, h_visual,
    {_nread()} AS n_readings
  FROM filled_raw)"""

FILLED_INSPECTION_LOG_SQL = _with(TYPED_MAIN_CTE, FILLED_MAIN_CTE) + "SELECT * FROM filled_main"

TYPED_PRE_CTE = f"""typed_pre0 AS (
  SELECT source_id, CAST(row_seq AS BIGINT) AS row_seq, {_clean('order_id')} AS order_id,
    {_time('started_at')} AS started_at, {_clean('wire_type')} AS wire_type,
    {_clean('contact')} AS contact, {_clean('cross_section')} AS cross_section,
    {_num('lsl')} AS lsl, {_num('usl')} AS usl, {_num('h_pull')} AS h_pull,
    {_num('h_micro')} AS h_micro, {_num('h_visual')} AS h_visual,
    CASE WHEN trim(contact, '{_WS}') IS NULL OR trim(contact, '{_WS}') IN ('', 'nan', 'None')
         THEN 'BRAK_PN' ELSE trim(contact, '{_WS}') END AS booking_contact
  FROM preassembly_log),
typed_pre AS (
  SELECT source_id, row_seq,
    last_value(order_id IGNORE NULLS) OVER w AS order_id,
    last_value(started_at IGNORE NULLS) OVER w AS started_at,
    CAST(last_value(started_at IGNORE NULLS) OVER w AS DATE) AS day,
    CAST(isoyear(last_value(started_at IGNORE NULLS) OVER w) AS INTEGER) AS iso_year,
    CAST(week(last_value(started_at IGNORE NULLS) OVER w) AS INTEGER) AS iso_week,
    wire_type, contact, cross_section, lsl, usl, h_pull, h_micro, h_visual,
    {_nread()} AS n_readings, booking_contact
  FROM typed_pre0 WINDOW w AS ({_SEQ}))"""

TYPED_PREASSEMBLY_LOG_SQL = _with(TYPED_PRE_CTE) + "SELECT * EXCLUDE (booking_contact) FROM typed_pre"

LINE_CANONICAL_SPC_SQL = f"""
SELECT raw_line, {_canon(_clean('raw_line'), 'spc')} AS line
FROM (SELECT DISTINCT line AS raw_line FROM inspection_log)"""

LINE_CANONICAL_REPORT_SQL = f"""
SELECT raw_line, {_canon(_clean('raw_line'), 'report')} AS line
FROM (SELECT DISTINCT line AS raw_line FROM inspection_log)"""

LINE_ALIAS_USAGE_SQL = f"""
SELECT raw_line, rows, sources, {_canon(_clean('raw_line'), 'report')} AS report_line,
  {_canon(_clean('raw_line'), 'spc')} AS spc_line,
  coalesce({_canon(_clean('raw_line'), 'spc')} IN ({_CHARTED}), false) AS charted
FROM (SELECT line AS raw_line, count(*) AS rows, count(DISTINCT source_id) AS sources
      FROM inspection_log GROUP BY line)"""

_QUALITY = ("started_at", "lsl", "usl", "h_pull", "h_micro", "h_visual")


def _bad(c: str) -> str:
    typed = _time(c) if c == "started_at" else _num(c)
    return f"({_clean(c)} IS NOT NULL AND {typed} IS NULL)"


ROW_QUALITY_QUARANTINE_SQL = f"""
SELECT source_id, CAST(row_seq AS BIGINT) AS row_seq,
  list_filter([{', '.join(f"CASE WHEN {_bad(c)} THEN '{c}' END" for c in _QUALITY)}], lambda x: x IS NOT NULL) AS bad_fields,
  list_transform(list_filter([{', '.join(f"{{'b': {_bad(c)}, 't': {c}}}" for c in _QUALITY)}], lambda x: x.b), lambda x: x.t) AS bad_values
FROM inspection_log
WHERE {' OR '.join(_bad(c) for c in _QUALITY)}"""

LATE_ENTRY_AUDIT_SQL = _with(TYPED_MAIN_CTE) + """
SELECT source_id, row_seq, order_id, started_at, prior_max,
  CAST(epoch_us(prior_max) - epoch_us(started_at) AS DOUBLE) / 3600000000.0 AS lag_hours
FROM (SELECT *, max(started_at) OVER (PARTITION BY source_id ORDER BY row_seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM typed_main WHERE started_at IS NOT NULL)
WHERE started_at < prior_max"""

RETURNING_ORDERS_SQL = _with(TYPED_MAIN_CTE, FILLED_MAIN_CTE) + """
SELECT source_id, order_id, CAST(sum(start) AS BIGINT) AS runs, count(*) AS rows,
  min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
  coalesce(list_sort(list_distinct(list(line) FILTER (WHERE line IS NOT NULL))), []) AS lines
FROM (SELECT *, CASE WHEN lag(order_id) OVER (PARTITION BY source_id ORDER BY row_seq)
                          IS DISTINCT FROM order_id THEN 1 ELSE 0 END AS start
      FROM filled_main WHERE order_id IS NOT NULL)
GROUP BY source_id, order_id HAVING sum(start) >= 2"""

# ------------------------------------------------------------------ accounting

ACC_ROWS_CTE = f"""acc0 AS (
  SELECT source_id, row_seq, order_id, {_canon('line', 'report')} AS cline, started_at,
    wire_type, contact, {_nread()} AS n_readings
  FROM typed_main),
acc1 AS (
  SELECT *, last_value(order_id IGNORE NULLS) OVER w AS f_order,
    last_value(cline IGNORE NULLS) OVER w AS f_line
  FROM acc0 WINDOW w AS ({_SEQ})),
acc2 AS (SELECT * FROM acc1 WHERE f_line IS NULL OR f_line <> '`'),
acc_rows AS (
  SELECT source_id, row_seq, f_order AS order_id, f_line AS line, wire_type, contact, n_readings,
    last_value(started_at IGNORE NULLS) OVER w AS started_at,
    CAST(last_value(started_at IGNORE NULLS) OVER w AS DATE) AS day
  FROM acc2 WINDOW w AS ({_SEQ})),
measured AS (
  SELECT * FROM acc_rows
  WHERE n_readings > 0 AND order_id IS NOT NULL AND line IS NOT NULL AND day IS NOT NULL),
samples AS (
  SELECT source_id, row_seq, order_id, line, contact, wire_type, started_at, day,
    CAST(3 AS BIGINT) AS pieces
  FROM (SELECT *, row_number() OVER (PARTITION BY source_id, order_id, line, contact, wire_type
                                     ORDER BY row_seq) AS rn FROM measured)
  WHERE rn = 1),
orders AS (
  SELECT source_id, order_id, line, max(started_at) AS started_at,
    CAST(max(started_at) AS DATE) AS day, count(*) AS contacts, CAST(1 AS BIGINT) AS sets,
    CAST(3 * count(*) AS BIGINT) AS pieces
  FROM samples GROUP BY source_id, order_id, line)"""

_ACC = _with(TYPED_MAIN_CTE, ACC_ROWS_CTE)

SAMPLE_ACCOUNTING_SAMPLES_SQL = _ACC + "SELECT * FROM samples"
SAMPLE_ACCOUNTING_ORDERS_SQL = _ACC + "SELECT * FROM orders"

ACTIVE_ORDER_DAYS_SQL = _ACC + """
SELECT source_id, order_id, line, day, count(*) AS rows,
  count(*) FILTER (WHERE n_readings > 0) AS measured_rows, CAST(sum(n_readings) AS BIGINT) AS readings
FROM acc_rows WHERE order_id IS NOT NULL AND line IS NOT NULL AND day IS NOT NULL
GROUP BY source_id, order_id, line, day HAVING count(*) FILTER (WHERE n_readings > 0) > 0"""

DUPLICATE_SAMPLE_AUDIT_SQL = _ACC + """
SELECT source_id, order_id, line, contact, wire_type, count(*) AS rows,
  min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq, count(DISTINCT day) AS days
FROM measured GROUP BY source_id, order_id, line, contact, wire_type HAVING count(*) >= 2"""

_BOOKING_FROM = """
SELECT contact, CAST(sum(pieces) AS BIGINT) AS pieces,
  array_to_string(list_sort(list_distinct(list(line))), ', ') AS lines
FROM {samples} GROUP BY contact"""

BOOKING_LIST_SQL = _ACC + f"""
SELECT *, CAST(rank() OVER (ORDER BY pieces DESC) AS BIGINT) AS rank
FROM ({_BOOKING_FROM.format(samples='samples')})"""

BOOKING_CSV_EXPORT_SQL = _ACC + _BOOKING_FROM.format(samples="samples")

BOOKING_TOTALS_SQL = _ACC + f"""
SELECT count(*) AS contacts, count(contact) AS distinct_contacts,
  CAST(coalesce(sum(pieces), 0) AS BIGINT) AS pieces
FROM ({_BOOKING_FROM.format(samples='samples')})"""

CONTACT_MONTHLY_USAGE_SQL = _ACC + """
SELECT contact, strftime(started_at, '%Y-%m') AS month, CAST(sum(pieces) AS BIGINT) AS pieces,
  count(*) AS samples, count(DISTINCT line) AS lines
FROM samples GROUP BY contact, strftime(started_at, '%Y-%m')"""

DAILY_LINE_PIECES_SQL = _ACC + """
SELECT day, line, count(*) AS orders, CAST(sum(contacts) AS BIGINT) AS contacts,
  CAST(sum(pieces) AS BIGINT) AS pieces
FROM orders GROUP BY day, line"""

WORKBOOK_SUMMARY_SQL = _with(TYPED_MAIN_CTE, FILLED_MAIN_CTE, ACC_ROWS_CTE) + """,
listing AS (SELECT source_id, min(file_name) AS file_name, min(CAST(uploaded_at AS TIMESTAMP)) AS uploaded_at,
                   min(uploaded_by) AS uploaded_by FROM workbooks GROUP BY source_id),
per_source AS (SELECT source_id, count(*) AS rows, count(DISTINCT order_id) AS orders,
                      min(started_at) AS first_started_at, max(started_at) AS last_started_at
               FROM filled_main GROUP BY source_id),
per_samples AS (SELECT source_id, count(*) AS samples FROM samples GROUP BY source_id)
SELECT p.source_id, l.file_name, l.uploaded_at, l.uploaded_by, p.rows, p.orders,
  CAST(coalesce(s.samples, 0) AS BIGINT) AS samples, p.first_started_at, p.last_started_at
FROM per_source p LEFT JOIN per_samples s USING (source_id) LEFT JOIN listing l USING (source_id)"""
WORKBOOK_SUMMARY_SQL = WORKBOOK_SUMMARY_SQL.replace("\n,\nlisting", ",\nlisting")

PRE_ORDERS_CTE = """pre_orders AS (
  SELECT source_id, order_id, 'GM C121' AS line, max(started_at) AS started_at,
    CAST(max(started_at) AS DATE) AS day, CAST(sum(n_readings) AS BIGINT) AS contacts,
    CAST(1 AS BIGINT) AS sets, CAST(sum(n_readings) AS BIGINT) AS pieces
  FROM typed_pre WHERE n_readings > 0 AND order_id IS NOT NULL GROUP BY source_id, order_id),
pre_booking AS (
  SELECT booking_contact AS contact, wire_type, CAST(sum(n_readings) AS BIGINT) AS pieces
  FROM typed_pre WHERE n_readings > 0 GROUP BY booking_contact, wire_type)"""

_PRE = _with(TYPED_PRE_CTE, PRE_ORDERS_CTE)

PREASSEMBLY_ACCOUNTING_ORDERS_SQL = _PRE + "SELECT * FROM pre_orders"
PREASSEMBLY_BOOKING_LIST_SQL = _PRE + """
SELECT contact, wire_type, pieces, CAST(rank() OVER (ORDER BY pieces DESC) AS BIGINT) AS rank
FROM pre_booking"""

PREASSEMBLY_ROW_PATTERNS_SQL = _with(TYPED_PRE_CTE) + """
SELECT wire_type, pattern, count(*) AS rows, CAST(sum(n_readings) AS BIGINT) AS pieces,
  count(*) FILTER (WHERE pattern = 'ZMP' AND started_at IS NOT NULL) AS charted
FROM (SELECT *, (CASE WHEN h_pull IS NULL THEN '_' ELSE 'Z' END) ||
               (CASE WHEN h_micro IS NULL THEN '_' ELSE 'M' END) ||
               (CASE WHEN h_visual IS NULL THEN '_' ELSE 'P' END) AS pattern FROM typed_pre)
GROUP BY wire_type, pattern"""

# ------------------------------------------------------------------ reports


def _line_summary(orders: str, with_rank: bool) -> str:
    rank = ", CAST(rank() OVER (ORDER BY pieces DESC) AS BIGINT) AS rank" if with_rank else ""
    return f"""
SELECT line, contacts, sets, pieces,
  round_even(pieces * 100.0 / sum(pieces) OVER (), 1) AS share_pct{rank}
FROM (SELECT line, CAST(sum(contacts) AS BIGINT) AS contacts, CAST(sum(sets) AS BIGINT) AS sets,
             CAST(sum(pieces) AS BIGINT) AS pieces FROM {orders} GROUP BY line)"""


MONTHLY_PRODUCTION_REPORT_SQL = _ACC + _line_summary(
    "(SELECT * FROM orders WHERE started_at >= TIMESTAMP '2026-03-01' AND started_at < TIMESTAMP '2026-04-01')",
    True)

SHIFT_PRODUCTION_REPORT_SQL = _ACC + _line_summary(
    "(SELECT * FROM orders WHERE started_at BETWEEN TIMESTAMP '2026-03-03 06:00:00' AND TIMESTAMP '2026-03-03 14:00:00')",
    False)

NIGHT_SHIFT_ORDERS_SQL = _ACC + """
SELECT source_id, order_id, line, started_at, day, contacts, pieces FROM orders
WHERE started_at BETWEEN TIMESTAMP '2026-03-04 22:00:00' AND TIMESTAMP '2026-03-05 06:00:00'"""

RANGE_DAILY_TREND_SQL = _ACC + """
SELECT day, CAST(sum(pieces) AS BIGINT) AS pieces, count(*) AS orders FROM orders
WHERE started_at >= TIMESTAMP '2025-12-15' AND started_at < TIMESTAMP '2026-01-16' GROUP BY day"""

RANGE_TREND_STATS_SQL = _ACC + f"""
SELECT avg(pieces) AS mean_pieces, max(pieces) AS max_pieces, min(pieces) AS min_pieces,
  count(*) AS days
FROM (
  SELECT day, CAST(sum(pieces) AS BIGINT) AS pieces FROM orders
  WHERE started_at >= TIMESTAMP '2025-12-15' AND started_at < TIMESTAMP '2026-01-16' GROUP BY day)"""

REPORT_KPIS_SQL = _ACC + """
SELECT CAST(coalesce(sum(pieces), 0) AS BIGINT) AS pieces, CAST(coalesce(sum(sets), 0) AS BIGINT) AS sets,
  CAST(coalesce(sum(contacts), 0) AS BIGINT) AS contacts, count(DISTINCT line) AS lines,
  count(*) AS orders
FROM orders WHERE started_at >= TIMESTAMP '2025-12-29' AND started_at < TIMESTAMP '2026-01-05'"""

PREASSEMBLY_MONTH_KPIS_SQL = _PRE + """
SELECT CAST(coalesce(sum(pieces), 0) AS BIGINT) AS pieces, CAST(coalesce(sum(sets), 0) AS BIGINT) AS sets,
  CAST(coalesce(sum(contacts), 0) AS BIGINT) AS contacts,
  (SELECT CAST(coalesce(sum(pieces), 0) AS BIGINT) FROM pre_booking) AS booking_pieces
FROM pre_orders WHERE started_at >= TIMESTAMP '2026-03-01' AND started_at < TIMESTAMP '2026-04-01'"""

PREASSEMBLY_PERIOD_BOOKING_SQL = _PRE + """
SELECT t.booking_contact AS contact, t.wire_type, CAST(sum(t.n_readings) AS BIGINT) AS pieces
FROM typed_pre t JOIN (SELECT source_id, order_id FROM pre_orders
                       WHERE started_at >= TIMESTAMP '2026-03-01' AND started_at < TIMESTAMP '2026-04-01') o
  ON t.source_id = o.source_id AND t.order_id = o.order_id
WHERE t.n_readings > 0
GROUP BY t.booking_contact, t.wire_type"""

REPORT_DOMAINS_SQL = _ACC + """
SELECT list_sort(list_distinct(list(line))) AS lines,
  list_reverse_sort(list_distinct(list(strftime(started_at, '%Y-%m')))) AS months,
  min(day) AS first_day, max(day) AS last_day, count(*) AS orders
FROM orders"""

MONTH_ORDER_DETAIL_SQL = _ACC + """
SELECT source_id, order_id, line, day, contacts, pieces FROM orders
WHERE started_at >= TIMESTAMP '2026-01-01' AND started_at < TIMESTAMP '2026-02-01'
  AND line IN ('1', '2', 'HPC UNCOOLED')"""

DAILY_SHIFT_PIECES_SQL = _ACC + """
SELECT shift_day, shift, count(*) AS orders, CAST(sum(contacts) AS BIGINT) AS contacts,
  CAST(sum(pieces) AS BIGINT) AS pieces
FROM (SELECT *, c.shift AS shift, CAST(started_at AS DATE) - c.back AS shift_day,
        (CAST(started_at AS DATE) - c.back) + c.start_time AS lo
      FROM (SELECT *, unnest([{'shift': 'morning', 'back': 0, 'start_time': TIME '06:00'}, {'shift': 'morning', 'back': 1, 'start_time': TIME '06:00'}, {'shift': 'afternoon', 'back': 0, 'start_time': TIME '14:00'}, {'shift': 'afternoon', 'back': 1, 'start_time': TIME '14:00'}, {'shift': 'night', 'back': 0, 'start_time': TIME '22:00'}, {'shift': 'night', 'back': 1, 'start_time': TIME '22:00'}]) AS c FROM orders WHERE started_at IS NOT NULL))
WHERE started_at BETWEEN lo AND lo + INTERVAL 8 HOUR
GROUP BY shift_day, shift"""


# ------------------------------------------------------------------ control charts

BLOCKS_CTE = f"""charted AS (
  SELECT * FROM filled_main WHERE line IN ({_CHARTED}) AND order_id IS NOT NULL),
marker_first AS (
  SELECT source_id, order_id, line, contact, min(row_seq) AS first_seq
  FROM charted WHERE wire_type = 'CP' GROUP BY source_id, order_id, line, contact),
marker_num AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, order_id, line ORDER BY first_seq) AS num
  FROM marker_first),
marked AS (
  SELECT c.*, m.num AS mk,
    EXISTS (SELECT 1 FROM marker_num g WHERE g.source_id = c.source_id AND g.order_id = c.order_id
            AND g.line = c.line) AS has_marker
  FROM charted c LEFT JOIN marker_num m
    ON c.wire_type = 'CP' AND m.source_id = c.source_id AND m.order_id = c.order_id
       AND m.line = c.line AND m.contact IS NOT DISTINCT FROM c.contact),
blocked AS (
  SELECT * EXCLUDE (mk, has_marker),
    CAST(coalesce(last_value(mk IGNORE NULLS) OVER (
           PARTITION BY source_id, order_id, line ORDER BY row_seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         CASE WHEN NOT has_marker THEN 1 END) AS INTEGER) AS block
  FROM marked)"""

_DEC = "DECIMAL(20,9)"


def _exact_mean(total: str, n: str) -> str:
    """Double nearest to total / n, total being an exact decimal with at most 9 places.

    The quotient is formed in integers (units of 1e-27) and converted once.
    """
    s = f"CAST(({total}) * 1000000000 AS HUGEINT)"
    q = f"((abs({s}) * CAST(1000000000000000000 AS HUGEINT)) // ({n}))"
    unit = "CAST(1000000000000000000000000000 AS HUGEINT)"
    text = (f"(CASE WHEN {s} < 0 THEN '-' ELSE '' END) || CAST({q} // {unit} AS VARCHAR) || '.' || "
            f"lpad(CAST({q} % {unit} AS VARCHAR), 27, '0')")
    return f"CAST({text} AS DOUBLE)"

MAIN_POINTS_CTE = f"""main_points AS (
  SELECT * FROM (
    SELECT 'main' AS origin, source_id, order_id, line, block, wire_type, machine, cross_section,
      min(row_seq) AS first_seq, (list(started_at ORDER BY row_seq))[1] AS started_at,
      CAST(sum(n_readings) AS BIGINT) AS n,
      {_exact_mean(f"sum(coalesce(CAST(h_pull AS {_DEC}), 0) + coalesce(CAST(h_micro AS {_DEC}), 0) + coalesce(CAST(h_visual AS {_DEC}), 0))", "sum(n_readings)")} AS xbar,
      max(greatest(h_pull, h_micro, h_visual)) - min(least(h_pull, h_micro, h_visual)) AS r,
      (list(lsl ORDER BY row_seq) FILTER (WHERE lsl IS NOT NULL))[1] AS lsl,
      (list(usl ORDER BY row_seq) FILTER (WHERE usl IS NOT NULL))[1] AS usl
    FROM blocked WHERE block IS NOT NULL AND n_readings > 0
    GROUP BY source_id, order_id, line, block, wire_type, machine, cross_section)
  WHERE started_at IS NOT NULL)"""

PRE_POINTS_CTE = f"""pre_points AS (
  SELECT 'preassembly' AS origin, source_id, row_seq AS first_seq, order_id, 'GM C121' AS line,
    CAST(1 AS INTEGER) AS block, coalesce(wire_type, 'BRAK') AS wire_type, 'GM C121' AS machine,
    cross_section, started_at, iso_year, iso_week, CAST(3 AS BIGINT) AS n,
    {_exact_mean(f"CAST(h_pull AS {_DEC}) + CAST(h_micro AS {_DEC}) + CAST(h_visual AS {_DEC})", "3")} AS xbar,
    greatest(h_pull, h_micro, h_visual) - least(h_pull, h_micro, h_visual) AS r, lsl, usl
  FROM typed_pre WHERE n_readings = 3 AND started_at IS NOT NULL)"""

_POINT_COLS = ("origin, source_id, first_seq, order_id, line, block, wire_type, machine, "
               "cross_section, started_at, iso_year, iso_week, n, xbar, r, lsl, usl")

POINTS_CTE = f"""points AS (
  SELECT {_POINT_COLS} FROM (
    SELECT *, CAST(isoyear(started_at) AS INTEGER) AS iso_year,
      CAST(week(started_at) AS INTEGER) AS iso_week FROM main_points)
  UNION ALL SELECT {_POINT_COLS} FROM pre_points)"""

_SPC_BASE = [TYPED_MAIN_CTE, FILLED_MAIN_CTE, BLOCKS_CTE, MAIN_POINTS_CTE, TYPED_PRE_CTE,
             PRE_POINTS_CTE, POINTS_CTE]


def _limits_cte(name: str, points: str, keys=_SERIES) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in keys)
    return f"""{name}_mode AS (
  SELECT {k}, n AS n_mode FROM (
    SELECT {k}, n, row_number() OVER (PARTITION BY {k} ORDER BY cnt DESC, n) AS rn
    FROM (SELECT {k}, n, count(*) AS cnt FROM {points} GROUP BY {k}, n)) WHERE rn = 1),
{name}_agg AS (
  SELECT a.*, CAST(least(greatest(b.n_mode, 2), 5) AS INTEGER) AS n_used FROM (
    SELECT {k}, count(*) AS n_subgroups, avg(xbar) AS center, avg(r) AS rbar,
      avg(lsl) AS lsl, avg(usl) AS usl FROM {points} GROUP BY {k}) a
  JOIN {name}_mode b ON {on}),
{name}_c AS (
  SELECT *, CASE n_used WHEN 2 THEN 1.880 WHEN 3 THEN 1.023 WHEN 4 THEN 0.729 ELSE 0.577 END AS a2,
    CASE n_used WHEN 2 THEN 3.267 WHEN 3 THEN 2.574 WHEN 4 THEN 2.282 ELSE 2.114 END AS d4,
    CASE n_used WHEN 2 THEN 1.128 WHEN 3 THEN 1.693 WHEN 4 THEN 2.059 ELSE 2.326 END AS d2
  FROM {name}_agg),
{name} AS (
  SELECT {k}, n_subgroups, n_used, center, rbar, center + a2 * rbar AS ucl_x,
    center - a2 * rbar AS lcl_x, d4 * rbar AS ucl_r, 0.0 * rbar AS lcl_r, lsl, usl,
    rbar / d2 AS sigma_hat,
    CASE WHEN lsl IS NOT NULL AND usl IS NOT NULL AND rbar / d2 > 0
         THEN (usl - lsl) / (6 * (rbar / d2)) END AS cp,
    CASE WHEN lsl IS NOT NULL AND usl IS NOT NULL AND rbar / d2 > 0
         THEN least(usl - center, center - lsl) / (3 * (rbar / d2)) END AS cpk,
    CASE WHEN NOT (lsl IS NOT NULL AND usl IS NOT NULL AND rbar / d2 > 0) THEN NULL
         WHEN least(usl - center, center - lsl) / (3 * (rbar / d2)) >= 1.67 THEN 'excellent'
         WHEN least(usl - center, center - lsl) / (3 * (rbar / d2)) >= 1.33 THEN 'capable'
         WHEN least(usl - center, center - lsl) / (3 * (rbar / d2)) >= 1.00 THEN 'marginal'
         ELSE 'incapable' END AS capability
  FROM {name}_c)"""


def _signals_cte(name: str, points: str, limits: str) -> str:
    win = f"PARTITION BY {_SER} ORDER BY idx"
    return f"""{name}_idx AS (
  SELECT p.*, l.center, l.ucl_x, l.lcl_x, l.ucl_r, l.cpk, l.capability,
    row_number() OVER (PARTITION BY p.line, p.block, p.wire_type, p.cross_section
                       ORDER BY p.started_at, p.origin, p.source_id, p.first_seq) - 1 AS idx
  FROM {points} p JOIN {limits} l ON {_ser_eq('p', 'l')}),
{name}_dev AS (
  SELECT *, round(xbar - center, 9) AS d, round((ucl_x - center) / 3, 9) AS s1,
    round((ucl_x - center) / 3 * 2, 9) AS s2, round((ucl_x - center) / 3 * 3, 9) AS s3x,
    round(ucl_x - center, 9) AS s3
  FROM {name}_idx),
{name}_win AS (
  SELECT *,
    sum(CAST(d > s2 AS INTEGER)) OVER ({win} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS up2,
    sum(CAST(d < -s2 AS INTEGER)) OVER ({win} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS dn2,
    sum(CAST(d > s1 AS INTEGER)) OVER ({win} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS up1,
    sum(CAST(d < -s1 AS INTEGER)) OVER ({win} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS dn1,
    sum(CAST(d > 0 AS INTEGER)) OVER ({win} ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS pos,
    sum(CAST(d < 0 AS INTEGER)) OVER ({win} ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS neg
  FROM {name}_dev),
{name} AS (
  SELECT *, CASE WHEN beyond_3sigma THEN 'beyond_3sigma' WHEN two_of_three THEN 'two_of_three'
                 WHEN four_of_five THEN 'four_of_five' WHEN run_of_eight THEN 'run_of_eight'
                 ELSE 'none' END AS signal
  FROM (SELECT *, abs(d) > s3 AS beyond_3sigma,
          idx >= 2 AND (up2 >= 2 OR dn2 >= 2) AS two_of_three,
          idx >= 4 AND (up1 >= 4 OR dn1 >= 4) AS four_of_five,
          idx >= 7 AND (pos = 8 OR neg = 8) AS run_of_eight,
          round(r, 9) > round(ucl_r, 9) AS range_breach
        FROM {name}_win))"""


_SEVERITY = ("CASE signal WHEN 'none' THEN 'in_control' WHEN 'beyond_3sigma' THEN 'out_of_control' "
             "ELSE 'warning' END")

_SPC = _with(*_SPC_BASE, _limits_cte("limits", "points"), _signals_cte("sig", "points", "limits"))

MARKER_BLOCKS_SQL = _with(TYPED_MAIN_CTE, FILLED_MAIN_CTE, BLOCKS_CTE) + """
SELECT source_id, row_seq, order_id, line, wire_type, contact, block FROM blocked"""

ORDER_SIDE_SUMMARY_SQL = _with(TYPED_MAIN_CTE, FILLED_MAIN_CTE, BLOCKS_CTE) + """,
mk AS (
  SELECT source_id, order_id, line, row_seq, contact,
    lag(contact) OVER (PARTITION BY source_id, order_id, line ORDER BY row_seq) AS prev_contact,
    row_number() OVER (PARTITION BY source_id, order_id, line ORDER BY row_seq) AS pos,
    min(row_seq) OVER (PARTITION BY source_id, order_id, line, contact) AS first_of_contact
  FROM blocked WHERE wire_type = 'CP'),
rets AS (
  SELECT source_id, order_id, line,
    count(*) FILTER (WHERE row_seq > first_of_contact AND pos > 1
                     AND prev_contact IS DISTINCT FROM contact) AS returns
  FROM mk GROUP BY source_id, order_id, line)
SELECT b.source_id, b.order_id, b.line, count(*) AS rows,
  count(*) FILTER (WHERE wire_type = 'CP') AS marker_rows,
  count(DISTINCT contact) FILTER (WHERE wire_type = 'CP')
    + max(CASE WHEN wire_type = 'CP' AND contact IS NULL THEN 1 ELSE 0 END) AS marker_contacts,
  count(DISTINCT block) AS sides, count(*) FILTER (WHERE block IS NULL) AS unblocked_rows,
  CAST(coalesce(max(r.returns), 0) AS BIGINT) AS returns
FROM blocked b LEFT JOIN rets r USING (source_id, order_id, line)
GROUP BY b.source_id, b.order_id, b.line""".replace("\n,\nmk AS", ",\nmk AS")
ORDER_SIDE_SUMMARY_SQL = ORDER_SIDE_SUMMARY_SQL.replace(")\n,\nmk AS", "),\nmk AS")

MAIN_LOG_SUBGROUPS_SQL = _with(TYPED_MAIN_CTE, FILLED_MAIN_CTE, BLOCKS_CTE, MAIN_POINTS_CTE) + """
SELECT origin, source_id, order_id, line, block, wire_type, machine, cross_section, first_seq,
  started_at, CAST(isoyear(started_at) AS INTEGER) AS iso_year,
  CAST(week(started_at) AS INTEGER) AS iso_week, n, xbar, r, lsl, usl
FROM main_points"""

PREASSEMBLY_SUBGROUPS_SQL = _with(TYPED_PRE_CTE, PRE_POINTS_CTE) + "SELECT * FROM pre_points"

ALL_SUBGROUPS_SQL = _with(*_SPC_BASE) + "SELECT * FROM points"

SERIES_CONTROL_LIMITS_SQL = _with(*_SPC_BASE, _limits_cte("limits", "points")) + "SELECT * FROM limits"

SPC_SIGNALS_ALL_SERIES_SQL = _SPC + f"""
SELECT origin, source_id, first_seq, line, block, wire_type, cross_section, order_id, started_at,
  CAST(idx AS BIGINT) AS idx, xbar, r, center, ucl_x, ucl_r, signal, {_SEVERITY} AS severity,
  range_breach
FROM sig"""

MAIN_LOG_SIGNALS_SQL = _with(
    TYPED_MAIN_CTE, FILLED_MAIN_CTE, BLOCKS_CTE, MAIN_POINTS_CTE,
    "mpoints AS (SELECT * FROM main_points)",
    _limits_cte("mlimits", "mpoints"), _signals_cte("msig", "mpoints", "mlimits")) + """
SELECT source_id, first_seq, line, block, wire_type, cross_section, CAST(idx AS BIGINT) AS idx,
  xbar, r, center, ucl_x, signal, range_breach, capability
FROM msig"""

RULE_FLAGS_SQL = _SPC + """
SELECT origin, source_id, first_seq, CAST(idx AS BIGINT) AS idx, beyond_3sigma, two_of_three,
  four_of_five, run_of_eight
FROM sig"""

RANGE_BREACHES_SQL = _SPC + """
SELECT origin, source_id, first_seq, line, block, wire_type, cross_section, order_id, started_at,
  r, ucl_r
FROM sig WHERE range_breach"""

SIGMA_ZONES_SQL = _with(*_SPC_BASE, _limits_cte("limits", "points")) + f"""
SELECT {_SER}, CAST(k AS INTEGER) AS k, center - k * (ucl_x - center) / 3 AS low,
  center + k * (ucl_x - center) / 3 AS high
FROM limits, (SELECT unnest([1, 2, 3]) AS k)"""

POINT_ZONES_SQL = _SPC + """
SELECT origin, source_id, first_seq,
  CASE WHEN abs(d) <= s1 THEN 'C' WHEN abs(d) <= s2 THEN 'B' WHEN abs(d) <= s3x THEN 'A'
       ELSE 'beyond' END AS zone,
  CASE WHEN d > 0 THEN 'upper' WHEN d < 0 THEN 'lower' ELSE 'center' END AS side
FROM sig"""

CAPABILITY_CLASS_COUNTS_SQL = _with(*_SPC_BASE, _limits_cte("limits", "points")) + """
SELECT capability, count(*) AS series, CAST(sum(n_subgroups) AS BIGINT) AS subgroups,
  avg(cpk) AS mean_cpk
FROM limits GROUP BY capability"""

MISSING_CAPABILITY_SERIES_SQL = _with(*_SPC_BASE, _limits_cte("limits", "points")) + f"""
SELECT l.line, l.block, l.wire_type, l.cross_section,
  CASE WHEN l.lsl IS NULL OR l.usl IS NULL THEN 'no_tolerance' ELSE 'zero_sigma' END AS reason,
  l.n_subgroups, g.points_without_lsl, g.points_without_usl
FROM limits l JOIN (SELECT {_SER}, count(*) FILTER (WHERE lsl IS NULL) AS points_without_lsl,
                           count(*) FILTER (WHERE usl IS NULL) AS points_without_usl
                    FROM points GROUP BY {_SER}) g ON {_ser_eq('l', 'g')}
WHERE l.cpk IS NULL"""

MONTHLY_SERIES_CAPABILITY_SQL = _with(
    *_SPC_BASE, "mpts AS (SELECT *, strftime(started_at, '%Y-%m') AS month FROM points)",
    _limits_cte("mlim", "mpts", keys=(*_SERIES, "month"))) + f"""
SELECT {_SER}, month, n_subgroups, n_used, center, rbar, ucl_x, lcl_x, cp, cpk, capability FROM mlim"""

OUT_OF_CONTROL_ORDERS_SQL = _SPC + f"""
SELECT origin, source_id, order_id,
  count(*) FILTER (WHERE signal = 'beyond_3sigma') AS out_points,
  count(*) FILTER (WHERE {_SEVERITY} = 'warning') AS warning_points, count(*) AS points,
  min(started_at) FILTER (WHERE signal = 'beyond_3sigma') AS first_out_at,
  list_sort(list_distinct(list(line) FILTER (WHERE signal = 'beyond_3sigma'))) AS lines
FROM sig GROUP BY origin, source_id, order_id
HAVING count(*) FILTER (WHERE signal = 'beyond_3sigma') > 0"""

MACHINE_SIGNAL_RATES_SQL = _SPC + """
SELECT line, machine, count(*) AS points, count(*) FILTER (WHERE signal <> 'none') AS signalled,
  count(*) FILTER (WHERE signal = 'beyond_3sigma') AS out_points,
  count(*) FILTER (WHERE range_breach) AS breaches,
  CAST(count(*) FILTER (WHERE signal <> 'none') AS DOUBLE) / count(*) AS signal_rate
FROM sig GROUP BY line, machine"""

WEEKLY_SIGNAL_SUMMARY_SQL = _SPC + f"""
SELECT line, iso_year, iso_week, count(*) AS points,
  count(*) FILTER (WHERE {_SEVERITY} = 'in_control') AS in_control,
  count(*) FILTER (WHERE {_SEVERITY} = 'warning') AS warning,
  count(*) FILTER (WHERE {_SEVERITY} = 'out_of_control') AS out_of_control,
  count(*) FILTER (WHERE range_breach) AS breaches
FROM sig GROUP BY line, iso_year, iso_week"""

SELECTED_SERIES_CHART_SQL = _with(
    *_SPC_BASE,
    """chosen AS (SELECT * FROM points
  WHERE line = '1' AND block = 1 AND wire_type = 'PP' AND cross_section = '0.5'),
bounds AS (SELECT min(started_at) FILTER (WHERE iso_year = 2026 AND iso_week = 10) AS lo,
                  max(started_at) FILTER (WHERE iso_year = 2026 AND iso_week = 12) AS hi,
                  count(DISTINCT (iso_year, iso_week)) AS weeks FROM chosen),
kept AS (SELECT c.* FROM chosen c, bounds b
  WHERE b.weeks <= 1 OR (b.lo IS NOT NULL AND b.hi IS NOT NULL AND c.started_at >= b.lo
                         AND c.started_at <= b.hi + INTERVAL 7 DAY))""",
    _limits_cte("klim", "kept"), _signals_cte("ksig", "kept", "klim")) + f"""
SELECT origin, source_id, first_seq, started_at, CAST(idx AS BIGINT) AS idx, xbar, r, center,
  ucl_x, lcl_x, ucl_r, signal, {_SEVERITY} AS severity, range_breach, cpk
FROM ksig"""

SERIES_CATALOG_SQL = _with(*_SPC_BASE) + f"""
SELECT {_SER},
  CAST(coalesce(nullif(list_position([{_CHARTED}], line), 0), 99) AS INTEGER) AS line_order,
  subgroups
FROM (SELECT {_SER}, count(*) AS subgroups,
        max(CAST(cross_section IS NOT NULL AS INTEGER)) OVER (PARTITION BY line, block, wire_type) AS has
      FROM points WHERE wire_type IS NOT NULL GROUP BY {_SER})
WHERE cross_section IS NOT NULL OR has = 0"""

WEEK_INDEX_SQL = _with(*_SPC_BASE) + f"""
SELECT *, CAST(rank() OVER (PARTITION BY {_SER} ORDER BY first_started_at) AS BIGINT) AS week_order
FROM (SELECT {_SER}, iso_year, iso_week, min(started_at) AS first_started_at,
        max(started_at) AS last_started_at, count(*) AS subgroups
      FROM points GROUP BY {_SER}, iso_year, iso_week)"""

WEEK_RUNS_SQL = _with(*_SPC_BASE) + f"""
SELECT {_SER}, CAST(run AS BIGINT) AS run, iso_year, iso_week, CAST(min(idx) AS BIGINT) AS first_idx,
  CAST(max(idx) AS BIGINT) AS last_idx
FROM (SELECT *, sum(chg) OVER (PARTITION BY {_SER} ORDER BY idx) AS run
      FROM (SELECT *, CASE WHEN lag(iso_year) OVER (PARTITION BY {_SER} ORDER BY idx) IS DISTINCT FROM iso_year
                            OR lag(iso_week) OVER (PARTITION BY {_SER} ORDER BY idx) IS DISTINCT FROM iso_week
                           THEN 1 ELSE 0 END AS chg
            FROM (SELECT *, row_number() OVER (PARTITION BY {_SER}
                        ORDER BY started_at, origin, source_id, first_seq) - 1 AS idx FROM points)))
GROUP BY {_SER}, run, iso_year, iso_week"""

SERIES_DISPLAY_NAMES_SQL = _with(*_SPC_BASE) + f"""
SELECT {_SER},
  CASE WHEN line IN ('1', '2', '3', '8') THEN 'Linia ' || line || ' (Gen2)'
       WHEN line IN ('9', '10') THEN 'Linia ' || line || ' (Gen3)'
       WHEN line = 'HPC UNCOOLED' THEN 'HPC 365 Uncooled'
       WHEN line = 'GM C121' THEN 'GM C121 (Preassembly)' ELSE line END AS line_name,
  CASE WHEN block IS NULL THEN NULL WHEN block = 1 THEN 'Connector' WHEN block = 2 THEN 'Plug'
       ELSE 'Blok ' || block END AS side,
  CASE WHEN line = 'GM C121' THEN 'GM C121 (Preassembly)' || ' | ' || coalesce(wire_type, '') || '  ' || coalesce(cross_section, '')
       ELSE (CASE WHEN line IN ('1', '2', '3', '8') THEN 'Linia ' || line || ' (Gen2)'
                  WHEN line IN ('9', '10') THEN 'Linia ' || line || ' (Gen3)'
                  WHEN line = 'HPC UNCOOLED' THEN 'HPC 365 Uncooled' ELSE line END)
            || ' | ' || (CASE WHEN block = 1 THEN 'Connector' WHEN block = 2 THEN 'Plug' ELSE '' END)
            || ' | ' || coalesce(wire_type, '') || '  ' || coalesce(cross_section, '') END AS title
FROM (SELECT DISTINCT {_SER} FROM points)"""

SUBGROUP_DETAIL_SQL = _with(*_SPC_BASE) + """
SELECT origin, source_id, first_seq, strftime(started_at, '%d.%m.%Y %H:%M') AS time_text,
  strftime(started_at, '%d.%m') || ' #' || coalesce(right(order_id, 4), '') AS label,
  order_id, iso_week, round_even(xbar * 10000, 0) / 10000 AS xbar_4,
  round_even(r * 10000, 0) / 10000 AS r_4, n, lsl, usl
FROM points"""


# ------------------------------------------------------------------ workbooks in cell form

HEADERS_CTE = """probe AS (
  SELECT *, contains(array_to_string(list_transform(cells[1:12], lambda c: coalesce(c, '')), ' '),
                     'Numer zlecenia')
            AND NOT contains(array_to_string(list_transform(cells[1:12], lambda c: coalesce(c, '')), ' '),
                             'Kolumna1') AS p
  FROM sheet_rows),
headers AS (
  SELECT source_id, sheet,
    CAST(CASE WHEN max(CASE WHEN row_seq = 3 AND p THEN 1 ELSE 0 END) = 1 THEN 3
              WHEN max(CASE WHEN row_seq = 2 AND p THEN 1 ELSE 0 END) = 1 THEN 2 ELSE 2 END AS BIGINT)
      AS header_row,
    max(CASE WHEN row_seq IN (2, 3) AND p THEN 1 ELSE 0 END) = 1 AS detected
  FROM probe GROUP BY source_id, sheet)"""

HEADER_ROW_DETECT_SQL = _with(HEADERS_CTE) + "SELECT * FROM headers"


def _binding_select(sheet: str, field: str, fragments) -> str:
    cond = " AND ".join(f"contains(names[i + 1], '{f}')" for f in fragments)
    return (f"SELECT source_id, sheet, '{field}' AS field, "
            f"CAST(list_filter(range(len(names)), lambda i: names[i + 1] IS NOT NULL AND {cond})[1] AS INTEGER) AS position "
            f"FROM header_names WHERE sheet = '{sheet}'")


HEADER_NAMES_CTE = f"""header_names AS (
  SELECT s.source_id, s.sheet,
    list_transform(s.cells, lambda c: trim(regexp_replace(lower(c), '{_WS_CLASS}+', ' ', 'g'))) AS names
  FROM sheet_rows s JOIN headers h
    ON s.source_id = h.source_id AND s.sheet = h.sheet AND s.row_seq = h.header_row)"""

COLUMN_BINDING_SQL = _with(HEADERS_CTE, HEADER_NAMES_CTE) + "\nUNION ALL\n".join(
    _binding_select(sheet, field, frags)
    for sheet, fields in SHEET_FIELD_FRAGMENTS.items() for field, frags in fields.items())


# ------------------------------------------------------------------ uploads and snapshots

LISTING_CTE = """listing AS (
  SELECT DISTINCT source_id, file_name, CAST(uploaded_at AS TIMESTAMP) AS uploaded_at FROM workbooks),
latest AS (
  SELECT file_name, source_id, uploaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, source_id DESC) AS rn
    FROM listing) WHERE rn = 1)"""

LATEST_SNAPSHOT_SOURCES_SQL = _with(LISTING_CTE) + """
SELECT l.file_name, l.source_id, l.uploaded_at,
  (SELECT count(DISTINCT source_id) FROM listing x WHERE x.file_name = l.file_name) AS uploads,
  coalesce((SELECT list_sort(list(DISTINCT source_id)) FROM listing x
            WHERE x.file_name = l.file_name AND x.source_id <> l.source_id), []) AS superseded
FROM latest l"""

LATEST_SNAPSHOT_ACCOUNTING_SQL = _with(TYPED_MAIN_CTE, ACC_ROWS_CTE, LISTING_CTE) + """
SELECT f.file_name, o.* FROM orders o
LEFT JOIN (SELECT source_id, min(file_name) AS file_name FROM listing GROUP BY source_id) f USING (source_id)
LEFT JOIN latest l ON l.file_name = f.file_name
WHERE f.file_name IS NULL OR o.source_id = l.source_id"""

ORDERS_SNAPSHOT_UPSERT_SQL = _with(TYPED_MAIN_CTE, ACC_ROWS_CTE, LISTING_CTE) + """
SELECT file_name, order_id, line, source_id, started_at, contacts, pieces FROM (
  SELECT u.file_name, u.uploaded_at, o.*, row_number() OVER (
    PARTITION BY u.file_name, o.order_id, o.line ORDER BY u.uploaded_at DESC, o.source_id DESC) AS rn
  FROM orders o JOIN (SELECT source_id, min(file_name) AS file_name, min(uploaded_at) AS uploaded_at
                      FROM listing GROUP BY source_id) u USING (source_id))
WHERE rn = 1"""

INCREMENTAL_ACCOUNTING_RESTART_SQL = SAMPLE_ACCOUNTING_ORDERS_SQL


def all_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
