"""Reference SQL (DuckDB) for the queries, over the landed tables as views
named after them.  Each constant is a whole statement, written independently
of the DataFrame code; tests compare the two engines' results.

Shared steps are SQL fragments (common table expressions) composed below.
"""

# launch messages: one per offset, classified, then typed ----------------------
LAUNCH_CTES = r"""
msgs AS (
  SELECT msg_offset, any_value(msg_time) AS msg_time, any_value(value) AS value
  FROM launch_msgs GROUP BY msg_offset
),
chk AS (
  SELECT msg_offset, msg_time, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN value::JSON END AS j
  FROM msgs
),
cls AS (
  SELECT msg_offset, msg_time, value, j,
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
      WHEN json_type(j, '$.mid') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(j, '$.mid') = ''
        THEN 'no_mid'
      WHEN NOT coalesce(json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT', 'HUGEINT')
                        OR (json_type(j, '$.ts') = 'VARCHAR'
                            AND regexp_full_match(json_extract_string(j, '$.ts'), '[0-9]+')), false)
        THEN 'bad_ts'
      WHEN coalesce(TRY_CAST(json_extract_string(j, '$.ts') AS DECIMAL(38, 0))
                    > epoch_ms(msg_time) + 86400000, true)
        THEN 'future_ts'
    END AS reason
  FROM chk
),
valid AS (
  SELECT msg_offset, msg_time,
         json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
         json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ch') AS ch,
         json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.vs') AS vs,
         CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts
  FROM cls WHERE reason IS NULL
),
launches AS (
  SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
  FROM valid
),
first_launch AS (
  SELECT mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour
  FROM launches
  QUALIFY row_number() OVER (
    PARTITION BY mid, log_date
    ORDER BY ts, uid NULLS FIRST, appid NULLS FIRST, area NULLS FIRST, os NULLS FIRST,
             ch NULLS FIRST, type NULLS FIRST, vs NULLS FIRST) = 1
),
dau AS (SELECT log_date, count(*) AS dau FROM first_launch GROUP BY log_date),
dau_hourly AS (SELECT log_date, log_hour, count(*) AS dau FROM first_launch GROUP BY log_date, log_hour),
first_day AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid),
new_devices AS (
  SELECT a.log_date, count(f.mid) AS new_devices
  FROM (SELECT DISTINCT log_date FROM launches) a LEFT JOIN first_day f ON f.d = a.log_date
  GROUP BY a.log_date
)
"""

# change-log records: subscribed row data, one record per changed row ----------
RECORD_CTES = r"""
entries AS (
  SELECT * FROM binlog_entries
  WHERE regexp_full_match(schema_name || '.' || coalesce(table_name, ''), 'mall_db\..*')
    AND entry_type = 'ROWDATA'
),
images AS (
  SELECT e.seq, e.table_name, e.event_type, CAST(u.i - 1 AS INTEGER) AS pos, e.rows[u.i].after AS after
  FROM entries e, LATERAL (SELECT unnest(range(1, len(e.rows) + 1)) AS i) u
  WHERE e.rows IS NOT NULL
),
pairs AS (
  SELECT i.seq, i.pos, p.k AS ord, i.after[p.k].name AS name, i.after[p.k].value AS value
  FROM images i, LATERAL (SELECT unnest(range(1, len(i.after) + 1)) AS k) p
),
last_pairs AS (
  SELECT seq, pos, name, value FROM pairs WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seq, pos, name ORDER BY ord DESC) = 1
),
records AS (
  SELECT i.seq, i.table_name, i.event_type, i.pos,
         coalesce((SELECT map(list(l.name ORDER BY l.name), list(l.value ORDER BY l.name))
                   FROM last_pairs l WHERE l.seq = i.seq AND l.pos = i.pos), MAP {}) AS record
  FROM images i
)
"""

ORDER_FIELDS = ("id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
                "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
                "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no",
                "trade_body")


def _order_field(name: str) -> str:
    expr = f"record['{name}']"
    if name == "total_amount":
        return f"TRY_CAST({expr} AS DECIMAL(18, 2)) AS {name}"
    return f"{expr} AS {name}"


ORDER_CTES = RECORD_CTES + r""",
order_records AS (
  SELECT seq, pos, """ + ", ".join(_order_field(f) for f in ORDER_FIELDS) + r"""
  FROM records WHERE table_name = 'order_info' AND event_type = 'INSERT'
),
parsed_orders AS (
  SELECT *, substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour
  FROM order_records
  WHERE coalesce(length(id), 0) > 0
    AND coalesce(regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)
),
orders AS (
  SELECT * EXCLUDE (seq, pos) FROM parsed_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1
),
gmv AS (
  SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DOUBLE) AS order_amount
  FROM orders GROUP BY create_date
),
gmv_hourly AS (
  SELECT create_date, create_hour, CAST(sum(total_amount) AS DOUBLE) AS order_amount
  FROM orders GROUP BY create_date, create_hour
)
"""

USER_CTES = r""",
users AS (
  SELECT record['id'] AS user_id, record, seq,
         count(*) OVER (PARTITION BY record['id']) AS changes
  FROM records
  WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') AND length(record['id']) > 0
  QUALIFY row_number() OVER (PARTITION BY record['id'] ORDER BY seq DESC, pos DESC) = 1
),
profiles AS (
  SELECT user_id, record['login_name'] AS login_name, record['nick_name'] AS nick_name,
         record['name'] AS name, record['phone_num'] AS phone_num, record['email'] AS email,
         CASE WHEN regexp_full_match(record['user_level'], '[+-]?[0-9]+')
              THEN TRY_CAST(record['user_level'] AS INTEGER) END AS user_level,
         CASE WHEN regexp_full_match(record['birthday'], '\d{4}-\d{2}-\d{2}')
              THEN TRY_CAST(record['birthday'] AS DATE) END AS birthday,
         record['gender'] AS gender, record['create_time'] AS create_time,
         record['operate_time'] AS operate_time, seq AS last_seq, changes
  FROM users
)
"""

SALE_CTES = ORDER_CTES + USER_CTES + r""",
lines AS (
  SELECT record['id'] AS order_detail_id, record['order_id'] AS order_id, record['sku_id'] AS sku_id,
         record['sku_name'] AS sku_name, record['order_price'] AS order_price, record['sku_num'] AS sku_num
  FROM records
  WHERE table_name = 'order_detail' AND event_type = 'INSERT' AND length(record['id']) > 0
  QUALIFY row_number() OVER (PARTITION BY record['id'] ORDER BY seq DESC, pos DESC) = 1
),
sale_detail AS (
  SELECT l.order_detail_id, l.order_id, o.user_id, l.sku_id, p.gender AS user_gender,
         CAST(CASE WHEN p.birthday IS NOT NULL AND TRY_CAST(o.create_date AS DATE) IS NOT NULL THEN
           year(TRY_CAST(o.create_date AS DATE)) - year(p.birthday)
           - CASE WHEN month(TRY_CAST(o.create_date AS DATE)) < month(p.birthday)
                   OR (month(TRY_CAST(o.create_date AS DATE)) = month(p.birthday)
                       AND day(TRY_CAST(o.create_date AS DATE)) < day(p.birthday)) THEN 1 ELSE 0 END
         END AS INTEGER) AS user_age,
         p.user_level, TRY_CAST(l.order_price AS DECIMAL(18, 2)) AS sku_price, l.sku_name,
         CAST(s.tm_id AS VARCHAR) AS sku_tm_id,
         CASE WHEN regexp_full_match(l.sku_num, '[+-]?[0-9]+') THEN TRY_CAST(l.sku_num AS BIGINT) END AS sku_num,
         o.create_date AS dt
  FROM lines l
  JOIN orders o ON o.id = l.order_id
  LEFT JOIN profiles p ON p.user_id = o.user_id
  LEFT JOIN sku_info s ON CAST(s.sku_id AS VARCHAR) = l.sku_id
)
"""

# student search: tokens are Han characters or runs of other letters and digits
SEARCH_CTES = r"""
docs AS (
  SELECT doc_id, sex, favo, class_id, CAST(age AS INTEGER) AS age,
         regexp_extract_all(lower(favo), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS toks
  FROM student_docs
),
q AS (SELECT regexp_extract_all(lower('球,足球'), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+') AS qt),
corpus AS (SELECT * FROM docs WHERE len(toks) > 0),
stats AS (SELECT CAST(count(*) AS DOUBLE) AS n_docs, avg(len(toks)) AS avgdl FROM corpus),
dfreq AS (
  SELECT t AS tok, CAST(count(*) AS DOUBLE) AS n
  FROM (SELECT DISTINCT doc_id, unnest(toks) AS t FROM corpus) GROUP BY t
),
matched AS (
  SELECT d.* FROM docs d, q WHERE len(list_intersect(d.toks, q.qt)) > 0
),
scores AS (
  SELECT m.doc_id,
         round(sum(ln(1 + (s.n_docs - f.n + 0.5) / (f.n + 0.5))
                   * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * len(m.toks) / s.avgdl))), 6) AS score
  FROM matched m
  CROSS JOIN stats s
  CROSS JOIN (SELECT unnest(qt) AS qtok FROM q) qq
  CROSS JOIN LATERAL (SELECT CAST(len(list_filter(m.toks, lambda x: x = qq.qtok)) AS DOUBLE) AS tf) tf
  LEFT JOIN dfreq f ON f.tok = qq.qtok
  WHERE tf.tf > 0
  GROUP BY m.doc_id
),
hits AS (
  SELECT m.doc_id, m.sex, m.favo, m.class_id, m.age, s.score
  FROM matched m JOIN scores s USING (doc_id) WHERE m.sex = '男'
),
buckets AS (
  SELECT class_id AS key, count(*) AS doc_count, CAST(max(age) AS DOUBLE) AS max_age
  FROM hits WHERE class_id IS NOT NULL GROUP BY class_id
)
"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip().rstrip(",") + "\n" + body.strip() + "\n"


# launches ----------------------------------------------------------------------
PARSE_LAUNCHES = _with(LAUNCH_CTES, """
SELECT msg_offset, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM launches""")
LAUNCH_REJECTS = _with(LAUNCH_CTES, "SELECT msg_offset, value, reason FROM cls WHERE reason IS NOT NULL")
FIRST_LAUNCH = _with(LAUNCH_CTES, "SELECT * FROM first_launch")
SEEN_BEFORE_CUTOFF = """
seen AS (SELECT DISTINCT log_date, mid FROM launches WHERE msg_time < TIMESTAMPTZ '2026-03-16 00:00:00+00'),
batch AS (SELECT * FROM launches WHERE msg_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00')"""
DROP_SEEN = _with(LAUNCH_CTES + "," + SEEN_BEFORE_CUTOFF, """
SELECT msg_offset, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = b.log_date AND s.mid = b.mid)""")
RECORD_SEEN = _with(LAUNCH_CTES + "," + SEEN_BEFORE_CUTOFF, """
SELECT log_date, mid FROM seen UNION SELECT log_date, mid FROM batch""")
WRITE_ACTIVE_DEVICES = FIRST_LAUNCH
ACTIVE_DEVICES_BACKFILL = FIRST_LAUNCH
DAU_BY_DAY = _with(LAUNCH_CTES, "SELECT log_date, dau FROM dau")
DAU_HOURLY = _with(LAUNCH_CTES, "SELECT log_date, log_hour, dau FROM dau_hourly")
HOUR_SPINE = """,
filled AS (
  SELECT d.log_date, h.log_hour, coalesce(x.dau, 0) AS dau
  FROM dau d
  CROSS JOIN (SELECT lpad(CAST(range AS VARCHAR), 2, '0') AS log_hour FROM range(24)) h
  LEFT JOIN dau_hourly x ON x.log_date = d.log_date AND x.log_hour = h.log_hour
)"""
FILL_HOURS = _with(LAUNCH_CTES + HOUR_SPINE, "SELECT log_date, log_hour, dau FROM filled")
CUMULATIVE_DAU = _with(LAUNCH_CTES + HOUR_SPINE, """
SELECT log_date, log_hour,
       CAST(sum(dau) OVER (PARTITION BY log_date ORDER BY log_hour
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS dau_so_far
FROM filled""")
LAUNCH_COUNT = _with(LAUNCH_CTES, "SELECT log_date, count(*) AS launches FROM launches GROUP BY log_date")
HOURLY_ACTIVE = _with(LAUNCH_CTES, """
SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM launches GROUP BY log_date, log_hour""")
NEW_DEVICES = _with(LAUNCH_CTES, "SELECT log_date, new_devices FROM new_devices")
DEVICE_FIRST_DAY = _with(LAUNCH_CTES, "SELECT mid, d AS first_day FROM first_day")
DAU_BY_LOCAL_DAY = _with(LAUNCH_CTES, """
SELECT strftime(timezone('Asia/Shanghai', epoch_ms(ts)::TIMESTAMPTZ), '%Y-%m-%d') AS local_date,
       count(DISTINCT mid) AS dau
FROM launches GROUP BY 1""")

# change log --------------------------------------------------------------------
READ_CHANGE_LOG = r"""
SELECT * FROM binlog_entries
WHERE regexp_full_match(schema_name || '.' || coalesce(table_name, ''), 'mall_db\..*')
"""
ROW_CHANGES = "SELECT * FROM binlog_entries WHERE entry_type = 'ROWDATA'\n"
ROUTE_CHANGES = _with(RECORD_CTES, """
SELECT seq, table_name, event_type, 'shop_order' AS topic, rows FROM entries
WHERE table_name = 'order_info' AND event_type = 'INSERT'""")
FLATTEN_AFTER_IMAGES = _with(RECORD_CTES, "SELECT seq, table_name, event_type, pos, record FROM records")
ENCODE_CHANGES = _with(RECORD_CTES, """
SELECT seq, pos, 'shop_order' AS topic, to_json(record)::VARCHAR AS value FROM records
WHERE table_name = 'order_info' AND event_type = 'INSERT'""")
PARSE_ORDERS = _with(ORDER_CTES, "SELECT * FROM parsed_orders")
ORDER_REJECTS = _with(ORDER_CTES, r"""
SELECT seq, pos, id, create_time,
       CASE WHEN coalesce(length(id), 0) = 0 THEN 'no_id' ELSE 'bad_create_time' END AS reason
FROM order_records
WHERE coalesce(length(id), 0) = 0
   OR NOT coalesce(regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'), false)""")
UPSERT_ORDERS = _with(ORDER_CTES, "SELECT * FROM orders")
ORDERS_BACKFILL = UPSERT_ORDERS
USER_PROFILES_LATEST = _with(RECORD_CTES + USER_CTES, "SELECT * FROM profiles")
ORDER_CURRENT_STATE = _with(RECORD_CTES, r"""
SELECT record['id'] AS id, record['order_status'] AS order_status, record['user_id'] AS user_id,
       record['operate_time'] AS operate_time, record['tracking_no'] AS tracking_no,
       TRY_CAST(record['total_amount'] AS DECIMAL(18, 2)) AS total_amount,
       CASE WHEN regexp_full_match(record['create_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN substr(record['create_time'], 1, 10) END AS create_date,
       seq AS last_seq, count(*) OVER (PARTITION BY record['id']) AS changes
FROM records
WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE') AND length(record['id']) > 0
QUALIFY row_number() OVER (PARTITION BY record['id'] ORDER BY seq DESC, pos DESC) = 1""")

# revenue -----------------------------------------------------------------------
GMV_BY_DAY = _with(ORDER_CTES, "SELECT create_date, orders, order_amount FROM gmv")
GMV_HOURLY = _with(ORDER_CTES, "SELECT create_date, create_hour, order_amount FROM gmv_hourly")
PROVINCE_SALES = _with(ORDER_CTES, """
SELECT p.province_id, p.name, count(o.id) AS value, CAST(floor(count(o.id) / 100) AS BIGINT) AS band
FROM province_dim p LEFT JOIN orders o ON o.province_id = CAST(p.province_id AS VARCHAR)
GROUP BY p.province_id, p.name""")
ORDER_REPLAY_AUDIT = _with(ORDER_CTES, """
SELECT r.create_date, count(*) AS records, count(DISTINCT r.id) AS orders,
       count(*) - count(DISTINCT r.id) AS replays,
       CAST(sum(r.total_amount) AS DOUBLE) AS amount_records, any_value(g.order_amount) AS amount_orders
FROM parsed_orders r LEFT JOIN gmv g USING (create_date)
GROUP BY r.create_date""")

# sales -------------------------------------------------------------------------
SALE_DETAIL = _with(SALE_CTES, "SELECT * FROM sale_detail")
SALE_DETAIL_JOB = SALE_DETAIL
DAILY_PURCHASES_JOB = _with(SALE_CTES, """
SELECT d.dt, d.user_id, d.sku_id, any_value(d.user_gender) AS user_gender, any_value(d.user_age) AS user_age,
       any_value(d.user_level) AS user_level, any_value(s.sku_name) AS sku_name,
       any_value(CAST(s.spu_id AS VARCHAR)) AS spu_id, any_value(CAST(s.tm_id AS VARCHAR)) AS sku_tm_id,
       any_value(CAST(s.category3_id AS VARCHAR)) AS sku_category3_id, CAST(sum(d.sku_num) AS BIGINT) AS sku_num,
       count(DISTINCT d.order_id) AS order_count, CAST(sum(d.sku_price * d.sku_num) AS DOUBLE) AS order_amount
FROM sale_detail d LEFT JOIN sku_info s ON CAST(s.sku_id AS VARCHAR) = d.sku_id
GROUP BY d.dt, d.user_id, d.sku_id""")
AGE_BAND_SHARE = _with(SALE_CTES, """
SELECT dt, b.name, count(*) FILTER (WHERE
         (b.name = 'under_20' AND user_age < 20) OR
         (b.name = '20_to_30' AND user_age BETWEEN 20 AND 30) OR
         (b.name = 'over_30' AND user_age > 30)) AS value,
       count(*) AS total,
       100.0 * count(*) FILTER (WHERE
         (b.name = 'under_20' AND user_age < 20) OR
         (b.name = '20_to_30' AND user_age BETWEEN 20 AND 30) OR
         (b.name = 'over_30' AND user_age > 30)) / count(*) AS pct
FROM sale_detail CROSS JOIN (VALUES ('under_20'), ('20_to_30'), ('over_30')) b(name)
GROUP BY dt, b.name""")
GENDER_SHARE = _with(SALE_CTES, """
SELECT dt, g.name, count(*) FILTER (WHERE user_gender = g.code) AS value, count(*) AS total,
       100.0 * count(*) FILTER (WHERE user_gender = g.code) / count(*) AS pct
FROM sale_detail CROSS JOIN (VALUES ('男', 'M'), ('女', 'F')) g(name, code)
GROUP BY dt, g.name""")
SALES_BY_NAME = _with(SALE_CTES, """
SELECT sku_name, CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS num FROM sale_detail
WHERE sku_name IS NOT NULL GROUP BY sku_name""")

# reports -----------------------------------------------------------------------
SERIES_CTES = """,
series AS (
  SELECT 'dau' AS metric, log_date AS day, log_hour AS hour, CAST(dau AS DOUBLE) AS value FROM dau_hourly
  UNION ALL
  SELECT 'order_amount', create_date, create_hour, order_amount FROM gmv_hourly
),
shifted AS (
  SELECT metric, CAST(TRY_CAST(day AS DATE) + 1 AS VARCHAR) AS day, hour, value FROM series
),
comparison AS (
  SELECT coalesce(t.metric, y.metric) AS metric, coalesce(t.day, y.day) AS day,
         coalesce(t.hour, y.hour) AS hour, t.value AS today, y.value AS yesterday
  FROM series t FULL JOIN shifted y ON t.metric = y.metric AND t.day = y.day AND t.hour = y.hour
  WHERE (coalesce(t.metric, y.metric), coalesce(t.day, y.day)) IN (SELECT (metric, day) FROM series)
)"""
HOURLY_COMPARISON = _with(LAUNCH_CTES + "," + ORDER_CTES + SERIES_CTES, "SELECT * FROM comparison")
DAILY_CTES = """,
days AS (SELECT log_date AS day FROM launches UNION SELECT create_date FROM orders),
daily AS (
  SELECT d.day, coalesce(a.dau, 0) AS dau, coalesce(n.new_devices, 0) AS new_devices,
         coalesce(g.orders, 0) AS orders, g.order_amount
  FROM days d LEFT JOIN dau a ON a.log_date = d.day LEFT JOIN new_devices n ON n.log_date = d.day
  LEFT JOIN gmv g ON g.create_date = d.day
)"""
KPI_SUMMARY = _with(LAUNCH_CTES + "," + ORDER_CTES + DAILY_CTES, """
SELECT day, 1 AS pos, 'dau' AS id, '新增日活' AS name, CAST(dau AS DOUBLE) AS value FROM daily
UNION ALL SELECT day, 2, 'new_mid', '新增设备', CAST(new_devices AS DOUBLE) FROM daily
UNION ALL SELECT day, 3, 'order_amount', '新增交易额', order_amount FROM daily""")
METRICS_HISTORY = _with(LAUNCH_CTES + "," + ORDER_CTES + DAILY_CTES + """,
counts AS (SELECT log_date, count(*) AS launches FROM launches GROUP BY log_date)""", """
SELECT d.day, d.dau, d.new_devices, coalesce(c.launches, 0) AS launches, d.orders, d.order_amount
FROM daily d LEFT JOIN counts c ON c.log_date = d.day""")
DAY_OVER_DAY = _with(LAUNCH_CTES + "," + ORDER_CTES + """,
vals AS (
  SELECT 'dau' AS metric, TRY_CAST(log_date AS DATE) AS d, CAST(dau AS DOUBLE) AS value FROM dau
  UNION ALL SELECT 'new_mid', TRY_CAST(log_date AS DATE), CAST(new_devices AS DOUBLE) FROM new_devices
  UNION ALL SELECT 'order_amount', TRY_CAST(create_date AS DATE), order_amount FROM gmv
),
bounds AS (SELECT metric, min(d) AS lo, max(d) AS hi FROM vals WHERE d IS NOT NULL GROUP BY metric),
spine AS (
  SELECT metric, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
),
filled AS (
  SELECT s.metric, s.d,
         CASE WHEN s.metric IN ('dau', 'new_mid') THEN coalesce(v.value, 0) ELSE v.value END AS value
  FROM spine s LEFT JOIN vals v ON v.metric = s.metric AND v.d = s.d
)""", """
SELECT f.metric, CAST(f.d AS VARCHAR) AS day, f.value, p.value AS prev,
       CASE WHEN p.value <> 0 THEN 100 * (f.value - p.value) / p.value END AS pct
FROM filled f LEFT JOIN filled p ON p.metric = f.metric AND p.d = f.d - 1""")

# search ------------------------------------------------------------------------
ORDER_ATTRIBUTION = _with(LAUNCH_CTES + "," + ORDER_CTES, """
SELECT o.id, o.user_id, o.create_date, o.total_amount, l.mid, l.ch, l.area, l.os, l.vs, l.ts AS launch_ts
FROM orders o LEFT JOIN launches l
  ON l.uid = o.user_id AND o.user_id <> '' AND l.ts <= epoch_ms(TRY_CAST(o.create_time AS TIMESTAMP))
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY l.ts DESC NULLS LAST, l.msg_offset DESC NULLS LAST) = 1""")
PAYMENT_RECONCILIATION = _with(ORDER_CTES + """,
payments AS (
  SELECT record['order_id'] AS order_id, TRY_CAST(record['total_amount'] AS DECIMAL(18, 2)) AS amount
  FROM records
  WHERE table_name = 'payment_info' AND event_type = 'INSERT' AND length(record['id']) > 0
    AND length(record['order_id']) > 0
  QUALIFY row_number() OVER (PARTITION BY record['id'] ORDER BY seq DESC, pos DESC) = 1
),
paid AS (SELECT order_id, count(*) AS payments, sum(amount) AS amount FROM payments GROUP BY order_id)
""", """
SELECT coalesce(o.id, p.order_id) AS order_id, o.create_date, CAST(o.total_amount AS DOUBLE) AS order_amount,
       coalesce(p.payments, 0) AS payments, CAST(p.amount AS DOUBLE) AS paid_amount
FROM orders o FULL JOIN paid p ON p.order_id = o.id""")
CHANNEL_REPORT = f"""
WITH active AS ({FIRST_LAUNCH}), sold AS ({ORDER_ATTRIBUTION}), paid AS ({PAYMENT_RECONCILIATION}),
both_sides AS (
  SELECT log_date AS day, ch, 1 AS dau, CAST(log_date = min(log_date) OVER (PARTITION BY mid) AS INTEGER) AS fresh,
         0 AS orders, NULL::DECIMAL(18, 2) AS amount, 0 AS paid FROM active
  UNION ALL
  SELECT s.create_date, ch, 0, 0, 1, total_amount, CAST(p.payments > 0 AS INTEGER)
  FROM sold s JOIN paid p ON p.order_id = s.id
)
SELECT day, ch, CAST(sum(dau) AS BIGINT) AS dau, CAST(sum(fresh) AS BIGINT) AS new_devices,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(amount) AS DOUBLE) AS order_amount,
       CAST(sum(paid) AS BIGINT) AS paid_orders
FROM both_sides GROUP BY day, ch"""
ORDER_BACKLOG = _with(RECORD_CTES + """,
states AS (
  SELECT record['id'] AS id, r.seq, pos, record['order_status'] AS order_status,
         TRY_CAST(record['total_amount'] AS DECIMAL(18, 2)) AS amount,
         strftime(b.execute_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS day
  FROM records r JOIN binlog_entries b USING (seq)
  WHERE r.table_name = 'order_info' AND r.event_type IN ('INSERT', 'UPDATE') AND length(record['id']) > 0
),
ends AS (
  SELECT d.day, s.id, s.order_status, s.amount FROM (SELECT DISTINCT day FROM states) d JOIN states s ON s.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, s.id ORDER BY s.seq DESC, s.pos DESC) = 1
)""", """
SELECT day, order_status, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS order_amount
FROM ends GROUP BY day, order_status""")
BUYER_HISTORY_JOB = _with(RECORD_CTES + r""",
profiles AS (
  SELECT record['id'] AS user_id, r.seq, pos, b.execute_time AS valid_from, record['gender'] AS gender,
         CASE WHEN regexp_full_match(record['user_level'], '[+-]?[0-9]+') THEN TRY_CAST(record['user_level'] AS INTEGER) END
           AS user_level,
         CASE WHEN regexp_full_match(record['birthday'], '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(record['birthday'] AS DATE) END
           AS birthday
  FROM records r JOIN binlog_entries b USING (seq)
  WHERE r.table_name = 'user_info' AND r.event_type IN ('INSERT', 'UPDATE') AND length(record['id']) > 0
),
begins AS (
  SELECT * FROM profiles WINDOW w AS (PARTITION BY user_id ORDER BY seq, pos)
  QUALIFY lag(seq) OVER w IS NULL OR lag((user_level, birthday, gender)) OVER w IS DISTINCT FROM (user_level, birthday, gender)
)""", """
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, user_level, birthday, gender, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM begins WINDOW w AS (PARTITION BY user_id ORDER BY seq, pos)""")
BOUGHT_TOGETHER = _with(SALE_CTES + """,
held AS (SELECT DISTINCT order_id, sku_id FROM sale_detail WHERE length(sku_id) > 0),
per_sku AS (SELECT sku_id, count(*) AS sku_orders FROM held GROUP BY sku_id),
together AS (
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id GROUP BY ALL
)""", """
SELECT sku_id, other_sku_id, orders, sku_orders, 100.0::DOUBLE * orders / sku_orders AS pct,
       CAST(row_number() OVER (PARTITION BY sku_id ORDER BY orders DESC, other_sku_id) AS INTEGER) AS rank
FROM together JOIN per_sku USING (sku_id)""")
SCAN_DOCUMENTS = """
SELECT 'student' AS collection, '_doc' AS doc_type, doc_id, sex, favo, class_id, CAST(age AS INTEGER) AS age
FROM student_docs
"""
TERM_FILTER = "SELECT doc_id, sex, favo, class_id, CAST(age AS INTEGER) AS age FROM student_docs WHERE sex = '男'\n"
TEXT_MATCH = _with(SEARCH_CTES, "SELECT doc_id, sex, favo, class_id, age FROM matched")
RELEVANCE_SCORE = _with(SEARCH_CTES, "SELECT doc_id, score FROM scores")
BOOL_SEARCH = _with(SEARCH_CTES, "SELECT * FROM hits")
HIT_COUNT = _with(SEARCH_CTES, "SELECT count(*) AS total FROM hits")
TERMS_FACET = _with(SEARCH_CTES, "SELECT key, doc_count FROM buckets")
TERMS_FACET_MAX = _with(SEARCH_CTES, "SELECT key, doc_count, max_age FROM buckets")
SEARCH_PAGE = _with(SEARCH_CTES, """
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, sex, favo, class_id,
       age, score
FROM hits ORDER BY score DESC, doc_id LIMIT 2""")
TOP_TERMS = _with(SEARCH_CTES, """
SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, key) AS INTEGER) AS rank, key, doc_count, max_age
FROM buckets ORDER BY doc_count DESC, key LIMIT 10""")
MOVIE_BULK_LOAD = """
SELECT doc_id, id, name FROM movie_writes
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY write_id DESC) = 1
"""
