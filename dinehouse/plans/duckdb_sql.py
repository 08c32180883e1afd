"""The warehouse's results stated as DuckDB SQL, used to check the Spark jobs.

Each ``*_SQL`` constant computes one job's output for the default business
days (bootstrap ``2025-03-30``, business day ``2025-04-13``) over views
named after the input tables (``change_feed`` and the ``*_snap`` tables).
They are written from the definitions of the tables, independently of the
Spark code: JSON is parsed with DuckDB's own functions and money is rounded
with integer arithmetic on HUGEINT.
"""

from __future__ import annotations

B = "DATE '2025-03-30'"
D = "DATE '2025-04-13'"
TABLES = "('customer', 'order_info', 'order_detail', 'order_status_log', 'payment')"


def _s(field: str) -> str:
    return f"json_extract_string(body, '$.data.{field}')"


def _money(field: str) -> str:
    return f"CAST({_s(field)} AS DECIMAL(16,2))"


# Landed records: one row per distinct (partition, offset) whose body is a JSON
# object with a known table name and an integer ts; dt is the UTC+8 day of ts.
LANDED = f"""
rec AS (
  SELECT DISTINCT topic_partition, topic_offset, body FROM change_feed
),
ok AS (
  SELECT topic_partition, topic_offset, body FROM rec
  WHERE (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.table') END) = 'VARCHAR'
    AND (CASE WHEN json_valid(body) THEN json_extract_string(body, '$.table') END) IN {TABLES}
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.ts') END) IN ('BIGINT', 'UBIGINT')
),
ev AS (
  SELECT topic_partition, topic_offset, body,
         json_extract_string(body, '$.table') AS tbl,
         json_extract_string(body, '$.type') AS typ,
         CAST(json_extract(body, '$.ts') AS BIGINT) AS ts,
         CAST(json_extract(body, '$.xid') AS BIGINT) AS xid,
         DATE '1970-01-01' + CAST(floor((CAST(json_extract(body, '$.ts') AS BIGINT) + 28800) / 86400) AS INTEGER) AS dt
  FROM ok
),
lines AS (
  SELECT typ, dt, ts, xid, {_s('id')} AS id, {_s('create_time')} AS create_time,
         {_money('amount')} AS amount, CAST({_s('sku_num')} AS INTEGER) AS sku_num,
         {_s('customer_id')} AS customer_id, {_s('order_info_id')} AS order_info_id,
         {_s('product_group_id')} AS product_group_id, {_s('product_sku_id')} AS product_sku_id,
         {_s('shop_id')} AS shop_id
  FROM ev WHERE tbl = 'order_detail'
),
headers AS (
  SELECT typ, dt, ts, xid, {_s('id')} AS id, {_s('update_time')} AS update_time,
         {_money('original_amount')} AS original_amount, {_money('reduce_amount')} AS reduce_amount,
         {_money('actual_amount')} AS actual_amount, {_s('promotion_id')} AS promotion_id,
         {_s('status')} AS status, CAST({_s('rating')} AS TINYINT) AS rating
  FROM ev WHERE tbl = 'order_info'
),
slog AS (
  SELECT typ, dt, {_s('order_info_id')} AS order_info_id, {_s('status')} AS status,
         {_s('create_time')} AS create_time
  FROM ev WHERE tbl = 'order_status_log'
)"""


def _split(total: str) -> str:
    """total x l.amount / h.original_amount, half up to cents, via integers."""
    n = f"(CAST({total} * 100 AS HUGEINT) * CAST(l.amount * 100 AS HUGEINT))"
    d = "CAST(h.original_amount * 100 AS HUGEINT)"
    return (
        f"CAST(CASE WHEN {d} > 0 AND {n} >= 0 THEN "
        f"CAST(((2 * {n} + {d}) // (2 * {d})) AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(16,2))"
    )


def _fact_cols(name: str, time: str, dt: str, rating: bool = False) -> str:
    r = "CAST(h.rating AS TINYINT) AS rating, " if rating else ""
    return (
        f"l.id, CAST({time} AS TIMESTAMP) AS {name}_time, CAST(CAST({time} AS TIMESTAMP) AS DATE) AS {name}_date, "
        f"l.amount AS split_original_amount, {_split('h.reduce_amount')} AS split_reduce_amount, "
        f"{_split('h.actual_amount')} AS split_actual_amount, {r}l.sku_num, l.customer_id, "
        f"l.order_info_id, l.product_group_id, l.product_sku_id, l.shop_id, h.promotion_id, {dt} AS dt"
    )


ORDER_INIT_BODY = f"""
SELECT {_fact_cols('order', 'l.create_time', 'CAST(CAST(l.create_time AS TIMESTAMP) AS DATE)')}
FROM lines l
LEFT JOIN (SELECT * FROM headers WHERE typ = 'bootstrap-insert' AND dt = {B}) h
  ON l.order_info_id = h.id
WHERE l.typ = 'bootstrap-insert' AND l.dt = {B}"""


def _order_daily(day_filter: str) -> str:
    return f"""
SELECT {_fact_cols('order', 'l.create_time', 'l.dt')}
FROM lines l
LEFT JOIN (SELECT * FROM headers WHERE typ = 'insert') h
  ON l.order_info_id = h.id AND h.dt = l.dt
WHERE l.typ = 'insert' AND {day_filter}"""


def _status_init(name: str, gate: str, status: str, rating: bool = False) -> str:
    return f"""
SELECT {_fact_cols(name, 's.create_time', 'CAST(CAST(s.create_time AS TIMESTAMP) AS DATE)', rating)}
FROM lines l
JOIN headers h ON l.order_info_id = h.id
JOIN slog s ON l.order_info_id = s.order_info_id
WHERE l.typ = 'bootstrap-insert' AND l.dt = {B}
  AND h.typ = 'bootstrap-insert' AND h.dt = {B} AND ({gate})
  AND s.typ = 'bootstrap-insert' AND s.dt = {B} AND s.status = '{status}'"""


def _status_daily(name: str, status: str, k: int, day_filter: str, rating: bool = False) -> str:
    return f"""
SELECT {_fact_cols(name, 'h.update_time', 'h.dt', rating)}
FROM headers h
JOIN lines l ON l.order_info_id = h.id
WHERE h.typ = 'update' AND h.status = '{status}' AND {day_filter}
  AND l.typ IN ('insert', 'bootstrap-insert')
  AND l.dt BETWEEN h.dt - {k} AND h.dt
  AND CAST(CAST(l.create_time AS TIMESTAMP) AS DATE) BETWEEN h.dt - {k} AND h.dt"""


_PAY_GATE = "h.status IS NOT NULL AND h.status <> '1'"
_REFUND_GATE = "h.status IN ('4', '5', '6')"
_REFUND_PAY_GATE = "h.status IN ('4', '6')"

FACTS = f"""
order_fact AS (
  {ORDER_INIT_BODY}
  UNION ALL
  {_order_daily(f"l.dt BETWEEN {B} + 1 AND {D}")}
),
pay_fact AS (
  {_status_init('pay_suc', _PAY_GATE, '2')}
  UNION ALL
  {_status_daily('pay_suc', '2', 1, f"h.dt BETWEEN {B} + 1 AND {D}")}
),
refund_pay_fact AS (
  {_status_init('refund_pay_suc', _REFUND_PAY_GATE, '6')}
  UNION ALL
  {_status_daily('refund_pay_suc', '6', 1, f"h.dt BETWEEN {B} + 1 AND {D}")}
),
comment_fact AS (
  {_status_init('comment', _REFUND_GATE, '4', True)}
  UNION ALL
  {_status_daily('comment', '4', 3, f"h.dt BETWEEN {B} + 1 AND {D}", True)}
)"""

ORDER_DETAIL_FACT_INIT_SQL = f"WITH {LANDED} {ORDER_INIT_BODY}"
ORDER_DETAIL_FACT_DAILY_SQL = f"WITH {LANDED} {_order_daily(f'l.dt = {D}')}"
PAY_SUC_FACT_INIT_SQL = f"WITH {LANDED} {_status_init('pay_suc', _PAY_GATE, '2')}"
PAY_SUC_FACT_DAILY_SQL = f"WITH {LANDED} {_status_daily('pay_suc', '2', 1, f'h.dt = {D}')}"
REFUND_FACT_INIT_SQL = f"WITH {LANDED} {_status_init('refund', _REFUND_GATE, '5')}"
REFUND_FACT_DAILY_SQL = f"WITH {LANDED} {_status_daily('refund', '5', 1, f'h.dt = {D}')}"
REFUND_PAY_FACT_INIT_SQL = f"WITH {LANDED} {_status_init('refund_pay_suc', _REFUND_PAY_GATE, '6')}"
REFUND_PAY_FACT_DAILY_SQL = (
    f"WITH {LANDED} {_status_daily('refund_pay_suc', '6', 1, f'h.dt = {D}')}"
)
COMMENT_FACT_INIT_SQL = f"WITH {LANDED} {_status_init('comment', _REFUND_GATE, '4', True)}"
COMMENT_FACT_DAILY_SQL = f"WITH {LANDED} {_status_daily('comment', '4', 3, f'h.dt = {D}', True)}"

# Labels of every snapshot day, keyed by (dt, id).
LABELS = """
shop_lab AS (
  SELECT s.dt, s.id AS shop_id, md5(s.name) AS shop_name, s.type AS shop_type,
         c.id AS city_id, c.name AS city_name, p.id AS province_id, p.name AS province_name
  FROM shop_snap s
  LEFT JOIN region_snap c ON c.dt = s.dt AND c.id = s.region_id AND c.level = '2'
  LEFT JOIN region_snap p ON p.dt = s.dt AND p.id = c.superior_region AND p.level = '1'
),
promo_lab AS (
  SELECT dt, CAST(id AS VARCHAR) AS promotion_id, company_share, name AS promotion_name,
         reduce_amount AS promotion_reduce_amount, threshold_amount AS promotion_threshold_amount
  FROM promotion_snap
),
sku_lab AS (
  SELECT s.dt, s.id AS product_sku_id, s.name AS product_sku_name, s.price AS product_sku_price,
         s.product_spu_id, d.description AS product_spu_description, d.name AS product_spu_name,
         s.product_category_id, c.description AS product_category_description,
         c.name AS product_category_name
  FROM sku_snap s
  LEFT JOIN dish_snap d ON d.dt = s.dt AND d.id = s.product_spu_id
  LEFT JOIN category_snap c ON c.dt = s.dt AND c.id = s.product_category_id
),
combo_lab AS (
  SELECT c.dt, c.id AS product_group_id, c.name AS product_group_name,
         c.original_price AS product_group_original_price, c.price AS product_group_price,
         coalesce(list_sort(list_distinct(list(m.product_sku_id)
                  FILTER (WHERE m.product_sku_id IS NOT NULL))), []) AS product_group_sku_ids
  FROM combo_snap c LEFT JOIN combo_sku_snap m ON m.dt = c.dt AND m.product_group_id = c.id
  GROUP BY ALL
)"""

SHOP_COLS = "shop_id, shop_name, shop_type, city_id, city_name, province_id, province_name"
SKU_COLS = (
    "product_sku_id, product_sku_name, product_sku_price, product_spu_id, product_spu_description, "
    "product_spu_name, product_category_id, product_category_description, product_category_name"
)
COMBO_COLS = (
    "product_group_id, product_group_name, product_group_original_price, product_group_price, "
    "product_group_sku_ids"
)
PROMO_COLS = (
    "promotion_id, company_share, promotion_name, promotion_reduce_amount, promotion_threshold_amount"
)


def _lab(alias: str, key: str) -> str:
    return f"{alias}.dt = greatest(a.dt, {B}) AND {alias}.{key} = a.{key}"


DAILY = f"""
shop_order_1d AS (
  SELECT a.dt, a.shop_id, l.shop_name, l.shop_type, l.city_id, l.city_name, l.province_id,
         l.province_name, a.order_amount, a.order_count, a.order_user_count,
         a.order_reduce_amount, a.order_reduce_count
  FROM (
    SELECT dt, shop_id, CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS order_amount,
           count(DISTINCT order_info_id) AS order_count,
           count(DISTINCT customer_id) AS order_user_count,
           CAST(sum(split_reduce_amount) AS DECIMAL(16,2)) AS order_reduce_amount,
           count(DISTINCT order_info_id) FILTER (WHERE promotion_id IS NOT NULL) AS order_reduce_count
    FROM order_fact WHERE dt <= {D} GROUP BY dt, shop_id
  ) a LEFT JOIN shop_lab l ON {_lab('l', 'shop_id')}
),
shop_pay_suc_1d AS (
  SELECT a.dt, a.shop_id, l.shop_name, l.shop_type, l.city_id, l.city_name, l.province_id,
         l.province_name, a.pay_suc_amount, a.reduce_shop_share_amount, a.reduce_company_share_amount
  FROM (
    SELECT f.dt, f.shop_id, CAST(sum(f.split_actual_amount) AS DECIMAL(16,2)) AS pay_suc_amount,
           CAST(sum(f.split_reduce_amount * (1 - coalesce(p.company_share, 0))) AS DECIMAL(16,2))
             AS reduce_shop_share_amount,
           CAST(sum(f.split_reduce_amount * coalesce(p.company_share, 0)) AS DECIMAL(16,2))
             AS reduce_company_share_amount
    FROM pay_fact f
    LEFT JOIN promo_lab p ON p.dt = greatest(f.dt, {B}) AND p.promotion_id = f.promotion_id
    WHERE f.dt <= {D} GROUP BY f.dt, f.shop_id
  ) a LEFT JOIN shop_lab l ON {_lab('l', 'shop_id')}
),
shop_refund_pay_suc_1d AS (
  SELECT a.dt, a.shop_id, l.shop_name, l.shop_type, l.city_id, l.city_name, l.province_id,
         l.province_name, a.refund_pay_suc_amount
  FROM (
    SELECT dt, shop_id, CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS refund_pay_suc_amount
    FROM refund_pay_fact WHERE dt <= {D} GROUP BY dt, shop_id
  ) a LEFT JOIN shop_lab l ON {_lab('l', 'shop_id')}
),
promotion_order_1d AS (
  SELECT a.dt, a.promotion_id, l.company_share, l.promotion_name, l.promotion_reduce_amount,
         l.promotion_threshold_amount, a.total_reduce_amount, a.total_activity_order_count,
         a.total_activity_user_count
  FROM (
    SELECT dt, promotion_id, CAST(sum(split_reduce_amount) AS DECIMAL(16,2)) AS total_reduce_amount,
           count(DISTINCT order_info_id) AS total_activity_order_count,
           count(DISTINCT customer_id) AS total_activity_user_count
    FROM order_fact WHERE dt <= {D} AND promotion_id IS NOT NULL GROUP BY dt, promotion_id
  ) a LEFT JOIN promo_lab l ON {_lab('l', 'promotion_id')}
),
sku_order_1d AS (
  SELECT a.dt, a.product_sku_id, l.product_sku_name, l.product_sku_price, l.product_spu_id,
         l.product_spu_description, l.product_spu_name, l.product_category_id,
         l.product_category_description, l.product_category_name,
         a.order_amount, a.order_user_count, a.order_reduce_count, a.order_reduce_amount
  FROM (
    SELECT dt, product_sku_id, CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS order_amount,
           count(DISTINCT customer_id) AS order_user_count,
           count(DISTINCT order_info_id) FILTER (WHERE promotion_id IS NOT NULL) AS order_reduce_count,
           CAST(sum(split_reduce_amount) AS DECIMAL(16,2)) AS order_reduce_amount
    FROM order_fact WHERE dt <= {D} AND product_sku_id IS NOT NULL GROUP BY dt, product_sku_id
  ) a LEFT JOIN sku_lab l ON {_lab('l', 'product_sku_id')}
),
combo_order_1d AS (
  SELECT a.dt, a.product_group_id, l.product_group_name, l.product_group_original_price,
         l.product_group_price, l.product_group_sku_ids, a.order_amount, a.order_user_count,
         a.order_reduce_amount
  FROM (
    SELECT dt, product_group_id, CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS order_amount,
           count(DISTINCT customer_id) AS order_user_count,
           CAST(sum(split_reduce_amount) AS DECIMAL(16,2)) AS order_reduce_amount
    FROM order_fact WHERE dt <= {D} AND product_group_id IS NOT NULL GROUP BY dt, product_group_id
  ) a LEFT JOIN combo_lab l ON {_lab('l', 'product_group_id')}
),
spu_comment_1d AS (
  SELECT f.dt, l.product_spu_id, l.product_spu_description, l.product_spu_name,
         count(DISTINCT f.order_info_id) AS comment_count,
         count(DISTINCT f.order_info_id) FILTER (WHERE f.rating = 5) AS good_comment_count
  FROM comment_fact f
  LEFT JOIN sku_lab l ON l.dt = greatest(f.dt, {B}) AND l.product_sku_id = f.product_sku_id
  WHERE f.dt <= {D} AND f.product_sku_id IS NOT NULL
  GROUP BY f.dt, l.product_spu_id, l.product_spu_description, l.product_spu_name
),
combo_comment_1d AS (
  SELECT a.dt, a.product_group_id, l.product_group_name, l.product_group_original_price,
         l.product_group_price, l.product_group_sku_ids, a.comment_count, a.good_comment_count,
         a.total_comment_rating
  FROM (
    SELECT dt, product_group_id, count(*) AS comment_count,
           count(DISTINCT order_info_id) FILTER (WHERE rating = 5) AS good_comment_count,
           CAST(sum(rating) AS BIGINT) AS total_comment_rating
    FROM comment_fact WHERE dt <= {D} AND product_group_id IS NOT NULL GROUP BY dt, product_group_id
  ) a LEFT JOIN combo_lab l ON {_lab('l', 'product_group_id')}
),
shop_comment_1d AS (
  SELECT a.dt, a.shop_id, l.shop_name, l.shop_type, a.comment_count, a.good_comment_count
  FROM (
    SELECT dt, shop_id, count(DISTINCT order_info_id) AS comment_count,
           count(DISTINCT order_info_id) FILTER (WHERE rating = 5) AS good_comment_count
    FROM comment_fact WHERE dt <= {D} GROUP BY dt, shop_id
  ) a LEFT JOIN shop_lab l ON {_lab('l', 'shop_id')}
)"""

_ALL = f"WITH {LANDED}, {FACTS}, {LABELS}, {DAILY}"


def _daily_query(name: str) -> str:
    return f"{_ALL} SELECT * FROM {name}"


SHOP_ORDER_1D_SQL = _daily_query("shop_order_1d")
SHOP_PAY_SUC_1D_SQL = _daily_query("shop_pay_suc_1d")
SHOP_REFUND_PAY_SUC_1D_SQL = _daily_query("shop_refund_pay_suc_1d")
PROMOTION_ORDER_1D_SQL = _daily_query("promotion_order_1d")
SKU_ORDER_1D_SQL = _daily_query("sku_order_1d")
COMBO_ORDER_1D_SQL = _daily_query("combo_order_1d")
SPU_COMMENT_1D_SQL = _daily_query("spu_comment_1d")
COMBO_COMMENT_1D_SQL = _daily_query("combo_comment_1d")
SHOP_COMMENT_1D_SQL = _daily_query("shop_comment_1d")


# Trailing windows: each daily row is copied into every window (7, 30) holding it.
def _nd(
    daily: str,
    keys: str,
    sums: list[str],
    recount: tuple[str, str, str, str] | None = None,
    order: list[str] | None = None,
) -> str:
    sum_sql = ", ".join(
        f"CAST(sum({c}) AS DECIMAL(16,2)) AS {c}" if c.endswith("amount") else f"sum({c}) AS {c}"
        for c in sums
    )
    base = f"""
    SELECT {D} AS dt, CAST(w.n AS TINYINT) AS recent_days, {keys}, {sum_sql}
    FROM {daily}, (VALUES (7), (30)) w(n)
    WHERE {daily}.dt BETWEEN {D} - (w.n - 1) AND {D}
    GROUP BY w.n, {keys}"""
    if recount is None:
        return base
    lines, key, where, alias = recount
    out = ", ".join(f"c.{c}" if c == alias else f"s.{c}" for c in order)
    skeys = ", ".join(f"s.{k.strip()}" for k in keys.split(","))
    return f"""
    SELECT s.dt, s.recent_days, {skeys}, {out} FROM ({base}) s
    LEFT JOIN (
      SELECT CAST(w.n AS TINYINT) AS recent_days, {key}, count(DISTINCT customer_id) AS {alias}
      FROM {lines}, (VALUES (7), (30)) w(n)
      WHERE {lines}.dt BETWEEN {D} - (w.n - 1) AND {D} AND {where}
      GROUP BY w.n, {key}
    ) c ON c.recent_days = s.recent_days AND c.{key} = s.{key}"""


TRAILING = f"""
shop_order_nd AS ({_nd('shop_order_1d', SHOP_COLS, ['order_amount', 'order_count', 'order_reduce_amount', 'order_reduce_count'], ('order_fact', 'shop_id', 'true', 'order_user_count'), ['order_amount', 'order_count', 'order_user_count', 'order_reduce_amount', 'order_reduce_count'])}),
shop_pay_suc_nd AS ({_nd('shop_pay_suc_1d', SHOP_COLS, ['pay_suc_amount', 'reduce_shop_share_amount', 'reduce_company_share_amount'])}),
shop_refund_pay_suc_nd AS ({_nd('shop_refund_pay_suc_1d', SHOP_COLS, ['refund_pay_suc_amount'])}),
promotion_order_nd AS ({_nd('promotion_order_1d', PROMO_COLS, ['total_reduce_amount', 'total_activity_order_count'], ('order_fact', 'promotion_id', 'promotion_id IS NOT NULL', 'total_activity_user_count'), ['total_reduce_amount', 'total_activity_order_count', 'total_activity_user_count'])}),
sku_order_nd AS ({_nd('sku_order_1d', SKU_COLS, ['order_amount', 'order_reduce_count', 'order_reduce_amount'], ('order_fact', 'product_sku_id', 'product_sku_id IS NOT NULL', 'order_user_count'), ['order_amount', 'order_user_count', 'order_reduce_count', 'order_reduce_amount'])}),
combo_order_nd AS ({_nd('combo_order_1d', COMBO_COLS, ['order_amount', 'order_reduce_amount'], ('order_fact', 'product_group_id', 'product_group_id IS NOT NULL', 'order_user_count'), ['order_amount', 'order_user_count', 'order_reduce_amount'])}),
spu_comment_nd AS ({_nd('spu_comment_1d', 'product_spu_id, product_spu_description, product_spu_name', ['comment_count', 'good_comment_count'])}),
combo_comment_nd AS ({_nd('combo_comment_1d', COMBO_COLS, ['comment_count', 'good_comment_count', 'total_comment_rating'])}),
shop_comment_nd AS ({_nd('shop_comment_1d', 'shop_id, shop_name, shop_type', ['comment_count', 'good_comment_count'])})"""

_ALL_ND = f"{_ALL}, {TRAILING}"


def _nd_query(name: str) -> str:
    return f"{_ALL_ND} SELECT * FROM {name}"


SHOP_ORDER_ND_SQL = _nd_query("shop_order_nd")
SHOP_PAY_SUC_ND_SQL = _nd_query("shop_pay_suc_nd")
SHOP_REFUND_PAY_SUC_ND_SQL = _nd_query("shop_refund_pay_suc_nd")
PROMOTION_ORDER_ND_SQL = _nd_query("promotion_order_nd")
SKU_ORDER_ND_SQL = _nd_query("sku_order_nd")
COMBO_ORDER_ND_SQL = _nd_query("combo_order_nd")
SPU_COMMENT_ND_SQL = _nd_query("spu_comment_nd")
COMBO_COMMENT_ND_SQL = _nd_query("combo_comment_nd")
SHOP_COMMENT_ND_SQL = _nd_query("shop_comment_nd")


def _half_up(num: str, den: str) -> str:
    """num / den for non-negative integers, half up to two places."""
    return (
        f"CAST(CASE WHEN {den} > 0 THEN CAST((200 * CAST({num} AS HUGEINT) + {den}) // (2 * {den}) "
        f"AS DECIMAL(38,0)) * 0.01 END AS DECIMAL(16,2))"
    )


def _win(daily: str, trailing: str) -> str:
    return (
        f"(SELECT CAST(1 AS TINYINT) AS recent_days, * EXCLUDE (dt) FROM {daily} WHERE dt = {D} "
        f"UNION ALL BY NAME SELECT * EXCLUDE (dt) FROM {trailing})"
    )


WINDOWED = f"""
w_order AS {_win('shop_order_1d', 'shop_order_nd')},
w_pay AS {_win('shop_pay_suc_1d', 'shop_pay_suc_nd')},
w_refund AS {_win('shop_refund_pay_suc_1d', 'shop_refund_pay_suc_nd')},
w_promo AS {_win('promotion_order_1d', 'promotion_order_nd')},
w_sku AS {_win('sku_order_1d', 'sku_order_nd')},
w_combo AS {_win('combo_order_1d', 'combo_order_nd')},
w_spu_comment AS {_win('spu_comment_1d', 'spu_comment_nd')},
w_combo_comment AS {_win('combo_comment_1d', 'combo_comment_nd')},
w_shop_comment AS {_win('shop_comment_1d', 'shop_comment_nd')},
windows(n) AS (VALUES (1), (7), (30)),
lines_placed AS (
  SELECT f.dt, f.customer_id, s.type AS shop_type, s.region_id AS city_id,
         r.superior_region AS province_id
  FROM order_fact f
  LEFT JOIN shop_snap s ON s.dt = {D} AND s.id = f.shop_id
  LEFT JOIN region_snap r ON r.dt = {D} AND r.id = s.region_id
),
sku_lines AS (
  SELECT f.dt, f.customer_id, l.product_spu_id, l.product_category_id
  FROM order_fact f
  LEFT JOIN sku_lab l ON l.dt = {D} AND l.product_sku_id = f.product_sku_id
  WHERE f.product_sku_id IS NOT NULL
)"""

_ALL_R = f"{_ALL_ND}, {WINDOWED}"


def _users(source: str, key: str) -> str:
    return f"""(
      SELECT CAST(w.n AS TINYINT) AS recent_days, {key}, count(DISTINCT customer_id) AS users
      FROM {source}, windows w
      WHERE {source}.dt BETWEEN {D} - (w.n - 1) AND {D}
      GROUP BY w.n, {key})"""


def _trade_by(group: list[str], user_key: str | None) -> str:
    g = ", ".join(group)
    on_op = " AND ".join(f"o.{c} = p.{c}" for c in ["recent_days", *group])
    on_r = " AND ".join(f"x.{c} = r.{c}" for c in ["recent_days", *group])
    merged = ", ".join(f"coalesce(o.{c}, p.{c}) AS {c}" for c in ["recent_days", *group])
    user_col = "max(order_user_count)" if user_key is None else "NULL"
    users = ""
    user_sel = "coalesce(x.ou, 0)"
    if user_key is not None:
        users = (
            f"LEFT JOIN {_users('lines_placed', user_key)} u "
            f"ON u.recent_days = x.recent_days AND u.{user_key} = x.{user_key}"
        )
        user_sel = "u.users"
    return f"""
    SELECT {D} AS dt, x.recent_days, {", ".join("x." + c for c in group)}, x.oa AS order_amount,
           x.oc AS order_count, {user_sel} AS order_user_count, x.pa AS pay_suc_amount,
           coalesce(r.ra, 0) AS refund_pay_suc_amount
    FROM (
      SELECT {merged}, coalesce(o.oa, 0) AS oa, coalesce(o.oc, 0) AS oc, o.ou, coalesce(p.pa, 0) AS pa
      FROM (SELECT recent_days, {g}, sum(order_amount) AS oa, sum(order_count) AS oc,
                   {user_col} AS ou FROM w_order GROUP BY recent_days, {g}) o
      FULL JOIN (SELECT recent_days, {g}, sum(pay_suc_amount) AS pa FROM w_pay
                 GROUP BY recent_days, {g}) p ON {on_op}
    ) x
    LEFT JOIN (SELECT recent_days, {g}, sum(refund_pay_suc_amount) AS ra FROM w_refund
               GROUP BY recent_days, {g}) r ON {on_r}
    {users}"""


SHOP_TRADE_STATS_SQL = f"""{_ALL_R}
SELECT t.dt, t.recent_days, t.shop_id, md5(s.name) AS shop_name, s.type AS shop_type,
       t.order_amount, t.order_count, t.order_user_count, t.pay_suc_amount, t.refund_pay_suc_amount
FROM ({_trade_by(['shop_id'], None)}) t
LEFT JOIN shop_snap s ON s.dt = {D} AND s.id = t.shop_id"""
SHOP_TYPE_TRADE_STATS_SQL = f"{_ALL_R} {_trade_by(['shop_type'], 'shop_type')}"
PROVINCE_TRADE_STATS_SQL = f"{_ALL_R} {_trade_by(['province_id', 'province_name'], 'province_id')}"
CITY_TRADE_STATS_SQL = f"{_ALL_R} {_trade_by(['city_id', 'city_name'], 'city_id')}"

_HOUR = "strftime(order_time, '%Y-%m-%d %H')"

HOUR_STATS_SQL = f"""{_ALL_R}
SELECT {D} AS dt, {_HOUR} AS hour, CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS order_amount,
       count(DISTINCT order_info_id) AS order_count, count(DISTINCT customer_id) AS order_user_count
FROM order_fact WHERE dt = {D} GROUP BY {_HOUR}"""

SKU_HOUR_STATS_SQL = f"""{_ALL_R}
SELECT {D} AS dt, a.hour, a.product_sku_id, l.product_sku_name, l.product_sku_price,
       a.order_amount, a.order_count, a.order_user_count
FROM (
  SELECT {_HOUR} AS hour, product_sku_id, CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS order_amount,
         count(DISTINCT order_info_id) AS order_count, count(DISTINCT customer_id) AS order_user_count
  FROM order_fact WHERE dt = {D} AND product_sku_id IS NOT NULL GROUP BY ALL
) a LEFT JOIN sku_lab l ON l.dt = {D} AND l.product_sku_id = a.product_sku_id"""

COMBO_HOUR_STATS_SQL = f"""{_ALL_R}
SELECT {D} AS dt, a.hour, a.product_group_id, l.product_group_name, l.product_group_original_price,
       l.product_group_price, l.product_group_sku_ids, a.order_amount, a.order_count, a.order_user_count
FROM (
  SELECT {_HOUR} AS hour, product_group_id, CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS order_amount,
         count(DISTINCT order_info_id) AS order_count, count(DISTINCT customer_id) AS order_user_count
  FROM order_fact WHERE dt = {D} AND product_group_id IS NOT NULL GROUP BY ALL
) a LEFT JOIN combo_lab l ON l.dt = {D} AND l.product_group_id = a.product_group_id"""

ORDER_REDUCE_STATS_SQL = f"""{_ALL_R}
SELECT {D} AS dt, recent_days, CAST(sum(order_reduce_amount) AS DECIMAL(16,2)) AS order_reduce_amount
FROM w_order GROUP BY recent_days"""

SHOP_ORDER_REDUCE_STATS_SQL = f"""{_ALL_R}
SELECT DISTINCT {D} AS dt, recent_days, shop_id, shop_name, shop_type, order_reduce_amount FROM w_order"""

REDUCE_SHARE_STATS_SQL = f"""{_ALL_R}
SELECT {D} AS dt, recent_days,
  CAST(coalesce(sum(reduce_shop_share_amount) FILTER (WHERE shop_type = '1'), 0) AS DECIMAL(16,2))
    AS order_reduce_direct_share_amount,
  CAST(coalesce(sum(reduce_shop_share_amount) FILTER (WHERE shop_type = '2'), 0) AS DECIMAL(16,2))
    AS order_reduce_franchise_share_amount,
  CAST(sum(reduce_company_share_amount) AS DECIMAL(16,2)) AS order_reduce_company_share_amount
FROM w_pay GROUP BY recent_days"""

PROMOTION_TRADE_STATS_SQL = f"""{_ALL_R}
SELECT DISTINCT {D} AS dt, recent_days, {PROMO_COLS}, total_reduce_amount,
       total_activity_order_count, total_activity_user_count FROM w_promo"""

SKU_TRADE_STATS_SQL = f"""{_ALL_R}
SELECT DISTINCT {D} AS dt, recent_days, product_sku_id, product_sku_name, product_sku_price,
       order_amount, order_user_count, order_reduce_amount FROM w_sku"""

COMBO_TRADE_STATS_SQL = f"""{_ALL_R}
SELECT DISTINCT {D} AS dt, recent_days, {COMBO_COLS}, order_amount, order_user_count,
       order_reduce_amount FROM w_combo"""


def _rolled(group: list[str], key: str) -> str:
    g = ", ".join(group)
    return f"""{_ALL_R}
SELECT {D} AS dt, a.recent_days, {", ".join("a." + c for c in group)},
       CAST(a.order_amount AS DECIMAL(16,2)) AS order_amount, u.users AS order_user_count,
       CAST(a.order_reduce_amount AS DECIMAL(16,2)) AS order_reduce_amount
FROM (SELECT recent_days, {g}, sum(order_amount) AS order_amount,
             sum(order_reduce_amount) AS order_reduce_amount FROM w_sku GROUP BY recent_days, {g}) a
LEFT JOIN {_users('sku_lines', key)} u ON u.recent_days = a.recent_days AND u.{key} = a.{key}"""


SPU_TRADE_STATS_SQL = _rolled(
    ["product_spu_id", "product_spu_description", "product_spu_name"], "product_spu_id"
)
CATEGORY_TRADE_STATS_SQL = _rolled(
    ["product_category_id", "product_category_description", "product_category_name"],
    "product_category_id",
)


def _top(daily: str, cols: str, measure: str, fn: str = "rank", where: str = "true") -> str:
    return f"""{_ALL_R}
SELECT {D} AS dt, {cols}, {measure}, CAST(rk AS TINYINT) AS rk FROM (
  SELECT {cols}, {measure}, {fn}() OVER (ORDER BY {measure} DESC NULLS LAST) AS rk
  FROM {daily} WHERE dt = {D} AND {where}
) WHERE rk <= 10"""


_SKU3 = "product_sku_id, product_sku_name, product_sku_price"
_SHOP3 = "shop_id, shop_name, shop_type"
SKU_REDUCE_AMOUNT_TOP10_SQL = _top("sku_order_1d", _SKU3, "order_reduce_amount")
SKU_REDUCE_ORDER_COUNT_TOP10_SQL = _top("sku_order_1d", _SKU3, "order_reduce_count", "dense_rank")
SHOP_REDUCE_AMOUNT_TOP10_SQL = _top("shop_order_1d", _SHOP3, "order_reduce_amount")
SHOP_REDUCE_ORDER_COUNT_TOP10_SQL = _top("shop_order_1d", _SHOP3, "order_reduce_count")
SHOP_ORDER_AMOUNT_TOP10_SQL = _top("shop_order_1d", _SHOP3, "order_amount")
DIRECT_SHOP_ORDER_AMOUNT_TOP10_SQL = _top("shop_order_1d", _SHOP3, "order_amount", where="shop_type = '1'")
FRANCHISE_SHOP_ORDER_AMOUNT_TOP10_SQL = _top(
    "shop_order_1d", _SHOP3, "order_amount", where="shop_type = '2'"
)

SPU_COMMENT_STATS_SQL = f"""{_ALL_R}
SELECT {D} AS dt, r.recent_days, r.product_spu_id, r.product_spu_description, r.product_spu_name,
       r.comment_count, r.good_comment_count, m.avg_rating,
       {_half_up('r.good_comment_count', 'r.comment_count')} AS good_comment_rate
FROM w_spu_comment r
LEFT JOIN (
  SELECT recent_days, product_spu_id, {_half_up('sum(rating)', 'count(rating)')} AS avg_rating
  FROM (
    SELECT CAST(w.n AS TINYINT) AS recent_days, f.dt, l.product_spu_id, f.order_info_id,
           max(f.rating) AS rating
    FROM comment_fact f
    LEFT JOIN sku_lab l ON l.dt = {D} AND l.product_sku_id = f.product_sku_id, windows w
    WHERE f.product_sku_id IS NOT NULL AND f.dt BETWEEN {D} - (w.n - 1) AND {D}
    GROUP BY w.n, f.dt, l.product_spu_id, f.order_info_id
  ) GROUP BY recent_days, product_spu_id
) m ON m.recent_days = r.recent_days AND m.product_spu_id = r.product_spu_id"""

COMBO_COMMENT_STATS_SQL = f"""{_ALL_R}
SELECT DISTINCT {D} AS dt, recent_days, {COMBO_COLS}, comment_count, good_comment_count,
       {_half_up('total_comment_rating', 'comment_count')} AS avg_rating,
       {_half_up('good_comment_count', 'comment_count')} AS good_comment_rate
FROM w_combo_comment"""

SHOP_COMMENT_STATS_SQL = f"""{_ALL_R}
SELECT {D} AS dt, r.recent_days, r.shop_id, r.shop_name, r.shop_type,
       r.comment_count, r.good_comment_count, m.avg_rating,
       {_half_up('r.good_comment_count', 'r.comment_count')} AS good_comment_rate
FROM w_shop_comment r
LEFT JOIN (
  SELECT recent_days, shop_id, {_half_up('sum(rating)', 'count(rating)')} AS avg_rating
  FROM (
    SELECT CAST(w.n AS TINYINT) AS recent_days, f.shop_id, f.order_info_id, max(f.rating) AS rating
    FROM comment_fact f, windows w
    WHERE f.dt BETWEEN {D} - (w.n - 1) AND {D}
    GROUP BY w.n, f.shop_id, f.order_info_id
  ) GROUP BY recent_days, shop_id
) m ON m.recent_days = r.recent_days AND m.shop_id = r.shop_id"""

DIM_SHOP_FULL_SQL = f"""
SELECT id, md5(name) AS name, CASE WHEN phone_number IS NOT NULL THEN substr(phone_number, 1, 3) || '*' END
       AS phone_number, type, region_id, dt
FROM shop_snap WHERE dt = {D}"""

DIM_REGION_FULL_SQL = f"""
SELECT id, level, name, superior_region, zip_code, dt FROM region_snap WHERE dt = {D}"""

DIM_PROMOTION_FULL_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, company_share, name, reduce_amount, threshold_amount, dt
FROM promotion_snap WHERE dt = {D}"""

DIM_PRODUCT_GROUP_FULL_SQL = f"""WITH {LABELS}
SELECT product_group_id AS id, product_group_name AS name, product_group_original_price AS original_price,
       product_group_price AS price, product_group_sku_ids AS product_sku_ids, dt
FROM combo_lab WHERE dt = {D}"""

CUSTOMER = f"""
cust AS (
  SELECT typ, dt, ts, xid, {_s('id')} AS id,
         CASE WHEN {_s('phone_number')} IS NOT NULL THEN substr({_s('phone_number')}, 1, 3) || '*' END
           AS phone_number,
         CASE WHEN {_s('username')} IS NOT NULL
              THEN substr({_s('username')}, length({_s('username')}), 1) || '*' END AS username
  FROM ev WHERE tbl = 'customer' AND {_s('id')} IS NOT NULL
),
cust_init AS (
  SELECT id, phone_number, username, {B} AS start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, xid DESC) AS rn
    FROM cust WHERE typ = 'bootstrap-insert' AND dt = {B}
  ) WHERE rn = 1
),
cust_daily AS (
  SELECT id, phone_number, username, dt AS start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY id, dt ORDER BY ts DESC, xid DESC) AS rn
    FROM cust WHERE dt BETWEEN {B} + 1 AND {D}
  ) WHERE rn = 1
),
versions AS (
  SELECT id, phone_number, username, start_date,
         coalesce(lead(start_date) OVER (PARTITION BY id ORDER BY start_date) - 1, DATE '9999-12-31')
           AS end_date
  FROM (SELECT * FROM cust_init UNION ALL SELECT * FROM cust_daily)
)"""

DIM_CUSTOMER_ZIP_INIT_SQL = f"""WITH {LANDED}, {CUSTOMER}
SELECT id, phone_number, username, start_date, DATE '9999-12-31' AS end_date, DATE '9999-12-31' AS dt
FROM cust_init"""

DIM_CUSTOMER_ZIP_DAILY_SQL = f"""WITH {LANDED}, {CUSTOMER}
SELECT id, phone_number, username, start_date, end_date, end_date AS dt FROM versions"""

CUSTOMER_HISTORY_AS_OF_SQL = f"""WITH {LANDED}, {CUSTOMER}
SELECT id, phone_number, username, start_date, DATE '2025-04-06' AS as_of FROM versions
WHERE start_date <= DATE '2025-04-06' AND end_date >= DATE '2025-04-06'"""


def all_queries() -> dict[str, str]:
    """Every statement above, keyed by the job it checks."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }

ORDER_STATE_AS_OF_SQL = f"""WITH {LANDED},
orders_all AS (
  SELECT typ, ts, xid, {_s('id')} AS id, {_s('create_time')} AS create_time,
         {_s('update_time')} AS update_time, {_money('actual_amount')} AS actual_amount,
         {_s('comment')} AS comment, {_money('original_amount')} AS original_amount,
         CAST({_s('rating')} AS TINYINT) AS rating, {_money('reduce_amount')} AS reduce_amount,
         {_s('status')} AS status, {_s('customer_id')} AS customer_id,
         {_s('promotion_id')} AS promotion_id, {_s('shop_id')} AS shop_id
  FROM ev
  WHERE tbl = 'order_info' AND typ IN ('bootstrap-insert', 'insert', 'update', 'delete')
    AND ts <= 1744559999 AND {_s('id')} IS NOT NULL
)
SELECT id, create_time, update_time, actual_amount, comment, original_amount, rating,
       reduce_amount, status, customer_id, promotion_id, shop_id, ts AS last_ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, xid DESC) AS rn FROM orders_all)
WHERE rn = 1 AND typ <> 'delete'"""

REFUND_REQUEST_STATS_SQL = f"""WITH {LANDED}, {LABELS},
refund_fact AS (
  {_status_init('refund', _REFUND_GATE, '5')}
  UNION ALL
  {_status_daily('refund', '5', 1, f"h.dt BETWEEN {B} + 1 AND {D}")}
)
SELECT a.dt, a.shop_id, l.shop_name, l.shop_type, l.city_id, l.city_name, l.province_id,
       l.province_name, a.refund_request_count, a.refund_request_amount
FROM (
  SELECT dt, shop_id, count(DISTINCT order_info_id) AS refund_request_count,
         CAST(sum(split_actual_amount) AS DECIMAL(16,2)) AS refund_request_amount
  FROM refund_fact WHERE dt <= {D} GROUP BY dt, shop_id
) a LEFT JOIN shop_lab l ON {_lab('l', 'shop_id')}"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {LANDED},
alive AS (
  SELECT tbl, {_s('id')} AS id, CAST({_s('create_time')} AS DATE) AS dt, {_s('shop_id')} AS shop_id,
         {_s('status')} AS status, {_s('order_info_id')} AS order_info_id,
         coalesce({_money('actual_amount')}, {_money('amount')}, 0) AS amount
  FROM (
    SELECT * FROM ev
    WHERE tbl IN ('order_info', 'payment') AND ts <= 1744559999 AND {_s('id')} IS NOT NULL
      AND typ IN ('bootstrap-insert', 'insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY tbl, {_s('id')} ORDER BY ts DESC, xid DESC) = 1
  ) WHERE typ <> 'delete'
),
-- Each order and counting payment is an entry under its order, or alone without one.
entries AS (
  SELECT 'o' || id AS ref, dt, shop_id, amount AS due, 0 AS paid, false AS stray
  FROM alive WHERE tbl = 'order_info' AND status IN ('2', '4', '5', '6')
  UNION ALL
  SELECT CASE WHEN o.id IS NULL THEN 'p' || p.id ELSE 'o' || o.id END,
         CASE WHEN o.id IS NULL THEN p.dt ELSE o.dt END,
         CASE WHEN o.id IS NULL THEN p.shop_id ELSE o.shop_id END, 0, p.amount, o.id IS NULL
  FROM alive p LEFT JOIN alive o ON o.tbl = 'order_info' AND o.id = p.order_info_id
  WHERE p.tbl = 'payment' AND p.status IN ('2', '3')
)
SELECT dt, shop_id, CAST(sum(due) AS DECIMAL(16,2)) AS order_amount,
       CAST(sum(paid) AS DECIMAL(16,2)) AS payment_amount,
       CAST(sum(paid) - sum(due) AS DECIMAL(16,2)) AS difference,
       CAST(count(*) FILTER (WHERE stray OR due <> paid) AS BIGINT) AS mismatch_count
FROM (
  SELECT ref, dt, shop_id, sum(due) AS due, sum(paid) AS paid, bool_or(stray) AS stray
  FROM entries GROUP BY ref, dt, shop_id
) GROUP BY dt, shop_id"""

CHANGE_FEED_REJECTS_SQL = f"""
SELECT topic_partition, topic_offset, received_at, body, reason FROM (
  SELECT DISTINCT topic_partition, topic_offset, received_at, body,
    CASE
      WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'not_json'
      WHEN coalesce(json_type(v, '$.table'), '') <> 'VARCHAR'
        OR json_extract_string(v, '$.table') NOT IN {TABLES} THEN 'no_table'
      WHEN coalesce(json_type(v, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_ts'
    END AS reason
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS v FROM change_feed)
) WHERE reason IS NOT NULL"""

LAND_CHANGE_FEED_SQL = f"WITH {LANDED} SELECT tbl AS source_table, dt, body FROM ev"

STREAM_HOURLY_SALES_SQL = f"""WITH {LANDED}
SELECT strftime(CAST(create_time AS TIMESTAMP), '%Y-%m-%d %H') AS hour,
       CAST(sum(amount) AS DECIMAL(16,2)) AS line_amount,
       count(DISTINCT order_info_id) AS order_count, count(*) AS line_count
FROM lines WHERE typ IN ('insert', 'bootstrap-insert')
GROUP BY 1"""

STREAM_ORDER_STATE_SQL = f"""WITH {LANDED},
orders_all AS (
  SELECT typ, ts, xid, {_s('id')} AS id, {_s('status')} AS status, {_s('shop_id')} AS shop_id,
         {_money('actual_amount')} AS actual_amount
  FROM ev
  WHERE tbl = 'order_info' AND typ IN ('bootstrap-insert', 'insert', 'update', 'delete')
    AND {_s('id')} IS NOT NULL
)
SELECT id, status, shop_id, actual_amount, ts AS last_ts
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, xid DESC) AS rn FROM orders_all)
WHERE rn = 1 AND typ <> 'delete'"""

STREAM_PAID_LINES_SQL = (
    f"WITH {LANDED} "
    f"{_status_daily('pay_suc', '2', 1, 'h.dt BETWEEN DATE ' + chr(39) + '2025-03-31' + chr(39) + f' AND {D}')}"
)

REPORT_TEXT_EXPORT_SQL = COMBO_TRADE_STATS_SQL.replace(
    "SELECT DISTINCT {D} AS dt, recent_days, {COMBO_COLS}".format(D=D, COMBO_COLS=COMBO_COLS),
    "SELECT DISTINCT {D} AS dt, recent_days, product_group_id, product_group_name, "
    "product_group_original_price, product_group_price, "
    "array_to_string(product_group_sku_ids, chr(2)) AS product_group_sku_ids".format(D=D),
)

_SNAP_COLUMNS = {
    "shop_snap": ["id", "create_time", "update_time", "name", "phone_number", "type", "region_id"],
    "region_snap": ["id", "create_time", "update_time", "level", "name", "superior_region", "zip_code"],
    "promotion_snap": ["id", "create_time", "update_time", "company_share", "name", "reduce_amount",
                       "threshold_amount"],
    "category_snap": ["id", "create_time", "update_time", "description", "name"],
    "dish_snap": ["id", "create_time", "update_time", "description", "name", "product_category_id"],
    "dish_attr_snap": ["id", "create_time", "update_time", "attr_name", "product_spu_id"],
    "dish_attr_value_snap": ["id", "create_time", "update_time", "attr_value", "product_spu_id",
                             "product_spu_attr_id"],
    "sku_snap": ["id", "create_time", "update_time", "name", "price", "product_category_id",
                 "product_spu_id"],
    "combo_snap": ["id", "create_time", "update_time", "name", "original_price", "price"],
    "combo_sku_snap": ["product_group_id", "product_sku_id"],
}


def _blank(c: str) -> str:
    return f"CAST({c} IS NULL OR CAST({c} AS VARCHAR) = '' AS INTEGER)"


LAND_SNAPSHOT_DAY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {D} AS dt, count(*) AS row_count, "
    f"CAST(coalesce(sum({' + '.join(_blank(c) for c in cols)}), 0) AS BIGINT) AS null_count "
    f"FROM {t} WHERE dt = {D}"
    for t, cols in _SNAP_COLUMNS.items()
)
