"""DuckDB statements that say what the jobs return, used as independent tests.

Each statement reads the input tables as views named after them
(``order_log_lines``, ``visit_lines`` ...) and returns the same columns as the
job of the same name.  Decoding is restated with DuckDB's own regex, JSON and
time functions, so agreement checks the Spark plans rather than sharing code
with them.  Jobs whose results are approximate, random-seeded, nested or
written to files have no statement here and are tested in other ways.
"""

from __future__ import annotations
from eventlens.sources.orderlog import ORDER_LINE_PATTERN

UUID_RE = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
TIME_FMT = "%Y-%m-%dT%H:%M:%S.%gZ"
ITEMS_TYPE = ('[{"id":"VARCHAR","description":"VARCHAR","quantity":"INTEGER",'
              '"price":"DOUBLE","category":"VARCHAR"}]')
EVENT_NAMES = "('OrderCreated','OrderValidated','OrderApproved','OrderShipped','OrderCompleted')"
STAGE_NAMES = "['OrderCreated','OrderValidated','OrderApproved','OrderShipped','OrderCompleted']"
DATES = ["createdDate", "validatedDate", "approvedDate", "shippedDate", "completedDate"]


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _ids_ok(alias: str = "") -> str:
    p = alias
    return (f"coalesce(regexp_full_match({p}id_raw, '{UUID_RE}'), false) "
            f"AND coalesce(regexp_full_match({p}order_raw, '{UUID_RE}'), false) "
            f"AND ({p}cust_raw IS NULL OR regexp_full_match({p}cust_raw, '{UUID_RE}')) "
            f"AND NOT coalesce(list_bool_or(list_transform({p}items, lambda x: x.id IS NOT NULL "
            f"AND NOT regexp_full_match(x.id, '{UUID_RE}'))), false)")


def _payload_fields(col: str) -> str:
    dates = ", ".join(f"json_extract_string({col}, '$.{d}') AS {d}_s" for d in DATES)
    return (f"json_extract_string({col}, '$.id') AS id_raw, "
            f"json_extract_string({col}, '$.orderId') AS order_raw, "
            f"json_extract_string({col}, '$.customerId') AS cust_raw, "
            f"json_extract_string({col}, '$.status') AS status, "
            f"from_json(json_extract({col}, '$.items'), '{ITEMS_TYPE}') AS items, {dates}")


def _object(col: str) -> str:
    return (f"json_valid({col}) AND json_type({col}) = 'OBJECT' "
            f"AND starts_with(trim({col}), '{{') AND ends_with(trim({col}), '}}')")


# Canonical events of the order-event text log, as a CTE named ``events``.
LOG_EVENTS_CTE = f"""
hdr AS (
  SELECT line_id, regexp_extract(line, {_q(ORDER_LINE_PATTERN)}, 7) AS name,
         regexp_extract(line, {_q(ORDER_LINE_PATTERN)}, 8) AS payload
  FROM order_log_lines WHERE regexp_matches(line, {_q(ORDER_LINE_PATTERN)})
), parsed AS (
  SELECT line_id, name, {_payload_fields('payload')}
  FROM hdr WHERE name IN {EVENT_NAMES} AND {_object('payload')}
), events AS (
  SELECT line_id, lower(id_raw) AS id, name AS eventName, status, lower(order_raw) AS orderId,
         CASE WHEN name = 'OrderCreated' THEN lower(cust_raw) END AS customerId,
         CASE WHEN name = 'OrderCreated' THEN items END AS items,
         {", ".join(f"CASE WHEN name = '{n}' THEN try_strptime({d}_s, '{TIME_FMT}') END AS {d}"
                    for n, d in zip(EVENT_NAMES.strip("()").replace("'", "").split(","), DATES))}
  FROM parsed WHERE {_ids_ok()}
)"""

# Canonical events of the JSON-lines feed, as a CTE named ``events``.
JSON_EVENTS_CTE = f"""
parsed AS (
  SELECT line_id, json_extract_string(json, '$.eventName') AS name, {_payload_fields('json')}
  FROM order_json_lines WHERE {_object('json')}
), typed AS (
  SELECT *, {", ".join(f"try_strptime({d}_s, '{TIME_FMT}') AS {d}" for d in DATES)}
  FROM parsed WHERE name IN {EVENT_NAMES}
), events AS (
  SELECT line_id, lower(id_raw) AS id, name AS eventName, status, lower(order_raw) AS orderId,
         lower(cust_raw) AS customerId, items, {", ".join(DATES)}
  FROM typed WHERE {_ids_ok()} AND {" AND ".join(f"({d}_s IS NULL OR {d} IS NOT NULL)" for d in DATES)}
)"""

MILESTONES_CTE = """
m AS (
  SELECT orderId, count(*) AS event_count,
         min(createdDate) AS created, min(validatedDate) AS validated,
         min(approvedDate) AS approved, min(shippedDate) AS shipped,
         min(completedDate) AS completed,
         max(list_position(""" + STAGE_NAMES + """, eventName)) AS max_stage,
         bool_or(eventName = 'OrderCreated') AS has_created,
         bool_or(eventName = 'OrderCompleted') AS has_completed
  FROM events GROUP BY orderId
)"""


def _ms(a: str, b: str) -> str:
    return f"(epoch_ms({b}) - epoch_ms({a}))"


def _top(select: str, order: str, k: int) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, * FROM "
            f"({select} ORDER BY {order} LIMIT {k})")


def _span_top(cte: str, start: str, end: str, gate: str) -> str:
    days = f"{_ms(start, end)} // 86400000"
    inner = (f"SELECT orderId, {days} AS days FROM m WHERE {start} IS NOT NULL "
             f"AND {end} IS NOT NULL AND {gate.format(days=days)}")
    return f"WITH {cte}, {MILESTONES_CTE} {_top(inner, 'days DESC, orderId ASC', 10)}"


ORDER_EVENT_COUNTS_TEXT_SQL = (f"WITH {LOG_EVENTS_CTE} SELECT eventName, count(*) AS count "
                               "FROM events GROUP BY eventName ORDER BY count DESC, eventName")
ORDER_EVENT_COUNTS_JSON_SQL = (f"WITH {JSON_EVENTS_CTE} SELECT eventName, count(*) AS count "
                               "FROM events GROUP BY eventName ORDER BY count ASC, eventName")
LONGEST_ORDERS_TEXT_SQL = _span_top(LOG_EVENTS_CTE, "created", "completed", "event_count = 5")
LONGEST_ORDERS_JSON_SQL = _span_top(JSON_EVENTS_CTE, "created", "completed", "{days} >= 0")
SLOWEST_SHIPMENTS_TEXT_SQL = _span_top(LOG_EVENTS_CTE, "approved", "shipped", "event_count IN (4, 5)")
SLOWEST_SHIPMENTS_JSON_SQL = _span_top(JSON_EVENTS_CTE, "approved", "shipped", "{days} >= 0")


def _top_customers(cte: str) -> str:
    inner = ("SELECT lower(customerId) AS customerId, count(*) AS count FROM events "
             "WHERE customerId IS NOT NULL GROUP BY 1")
    return f"WITH {cte} SELECT rank, customerId, count FROM ({_top(inner, 'count DESC, customerId ASC', 10)})"


TOP_CUSTOMERS_TEXT_SQL = _top_customers(LOG_EVENTS_CTE)
TOP_CUSTOMERS_JSON_SQL = _top_customers(JSON_EVENTS_CTE)

_STAGE_NAME = f"CASE WHEN max_stage > 0 THEN {STAGE_NAMES}[max_stage] END"

ORDER_STAGE_DURATIONS_SQL = f"""WITH {LOG_EVENTS_CTE}, {MILESTONES_CTE}
SELECT orderId, {_ms('created', 'validated')} AS to_validated_ms, {_ms('validated', 'approved')} AS to_approved_ms,
       {_ms('approved', 'shipped')} AS to_shipped_ms, {_ms('shipped', 'completed')} AS to_completed_ms,
       {_ms('created', 'completed')} AS total_ms FROM m"""

ORDERS_MISSING_CREATED_SQL = f"""WITH {LOG_EVENTS_CTE},
agg AS (SELECT orderId, count(*) AS event_count,
               min(least({", ".join(DATES)})) AS first_seen,
               max(list_position({STAGE_NAMES}, eventName)) AS max_stage,
               bool_or(eventName = 'OrderCreated') AS has_created
        FROM events GROUP BY orderId)
SELECT orderId, event_count, first_seen, {_STAGE_NAME} AS last_stage FROM agg WHERE NOT has_created"""

OPEN_ORDERS_SQL = f"""WITH {LOG_EVENTS_CTE}, {MILESTONES_CTE},
firstc AS (SELECT orderId, arg_min(customerId, (createdDate IS NULL, createdDate, line_id)) AS customerId
           FROM events WHERE eventName = 'OrderCreated' GROUP BY orderId)
SELECT m.orderId, firstc.customerId, created, {_STAGE_NAME} AS last_stage
FROM m JOIN firstc USING (orderId) WHERE has_created AND NOT has_completed"""

ORDER_FUNNEL_SQL = f"""WITH {LOG_EVENTS_CTE},
stages AS (SELECT * FROM (VALUES (1, 'OrderCreated'), (2, 'OrderValidated'), (3, 'OrderApproved'),
                                 (4, 'OrderShipped'), (5, 'OrderCompleted')) t(stage, eventName)),
reached AS (SELECT eventName, count(DISTINCT orderId) AS orders FROM events GROUP BY eventName),
c AS (SELECT count(DISTINCT orderId) AS created FROM events WHERE eventName = 'OrderCreated')
SELECT CAST(stage AS INTEGER) AS stage, stages.eventName, coalesce(orders, 0) AS orders,
       CASE WHEN c.created > 0 THEN coalesce(orders, 0) / c.created END AS share
FROM stages LEFT JOIN reached USING (eventName), c ORDER BY stage"""

ORDER_SEQUENCE_ANOMALIES_SQL = f"""WITH {LOG_EVENTS_CTE}, {MILESTONES_CTE},
checks AS (
  SELECT orderId,
    CASE WHEN validated < created THEN 2
         WHEN approved < greatest(created, validated) THEN 3
         WHEN shipped < greatest(created, validated, approved) THEN 4
         WHEN completed < greatest(created, validated, approved, shipped) THEN 5 END AS bad,
    created, validated, approved, shipped, completed FROM m)
SELECT orderId, {STAGE_NAMES}[bad] AS bad_stage,
  CASE bad WHEN 2 THEN {_ms('created', 'validated')}
           WHEN 3 THEN {_ms('greatest(created, validated)', 'approved')}
           WHEN 4 THEN {_ms('greatest(created, validated, approved)', 'shipped')}
           WHEN 5 THEN {_ms('greatest(created, validated, approved, shipped)', 'completed')} END AS gap_ms
FROM checks WHERE bad IS NOT NULL"""

DUPLICATE_ORDER_EVENTS_SQL = f"""WITH {LOG_EVENTS_CTE}
SELECT id, count(*) AS occurrences, count(DISTINCT orderId) AS order_ids,
       count(DISTINCT to_json(struct_pack(eventName, status, orderId, customerId, items,
             {", ".join(DATES)}))) = 1 AS identical
FROM events GROUP BY id HAVING count(*) > 1"""

_FIRST_CREATED = f"""firstc AS (
  SELECT * FROM events WHERE eventName = 'OrderCreated'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1)"""

CATEGORY_REVENUE_SQL = f"""WITH {LOG_EVENTS_CTE}, {_FIRST_CREATED},
lines AS (SELECT orderId, unnest(items) AS i FROM firstc)
SELECT i.category AS category, count(DISTINCT orderId) AS orders, count(*) AS items,
       CAST(sum(coalesce(i.quantity, 0)) AS BIGINT) AS units,
       sum(coalesce(i.quantity * i.price, 0.0)) AS revenue
FROM lines GROUP BY 1"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {LOG_EVENTS_CTE}, {_FIRST_CREATED}
SELECT customerId, count(DISTINCT orderId) AS orders,
       CAST(sum(coalesce(len(items), 0)) AS BIGINT) AS items,
       sum(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity * x.price, 0.0))), 0.0)) AS revenue,
       min(createdDate) AS first_order, max(createdDate) AS last_order
FROM firstc WHERE customerId IS NOT NULL GROUP BY customerId"""

DAILY_EVENT_COUNTS_SQL = f"""WITH {LOG_EVENTS_CTE}
SELECT CAST(coalesce({", ".join(DATES)}) AS DATE) AS day, eventName, count(*) AS events
FROM events WHERE coalesce({", ".join(DATES)}) IS NOT NULL GROUP BY 1, 2"""

SHIPPING_DELAY_HISTOGRAM_SQL = f"""WITH {LOG_EVENTS_CTE}, {MILESTONES_CTE}
SELECT {_ms('approved', 'shipped')} // 86400000 AS days, count(*) AS orders
FROM m WHERE approved IS NOT NULL AND shipped IS NOT NULL GROUP BY 1"""

ORDER_LIFECYCLE_FACTS_SQL = f"""WITH {LOG_EVENTS_CTE}, {MILESTONES_CTE},
firstc AS (SELECT orderId, arg_min(struct_pack(customerId := customerId,
                    item_count := CAST(coalesce(len(items), 0) AS INTEGER),
                    order_value := coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity * x.price, 0.0))), 0.0)),
                  (createdDate IS NULL, createdDate, line_id)) AS c
           FROM events WHERE eventName = 'OrderCreated' GROUP BY orderId),
ids AS (SELECT orderId, count(DISTINCT id) AS distinct_events FROM events GROUP BY orderId)
SELECT m.orderId, firstc.c.customerId AS customerId, created, validated, approved, shipped, completed,
       event_count, distinct_events, firstc.c.item_count AS item_count, firstc.c.order_value AS order_value,
       {_STAGE_NAME} AS last_stage
FROM m JOIN ids USING (orderId) LEFT JOIN firstc USING (orderId)"""

CANONICAL_ORDER_IDS_SQL = f"""WITH hdr AS (
  SELECT regexp_extract(line, {_q(ORDER_LINE_PATTERN)}, 7) AS name,
         regexp_extract(line, {_q(ORDER_LINE_PATTERN)}, 8) AS payload
  FROM order_log_lines WHERE regexp_matches(line, {_q(ORDER_LINE_PATTERN)}))
SELECT DISTINCT json_extract_string(payload, '$.orderId') AS raw_order_id,
       regexp_full_match(json_extract_string(payload, '$.orderId'), '{UUID_RE}') AS valid,
       CASE WHEN regexp_full_match(json_extract_string(payload, '$.orderId'), '{UUID_RE}')
            THEN lower(json_extract_string(payload, '$.orderId')) END AS canonical
FROM hdr WHERE name IN {EVENT_NAMES} AND {_object('payload')}
  AND json_extract_string(payload, '$.orderId') IS NOT NULL"""

# Clickstream: lines split at single spaces, trailing empty fields dropped.
_SPLIT = "CASE WHEN rtrim(line, ' ') = '' THEN [] ELSE string_split(rtrim(line, ' '), ' ') END"
VISITS_CTE = f"""
vf AS (SELECT line_id, {_SPLIT} AS f FROM visit_lines),
visits AS (SELECT line_id, try_strptime(f[1] || ' ' || f[2], '%d.%m.%Y %H:%M:%S') AS date,
                  f[3] AS clientId, f[4] AS productId
           FROM vf WHERE len(f) >= 4 AND try_strptime(f[1] || ' ' || f[2], '%d.%m.%Y %H:%M:%S') IS NOT NULL)"""
PURCHASES_CTE = f"""
pf AS (SELECT line_id, {_SPLIT} AS f FROM purchase_lines),
purchases AS (SELECT line_id, try_strptime(f[1] || ' ' || f[2], '%d.%m.%Y %H:%M:%S') AS date,
                     f[3] AS clientId, f[4] AS productId, f[5] AS processId
              FROM pf WHERE len(f) >= 5 AND try_strptime(f[1] || ' ' || f[2], '%d.%m.%Y %H:%M:%S') IS NOT NULL)"""

PARSE_VISIT_LINES_SQL = f"WITH {VISITS_CTE} SELECT * FROM visits"
PARSE_PURCHASE_LINES_SQL = f"WITH {PURCHASES_CTE} SELECT * FROM purchases"
VISITS_BEFORE_PURCHASE_SQL = f"""WITH {VISITS_CTE}, {PURCHASES_CTE}
SELECT p.clientId, p.productId, count(*) AS visits_before
FROM purchases p JOIN visits v ON p.clientId = v.clientId AND p.productId = v.productId AND v.date < p.date
GROUP BY 1, 2"""
PRIOR_VISIT_PAIRS_SQL = f"""WITH {VISITS_CTE}, {PURCHASES_CTE}
SELECT p.line_id AS purchase_line_id, v.line_id AS visit_line_id, p.clientId, p.productId,
       p.date AS purchase_date, v.date AS visit_date
FROM purchases p JOIN visits v ON p.clientId = v.clientId AND p.productId = v.productId AND v.date < p.date"""
LATEST_VISIT_BEFORE_PURCHASE_SQL = f"""WITH {VISITS_CTE}, {PURCHASES_CTE},
agg AS (SELECT p.line_id, max(v.date) AS last_visit, count(v.line_id) AS visits_before
        FROM purchases p LEFT JOIN visits v
          ON p.clientId = v.clientId AND p.productId = v.productId AND v.date < p.date
        GROUP BY p.line_id)
SELECT p.line_id AS purchase_line_id, p.clientId, p.productId, p.date AS purchase_date, agg.last_visit,
       epoch(p.date)::BIGINT - epoch(agg.last_visit)::BIGINT AS gap_s, agg.visits_before
FROM purchases p JOIN agg ON p.line_id = agg.line_id"""
PURCHASE_GAP_HISTOGRAM_SQL = f"""WITH {VISITS_CTE}, {PURCHASES_CTE},
agg AS (SELECT p.line_id, epoch(p.date)::BIGINT - epoch(max(v.date))::BIGINT AS gap
        FROM purchases p LEFT JOIN visits v
          ON p.clientId = v.clientId AND p.productId = v.productId AND v.date < p.date
        GROUP BY p.line_id, p.date),
b AS (SELECT * FROM (VALUES (1, '1 s'), (2, '2-60 s'), (3, '1-60 min'), (4, '1-24 h'), (5, 'over 1 day'),
                            (6, 'no earlier visit')) t(bucket_order, bucket)),
tagged AS (SELECT CASE WHEN gap IS NULL THEN 6 WHEN gap <= 1 THEN 1 WHEN gap <= 60 THEN 2
                       WHEN gap <= 3600 THEN 3 WHEN gap <= 86400 THEN 4 ELSE 5 END AS k FROM agg)
SELECT CAST(b.bucket_order AS INTEGER) AS bucket_order, b.bucket, count(tagged.k) AS purchases
FROM b LEFT JOIN tagged ON tagged.k = b.bucket_order GROUP BY 1, 2"""
PRODUCT_CONVERSION_SQL = f"""WITH {VISITS_CTE}, {PURCHASES_CTE},
v AS (SELECT productId, count(*) AS visits, count(DISTINCT clientId) AS visitors FROM visits GROUP BY 1),
p AS (SELECT productId, count(*) AS purchases, count(DISTINCT clientId) AS buyers FROM purchases GROUP BY 1)
SELECT coalesce(v.productId, p.productId) AS productId, coalesce(visits, 0) AS visits,
       coalesce(purchases, 0) AS purchases, coalesce(visitors, 0) AS visitors, coalesce(buyers, 0) AS buyers,
       CASE WHEN coalesce(visits, 0) > 0 THEN coalesce(purchases, 0) / visits END AS conversion
FROM v FULL OUTER JOIN p ON v.productId = p.productId"""

# Words: trailing spaces dropped, split at single spaces, '- + . ^ : ,' deleted.
WORDS_CTE = """
toks AS (SELECT CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []
                     ELSE string_split(rtrim(text, ' '), ' ') END AS t FROM paragraphs),
words AS (SELECT regexp_replace(unnest(t), '[-+.^:,]', '', 'g') AS word FROM toks)"""
WORD_FREQUENCIES_SQL = f"WITH {WORDS_CTE} SELECT word, count(*) AS count FROM words GROUP BY word"
TOP_WORDS_SQL = f"""WITH {WORDS_CTE}
SELECT rank, word, count FROM ({_top("SELECT word, count(*) AS count FROM words GROUP BY word", "count DESC, word ASC", 3)})"""

# Rosters.
ROSTER_EMPLOYEES_FLAT_SQL = """SELECT roster_id, CAST(pos - 1 AS INTEGER) AS pos,
  employees[pos].firstName AS col_firstName, employees[pos].lastName AS col_lastName,
  employees[pos].email AS col_email, employees[pos].salary AS col_salary
FROM dept_rosters, range(1, coalesce(len(employees), 0) + 1) t(pos)"""
ROSTER_EMPLOYEES_RENAMED_SQL = ROSTER_EMPLOYEES_FLAT_SQL.replace("AS col_", "AS ")
DEPARTMENT_SALARY_STATS_SQL = """WITH e AS (
  SELECT department.id AS department_id, employees[pos].salary AS salary
  FROM dept_rosters, range(1, coalesce(len(employees), 0) + 1) t(pos)
  WHERE department.id IS NOT NULL),
d AS (SELECT DISTINCT department.id AS department_id FROM dept_rosters WHERE department.id IS NOT NULL)
SELECT department_id, count(e.department_id) AS employees, count(salary) AS salaried,
       avg(salary) AS avg_salary, max(salary) AS max_salary
FROM d LEFT JOIN e USING (department_id) GROUP BY department_id"""

# People.
PEOPLE_CTE = """
pf AS (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM people_lines),
people AS (SELECT line_id, f[1] AS name, CAST(trim(f[2]) AS BIGINT) AS age FROM pf
           WHERE len(f) >= 2 AND regexp_full_match(trim(f[2]), '[+-]?[0-9]{1,18}'))"""
COUNT_ADULTS_SQL = f"WITH {PEOPLE_CTE} SELECT count(*) AS adults FROM people WHERE age >= 18"
TEENAGER_NAMES_SQL = f"WITH {PEOPLE_CTE} SELECT line_id, 'Name: ' || name AS value FROM people WHERE age BETWEEN 13 AND 19"
PEOPLE_NAMES_RUNTIME_SCHEMA_SQL = """WITH pf AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM people_lines)
SELECT line_id, 'Name: ' || f[1] AS value FROM pf WHERE len(f) >= 2"""
PEOPLE_JSON_CTE = """
pj AS (SELECT line_id, json_extract_string(json, '$.name') AS name,
              CAST(json_extract(json, '$.age') AS BIGINT) AS age,
              CAST(json_extract(json, '$.salary') AS BIGINT) AS salary
       FROM people_json WHERE json_valid(json) AND json_type(json) = 'OBJECT')"""
PEOPLE_AGE_PLUS_ONE_SQL = f"WITH {PEOPLE_JSON_CTE} SELECT line_id, name, age + 1 AS age_plus_one FROM pj"
PEOPLE_COUNT_BY_AGE_SQL = f"WITH {PEOPLE_JSON_CTE} SELECT age, count(*) AS count FROM pj GROUP BY age"
PEOPLE_AVG_AGE_BY_AGE_SQL = f"WITH {PEOPLE_JSON_CTE} SELECT age, avg(age) AS avg_age FROM pj GROUP BY age"
PEOPLE_TYPED_SQL = f"WITH {PEOPLE_JSON_CTE} SELECT line_id, name, age FROM pj"
MEAN_SALARY_SQL = f"WITH {PEOPLE_JSON_CTE} SELECT avg(salary) AS average_salary FROM pj"

# Stores.
STORE_ADDRESSES_GROUPED_SQL = """SELECT store.name AS store_name,
  list_sort(coalesce(list(address) FILTER (WHERE address IS NOT NULL), [])) AS addresses, count(*) AS rows
FROM store_addresses WHERE store.name IS NOT NULL GROUP BY 1"""
_A = "(SELECT store.name AS store_name, address FROM store_addresses)"
_R = "(SELECT store.name AS store_name, rating FROM store_ratings)"
STORE_JOIN_INNER_SQL = f"SELECT a.store_name, a.address, r.rating FROM {_A} a JOIN {_R} r ON a.store_name = r.store_name"
STORE_JOIN_LEFT_SQL = f"SELECT a.store_name, a.address, r.rating FROM {_A} a LEFT JOIN {_R} r ON a.store_name = r.store_name"
STORE_JOIN_RIGHT_SQL = f"SELECT r.store_name, a.address, r.rating FROM {_A} a RIGHT JOIN {_R} r ON a.store_name = r.store_name"
STORE_RATING_SUM_COUNT_SQL = f"""SELECT store_name, sum(rating) AS rating_sum, count(*) AS rating_count
FROM {_R} WHERE store_name IS NOT NULL AND rating IS NOT NULL GROUP BY 1"""
RATING_WITH_PRIMARY_ADDRESS_SQL = f"""SELECT r.store_name, r.rating, p.primary_address FROM {_R} r LEFT JOIN
  (SELECT store_name, min(address) AS primary_address FROM {_A} WHERE address IS NOT NULL GROUP BY 1) p
  ON r.store_name = p.store_name"""

ITEM_SALES_SQL = f"""WITH
text_events AS (WITH {LOG_EVENTS_CTE} SELECT 0 AS late, * FROM events),
json_events AS (WITH {JSON_EVENTS_CTE} SELECT 1 AS late, * FROM events),
both_feeds AS (SELECT * FROM text_events UNION ALL BY NAME SELECT * FROM json_events),
firstc AS (SELECT * FROM both_feeds WHERE eventName = 'OrderCreated'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY late, line_id) = 1),
reached AS (SELECT orderId, max(list_position({STAGE_NAMES}, eventName)) AS stage FROM both_feeds GROUP BY 1),
sold AS (SELECT *, unnest(range(1, len(items) + 1)) AS position FROM firstc)
SELECT id AS event_id, position::INTEGER, orderId, customerId, lower(items[position].id), items[position].category,
       items[position].quantity, items[position].price, items[position].quantity * items[position].price,
       createdDate, {STAGE_NAMES}[stage] FROM sold JOIN reached USING (orderId)"""
CUSTOMER_RETENTION_SQL = f"""WITH {LOG_EVENTS_CTE},
o AS (SELECT DISTINCT customerId, date_trunc('month', createdDate)::DATE AS month FROM events
      WHERE eventName = 'OrderCreated' AND customerId IS NOT NULL AND createdDate IS NOT NULL),
c AS (SELECT customerId, min(month) AS cohort FROM o GROUP BY 1),
size AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, count(*) AS customers, count(*) / any_value(n)
FROM o JOIN c USING (customerId) JOIN size USING (cohort) GROUP BY 1, 2"""
DAILY_ORDER_BACKLOG_SQL = f"""WITH {LOG_EVENTS_CTE}, {MILESTONES_CTE},
days AS (SELECT unnest(generate_series(min(least(created, validated, approved, shipped, completed))::DATE,
                max(greatest(created, validated, approved, shipped, completed))::DATE, INTERVAL 1 DAY))::DATE AS day FROM m),
standing AS (SELECT day, CASE WHEN completed < day + 1 THEN 5 WHEN shipped < day + 1 THEN 4 WHEN approved < day + 1 THEN 3
                    WHEN validated < day + 1 THEN 2 WHEN created < day + 1 THEN 1 END AS stage FROM days, m),
counted AS (SELECT day, stage, count(*) AS n FROM standing GROUP BY 1, 2)
SELECT day, {STAGE_NAMES}[s], coalesce(n, 0) FROM days CROSS JOIN range(1, 5) r(s)
LEFT JOIN counted USING (day) WHERE stage = s
UNION ALL SELECT day, {STAGE_NAMES}[s], 0 FROM days CROSS JOIN range(1, 5) r(s)
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.day = days.day AND c.stage = s)"""
VISIT_SESSIONS_SQL = f"""WITH {VISITS_CTE}, {PURCHASES_CTE},
marked AS (SELECT clientId, date, coalesce(date - lag(date) OVER w > INTERVAL 1800 SECOND, true) AS begins
           FROM visits WINDOW w AS (PARTITION BY clientId ORDER BY date)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY clientId ORDER BY date) AS n FROM marked),
s AS (SELECT clientId, min(date) AS a, max(date) AS b, count(*) AS visits FROM numbered GROUP BY clientId, n)
SELECT s.clientId, a, b, epoch(b)::BIGINT - epoch(a)::BIGINT, any_value(visits), count(p.date), count(p.date) > 0
FROM s LEFT JOIN purchases p ON p.clientId = s.clientId AND p.date BETWEEN a AND b + INTERVAL 1800 SECOND GROUP BY 1, 2, 3"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {PURCHASES_CTE},
b AS (SELECT DISTINCT clientId, productId FROM purchases),
c AS (SELECT x.productId, y.productId AS partner, count(*) AS n FROM b x JOIN b y USING (clientId)
      WHERE x.productId <> y.productId GROUP BY 1, 2)
SELECT productId, row_number() OVER (PARTITION BY productId ORDER BY n DESC, partner)::INTEGER AS rank, partner, n
FROM c QUALIFY rank <= 10"""

ORACLE_SQL: dict[str, str] = {
    "item_sales": ITEM_SALES_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "daily_order_backlog": DAILY_ORDER_BACKLOG_SQL,
    "visit_sessions": VISIT_SESSIONS_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_event_counts_text": ORDER_EVENT_COUNTS_TEXT_SQL,
    "order_event_counts_json": ORDER_EVENT_COUNTS_JSON_SQL,
    "longest_orders_text": LONGEST_ORDERS_TEXT_SQL,
    "longest_orders_json": LONGEST_ORDERS_JSON_SQL,
    "slowest_shipments_text": SLOWEST_SHIPMENTS_TEXT_SQL,
    "slowest_shipments_json": SLOWEST_SHIPMENTS_JSON_SQL,
    "top_customers_text": TOP_CUSTOMERS_TEXT_SQL,
    "top_customers_json": TOP_CUSTOMERS_JSON_SQL,
    "order_stage_durations": ORDER_STAGE_DURATIONS_SQL,
    "orders_missing_created": ORDERS_MISSING_CREATED_SQL,
    "open_orders": OPEN_ORDERS_SQL,
    "order_funnel": ORDER_FUNNEL_SQL,
    "order_sequence_anomalies": ORDER_SEQUENCE_ANOMALIES_SQL,
    "duplicate_order_events": DUPLICATE_ORDER_EVENTS_SQL,
    "category_revenue": CATEGORY_REVENUE_SQL,
    "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
    "daily_event_counts": DAILY_EVENT_COUNTS_SQL,
    "shipping_delay_histogram": SHIPPING_DELAY_HISTOGRAM_SQL,
    "order_lifecycle_facts": ORDER_LIFECYCLE_FACTS_SQL,
    "canonical_order_ids": CANONICAL_ORDER_IDS_SQL,
    "parse_visit_lines": PARSE_VISIT_LINES_SQL,
    "parse_purchase_lines": PARSE_PURCHASE_LINES_SQL,
    "visits_before_purchase": VISITS_BEFORE_PURCHASE_SQL,
    "prior_visit_pairs": PRIOR_VISIT_PAIRS_SQL,
    "latest_visit_before_purchase": LATEST_VISIT_BEFORE_PURCHASE_SQL,
    "product_conversion": PRODUCT_CONVERSION_SQL,
    "purchase_gap_histogram": PURCHASE_GAP_HISTOGRAM_SQL,
    "roster_employees_flat": ROSTER_EMPLOYEES_FLAT_SQL,
    "roster_employees_renamed": ROSTER_EMPLOYEES_RENAMED_SQL,
    "department_salary_stats": DEPARTMENT_SALARY_STATS_SQL,
    "count_adults": COUNT_ADULTS_SQL,
    "teenager_names": TEENAGER_NAMES_SQL,
    "people_names_runtime_schema": PEOPLE_NAMES_RUNTIME_SCHEMA_SQL,
    "people_age_plus_one": PEOPLE_AGE_PLUS_ONE_SQL,
    "people_count_by_age": PEOPLE_COUNT_BY_AGE_SQL,
    "people_avg_age_by_age": PEOPLE_AVG_AGE_BY_AGE_SQL,
    "people_typed": PEOPLE_TYPED_SQL,
    "mean_salary_sql_function": MEAN_SALARY_SQL,
    "mean_salary_typed": MEAN_SALARY_SQL,
    "store_addresses_grouped": STORE_ADDRESSES_GROUPED_SQL,
    "store_join_inner": STORE_JOIN_INNER_SQL,
    "store_join_left": STORE_JOIN_LEFT_SQL,
    "store_join_right": STORE_JOIN_RIGHT_SQL,
    "store_rating_sum_count": STORE_RATING_SUM_COUNT_SQL,
    "store_rating_combine": STORE_RATING_SUM_COUNT_SQL,
    "rating_with_primary_address": RATING_WITH_PRIMARY_ADDRESS_SQL,
}
