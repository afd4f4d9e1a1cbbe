"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Tables are views named after the landed tables.  Text compares by code
point in both engines, thresholds are computed in double precision, and
ratios use the same operand order as the jobs.  Frequent itemsets are
counted level by level; ``MINING_LEVELS`` bounds the itemset size the SQL
can find, and tests check that the last level is empty.
"""

from __future__ import annotations

# Deepest itemset level the reference SQL enumerates.
MINING_LEVELS = 8

WEEKDAY_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN dayname(try_strptime({c}, '%m/%d/%Y')) END"
)


def _weekday(col: str) -> str:
    return WEEKDAY_SQL.format(c=col)


DESCRIPTION_BASKETS_CTE = """
baskets AS (
    SELECT invoice_no AS bid, list_sort(list_distinct(list(description))) AS items
    FROM invoice_lines GROUP BY invoice_no
)"""

STOCK_CODE_BASKETS_CTE = """
baskets AS (
    SELECT invoice_no AS bid, list_sort(list_distinct(list(stock_code))) AS items
    FROM invoice_lines GROUP BY invoice_no
)"""

BASKET_FILE_CTE = """
baskets AS (
    SELECT row_number() OVER () AS bid,
           list_sort(list_distinct(list_filter(
               string_split(regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g'), ' '),
               lambda x: x <> ''))) AS items
    FROM basket_text
)"""


def _levelwise_ctes(support: float, threshold: str = "count", levels: int = MINING_LEVELS,
                     min_count: int = 1) -> str:
    """CTEs ``nb`` (basket count) and ``fi`` (items, freq) over a ``baskets`` CTE."""
    if threshold == "count":
        keep = f"count(*) >= ceil(CAST({support!r} AS DOUBLE) * (SELECT n FROM nb))"
    else:
        keep = f"CAST(count(*) AS DOUBLE) / (SELECT n FROM nb) >= CAST({support!r} AS DOUBLE)"
    keep += f" AND count(*) >= {min_count}"
    parts = [
        "nb AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM baskets)",
        "m AS (SELECT DISTINCT bid, unnest(items) AS item FROM baskets)",
        f"l1 AS (SELECT [item] AS items, count(*) AS freq FROM m GROUP BY item HAVING {keep})",
        "fm AS (SELECT bid, item FROM m WHERE item IN (SELECT items[1] FROM l1))",
        "o1 AS (SELECT bid, [item] AS items, item AS last FROM fm)",
    ]
    for k in range(2, levels + 1):
        parts.append(
            f"c{k} AS (SELECT o.bid, list_append(o.items, f.item) AS items, f.item AS last "
            f"FROM o{k - 1} o JOIN fm f ON f.bid = o.bid AND f.item > o.last)"
        )
        parts.append(f"l{k} AS (SELECT items, count(*) AS freq FROM c{k} GROUP BY items HAVING {keep})")
        parts.append(f"o{k} AS (SELECT * FROM c{k} WHERE items IN (SELECT items FROM l{k}))")
    union = " UNION ALL ".join(f"SELECT items, freq FROM l{k}" for k in range(1, levels + 1))
    parts.append(f"fi AS ({union})")
    return ",\n".join(parts)


def _mined(baskets_cte: str, support: float, threshold: str = "count") -> str:
    return f"WITH {baskets_cte},\n{_levelwise_ctes(support, threshold)}\n"


def _one_consequent_rules(min_conf: float) -> str:
    """CTEs ``rules`` and ``scored``: every X -> {y} from ``fi`` and ``nb``."""
    return """
rules AS (
    SELECT z.freq AS fz, y AS cy, list_filter(z.items, lambda x: x <> y) AS antecedent
    FROM fi z, unnest(z.items) AS t(y)
    WHERE len(z.items) >= 2
),
scored AS (
    SELECT r.antecedent, [r.cy] AS consequent,
           CAST(r.fz AS DOUBLE) / x.freq AS confidence,
           (CAST(r.fz AS DOUBLE) / x.freq) / (CAST(s.freq AS DOUBLE) / (SELECT n FROM nb)) AS lift,
           CAST(r.fz AS DOUBLE) / (SELECT n FROM nb) AS support
    FROM rules r JOIN fi x ON x.items = r.antecedent JOIN fi s ON s.items = [r.cy]
)
"""


def _rule_select(min_conf: float) -> str:
    return (
        "SELECT antecedent, consequent, confidence, lift, support FROM scored "
        f"WHERE confidence >= CAST({min_conf!r} AS DOUBLE)"
    )


def _recommend_select() -> str:
    return """
SELECT b.bid AS invoice_no, b.items,
       list_sort(list_distinct(list_filter(coalesce(p.cands, []), lambda c: NOT list_contains(b.items, c)))) AS prediction
FROM baskets b LEFT JOIN (
    SELECT b2.bid, list(r.consequent[1]) AS cands
    FROM baskets b2 JOIN kept r ON list_has_all(b2.items, r.antecedent)
    GROUP BY b2.bid
) p ON p.bid = b.bid
"""


def _apriori_rules(baskets_cte: str, support: float, conf: float, lift: float, min_len: int = 2) -> str:
    return (
        _mined(baskets_cte, support, "fraction")
        + f""",
splits AS (
    SELECT z.items AS zi, z.freq AS fz, m AS mask
    FROM fi z, unnest(range(1, (1 << len(z.items)) - 1)) AS t(m)
    WHERE len(z.items) >= {min_len}
),
sides AS (
    SELECT fz,
           list_filter(zi, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
           list_filter(zi, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent
    FROM splits
),
scored AS (
    SELECT s.antecedent, s.consequent,
           CAST(s.fz AS DOUBLE) / (SELECT n FROM nb) AS support,
           CAST(s.fz AS DOUBLE) / x.freq AS confidence,
           (CAST(s.fz AS DOUBLE) / x.freq) / (CAST(y.freq AS DOUBLE) / (SELECT n FROM nb)) AS lift
    FROM sides s JOIN fi x ON x.items = s.antecedent JOIN fi y ON y.items = s.consequent
)
SELECT antecedent, consequent, support, confidence, lift FROM scored
WHERE confidence >= CAST({conf!r} AS DOUBLE) AND lift >= CAST({lift!r} AS DOUBLE)
"""
    )


PAIRS_CTE = """
pairs AS (
    SELECT DISTINCT a.item AS src, b.item AS dst
    FROM (SELECT DISTINCT invoice_no, description AS item FROM invoice_lines WHERE description IS NOT NULL) a
    JOIN (SELECT DISTINCT invoice_no, description AS item FROM invoice_lines WHERE description IS NOT NULL) b
      ON a.invoice_no = b.invoice_no AND a.item < b.item
)"""

_D = DESCRIPTION_BASKETS_CTE

TOP_ITEMSETS_BY_DESCRIPTION_SQL = _mined(_D, 0.002) + """
SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, '|')) AS INTEGER) AS rank,
       items, CAST(len(items) AS INTEGER) AS items_count, freq
FROM fi WHERE len(items) >= 3
ORDER BY freq DESC, array_to_string(items, '|') LIMIT 20
"""

FREQUENT_ITEMSETS_BY_DESCRIPTION_SQL = _mined(_D, 0.02) + "SELECT items, freq FROM fi"

READ_BASKET_FILE_SQL = "WITH " + BASKET_FILE_CTE.strip() + "\nSELECT items FROM baskets"

BASKET_FILE_ITEMSETS_SQL = _mined(BASKET_FILE_CTE, 0.2) + "SELECT items, freq FROM fi"

STOCK_CODE_ITEMSETS_SQL = _mined(STOCK_CODE_BASKETS_CTE, 0.05) + "SELECT items, freq FROM fi"

STOCK_CODE_RULES_SQL = _mined(STOCK_CODE_BASKETS_CTE, 0.5) + "," + _one_consequent_rules(0.6) + _rule_select(0.6)

STOCK_CODE_RECOMMENDATIONS_SQL = (
    _mined(STOCK_CODE_BASKETS_CTE, 0.5) + "," + _one_consequent_rules(0.6)
    + ", kept AS (" + _rule_select(0.6) + ")" + _recommend_select()
)

DESCRIPTION_RULES_SQL = _mined(_D, 0.002) + "," + _one_consequent_rules(0.1) + _rule_select(0.1)

DESCRIPTION_RECOMMENDATIONS_SQL = (
    _mined(_D, 0.002) + "," + _one_consequent_rules(0.1) + ", kept AS (" + _rule_select(0.1) + ")"
    + _recommend_select()
)

APRIORI_ITEMSETS_BY_DESCRIPTION_SQL = _mined(_D, 0.6, "fraction") + (
    "SELECT items, CAST(freq AS DOUBLE) / (SELECT n FROM nb) AS support FROM fi"
)

APRIORI_RULES_BY_STOCK_CODE_SQL = _apriori_rules(STOCK_CODE_BASKETS_CTE, 0.5, 0.7, 1.2)
APRIORI_RULES_BY_DESCRIPTION_SQL = _apriori_rules(_D, 0.5, 0.7, 1.2)
APRIORI_RULES_LOW_SUPPORT_SQL = _apriori_rules(_D, 0.002, 0.002, 1.2)

ITEMSETS_CONTAINING_ITEM_SQL = _mined(_D, 0.002) + (
    "SELECT items, freq FROM fi WHERE list_contains(items, 'KRAFT CARRIER BAG LARGE')"
)

ITEMSETS_MATCHING_TEXT_SQL = _mined(_D, 0.002) + (
    "SELECT items, freq FROM fi WHERE len(list_filter(items, lambda x: contains(x, 'HEART'))) > 0"
)

ITEMS_TO_ITEMSETS_SQL = _mined(_D, 0.002) + "SELECT unnest(items) AS item, items, freq FROM fi"

_ITEM_STATS = """,
""" + PAIRS_CTE.strip() + """,
firsts AS (SELECT DISTINCT src AS item FROM pairs),
per_item AS (
    SELECT item, count(*) AS sets_with_item, count(*) FILTER (WHERE len(items) > 1) AS multi
    FROM (SELECT unnest(items) AS item, items FROM fi) GROUP BY item
)
"""

ITEM_ITEMSET_SHARE_SQL = _mined(_D, 0.002) + _ITEM_STATS + """
SELECT f.item, CASE WHEN (SELECT count(*) FROM fi) = 0 THEN 0.0
                    ELSE CAST(coalesce(p.sets_with_item, 0) AS DOUBLE) / (SELECT count(*) FROM fi) END AS share
FROM firsts f LEFT JOIN per_item p USING (item)
"""

ITEM_MULTI_SHARE_SQL = _mined(_D, 0.002) + _ITEM_STATS + """
SELECT f.item, CAST(p.multi AS DOUBLE) / p.sets_with_item AS share
FROM firsts f LEFT JOIN per_item p USING (item)
"""

ITEM_OCCURRENCES_SQL = _mined(_D, 0.002) + _ITEM_STATS + """
SELECT f.item, CAST(coalesce(p.sets_with_item, 0) AS BIGINT) AS occurrences
FROM firsts f LEFT JOIN per_item p USING (item)
"""

ITEMSETS_MIN_SIZE_SQL = _mined(_D, 0.002) + (
    "SELECT items, CAST(len(items) AS INTEGER) AS items_count, freq FROM fi WHERE len(items) >= 3"
)


def _ranked_of_size(k: int) -> str:
    return _mined(_D, 0.002) + f"""
SELECT CAST(row_number() OVER (ORDER BY freq DESC, array_to_string(items, '|')) AS INTEGER) AS rank, items, freq
FROM fi WHERE len(items) = {k}
"""


RANKED_PAIRS_SQL = _ranked_of_size(2)
RANKED_TRIPLES_SQL = _ranked_of_size(3)

LONGEST_ITEMSETS_SQL = _mined(_D, 0.002) + """
SELECT CAST(row_number() OVER (ORDER BY len(items) DESC, array_to_string(items, '|')) AS INTEGER) AS rank,
       items, CAST(len(items) AS INTEGER) AS items_count, freq
FROM fi ORDER BY len(items) DESC, array_to_string(items, '|') LIMIT 5
"""

ITEMSETS_ROUNDTRIP_SQL = FREQUENT_ITEMSETS_BY_DESCRIPTION_SQL.replace("0.02", "0.002")

BASKET_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT invoice_no, description AS item FROM invoice_lines WHERE description IS NOT NULL)
SELECT a.invoice_no, a.item AS src, b.item AS dst
FROM m a JOIN m b ON a.invoice_no = b.invoice_no AND a.item < b.item
"""

COPURCHASE_PAIRS_SQL = "WITH " + PAIRS_CTE.strip() + "\nSELECT src, dst FROM pairs"

EDGE_VERTICES_SQL = "WITH " + PAIRS_CTE.strip() + """
SELECT DISTINCT vertex FROM (SELECT src AS vertex FROM pairs UNION ALL SELECT dst FROM pairs)
"""

PAIR_GRAPH_VERTICES_SQL = "WITH " + PAIRS_CTE.strip() + """,
v AS (SELECT DISTINCT vertex FROM (SELECT src AS vertex FROM pairs UNION ALL SELECT dst FROM pairs))
SELECT CAST(row_number() OVER (ORDER BY vertex) - 1 AS BIGINT) AS id, vertex AS label FROM v
"""

PAIR_GRAPH_EDGES_SQL = "WITH " + PAIRS_CTE.strip() + """,
v AS (SELECT DISTINCT vertex FROM (SELECT src AS vertex FROM pairs UNION ALL SELECT dst FROM pairs)),
ids AS (SELECT CAST(row_number() OVER (ORDER BY vertex) - 1 AS BIGINT) AS id, vertex FROM v)
SELECT s.id AS src_id, d.id AS dst_id, p.src, p.dst
FROM pairs p JOIN ids s ON s.vertex = p.src JOIN ids d ON d.vertex = p.dst
"""

FREQUENT_PAIR_GRAPH_SQL = _mined(_D, 0.002) + """,
pairs AS (SELECT items[1] AS src, items[2] AS dst FROM fi WHERE len(items) = 2),
v AS (SELECT DISTINCT vertex FROM (SELECT src AS vertex FROM pairs UNION ALL SELECT dst FROM pairs)),
ids AS (SELECT CAST(row_number() OVER (ORDER BY vertex) - 1 AS BIGINT) AS id, vertex FROM v)
SELECT s.id AS src_id, d.id AS dst_id, p.src, p.dst
FROM pairs p JOIN ids s ON s.vertex = p.src JOIN ids d ON d.vertex = p.dst
"""

WEIGHTED_PAIR_EDGES_SQL = """
WITH m AS (SELECT DISTINCT invoice_no, description AS item FROM invoice_lines WHERE description IS NOT NULL)
SELECT a.item AS src, b.item AS dst, count(*) AS weight
FROM m a JOIN m b ON a.invoice_no = b.invoice_no AND a.item < b.item
GROUP BY a.item, b.item
"""

COPURCHASE_COMPONENTS_SQL = _mined(_D, 0.002).replace("WITH ", "WITH RECURSIVE ", 1) + """,
e AS (SELECT items[1] AS a, items[2] AS b FROM fi WHERE len(items) = 2
      UNION SELECT items[2], items[1] FROM fi WHERE len(items) = 2),
reach(v, r) AS (
    SELECT DISTINCT a, a FROM e
    UNION
    SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r
),
comp AS (SELECT v, min(r) AS component FROM reach GROUP BY v)
SELECT v AS item, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""

_INVOICE_COLS = "invoice_no, stock_code, description, quantity, invoice_date, invoice_date_ws"
# Arrival times as plain UTC timestamps, the way Spark returns them.
_LOADED_AT = "timezone('UTC', loaded_at)"

STAGE_INVOICES_SQL = f"""
SELECT {_INVOICE_COLS}, {_weekday('invoice_date_ws')} AS weekday, customer_id, country, {_LOADED_AT} AS loaded_at
FROM invoice_lines
"""

DEDUPE_INVOICE_LINES_SQL = (
    f"SELECT DISTINCT {_INVOICE_COLS}, customer_id, country, {_LOADED_AT} AS loaded_at FROM invoice_lines"
)

INVALID_INVOICE_DATES_SQL = """
WITH v AS (
    SELECT *,
      coalesce(regexp_full_match(invoice_date_ws, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
               AND try_strptime(invoice_date_ws, '%m/%d/%Y') IS NOT NULL, false) AS day_ok,
      coalesce(regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
               AND try_strptime(split_part(invoice_date, ' ', 1), '%m/%d/%Y') IS NOT NULL
               AND TRY_CAST(split_part(split_part(invoice_date, ' ', 2), ':', 1) AS INTEGER) <= 23
               AND TRY_CAST(split_part(split_part(invoice_date, ' ', 2), ':', 2) AS INTEGER) <= 59, false) AS time_ok
    FROM invoice_lines
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, invoice_date_ws, customer_id, country,
       timezone('UTC', loaded_at) AS loaded_at,
       CASE WHEN NOT day_ok AND NOT time_ok THEN 'both' WHEN NOT day_ok THEN 'day' ELSE 'time' END AS reason
FROM v WHERE NOT day_ok OR NOT time_ok
"""

INVOICE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, invoice_no, stock_code, description, quantity, invoice_date,
       invoice_date_ws, customer_id, country, {_LOADED_AT} AS loaded_at
FROM invoice_lines
WINDOW w AS (ORDER BY loaded_at NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
             description NULLS FIRST, quantity NULLS FIRST, invoice_date NULLS FIRST,
             invoice_date_ws NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST)
QUALIFY rank <= 20
"""

BASKET_ITEMS_SQL = "SELECT DISTINCT invoice_no, stock_code FROM invoice_lines"

BASKETS_BY_DESCRIPTION_SQL = (
    "SELECT invoice_no, list_sort(list_distinct(list(description))) AS items FROM invoice_lines GROUP BY invoice_no"
)

BASKETS_BY_STOCK_CODE_SQL = (
    "SELECT invoice_no, list_sort(list_distinct(list(stock_code))) AS items FROM invoice_lines GROUP BY invoice_no"
)

SUPPORT_THRESHOLD_SQL = """
SELECT m.membership_rows, b.baskets, CAST(0.05 AS DOUBLE) * m.membership_rows AS row_threshold,
       CAST(ceil(CAST(0.05 AS DOUBLE) * b.baskets) AS BIGINT) AS min_count
FROM (SELECT count(*) AS membership_rows FROM (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines)) m,
     (SELECT count(DISTINCT invoice_no) AS baskets FROM invoice_lines) b
"""

BASKETS_AS_TEXT_SQL = """
SELECT invoice_no, array_to_string(list_sort(list_distinct(list(description))), ',') AS line
FROM invoice_lines GROUP BY invoice_no
"""

ONE_HOT_BASKETS_SQL = """
WITH vocab AS (
    SELECT description AS item, CAST(row_number() OVER (ORDER BY description) - 1 AS INTEGER) AS idx
    FROM (SELECT DISTINCT description FROM invoice_lines WHERE description IS NOT NULL)
)
SELECT l.invoice_no, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       list_sort(list_distinct(list(v.idx))) AS indices
FROM invoice_lines l LEFT JOIN vocab v ON v.item = l.description
GROUP BY l.invoice_no
"""

PRODUCT_LINE_COUNTS_SQL = """
SELECT description, count(quantity) AS qcount,
       CAST(row_number() OVER (ORDER BY count(quantity) DESC, description ASC NULLS LAST) AS INTEGER) AS rank
FROM invoice_lines GROUP BY description
"""

PRODUCT_GROUP_COUNTS_SQL = """
SELECT description, count(description) AS count
FROM (SELECT description, count(quantity) AS qcount FROM invoice_lines GROUP BY description)
GROUP BY description
"""

PRODUCT_DAYS_SQL = "SELECT DISTINCT description, invoice_date_ws AS purchase_date FROM invoice_lines"

PRODUCTS_PER_DAY_SQL = """
SELECT purchase_date, count(purchase_date) AS count
FROM (SELECT DISTINCT description, invoice_date_ws AS purchase_date FROM invoice_lines)
GROUP BY purchase_date
"""

CUSTOMER_PRODUCT_COUNTS_SQL = """
SELECT description, customer_id, count(quantity) AS qcount,
       row_number() OVER (ORDER BY count(quantity) ASC, description ASC NULLS FIRST,
                          customer_id ASC NULLS FIRST) AS rank
FROM invoice_lines GROUP BY description, customer_id
"""

PRODUCTS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(customer_id) AS count
FROM (SELECT DISTINCT description, customer_id FROM invoice_lines)
GROUP BY customer_id
"""

CUSTOMER_PRODUCT_DAY_COUNTS_SQL = f"""
SELECT description, customer_id, {_weekday('invoice_date_ws')} AS weekday, invoice_date_ws,
       count(quantity) AS qcount
FROM invoice_lines GROUP BY ALL
"""

_GROUPS = f"""
groups AS (
    SELECT DISTINCT description, customer_id, {_weekday('invoice_date_ws')} AS weekday, invoice_date_ws
    FROM invoice_lines
)"""

WEEKDAY_CUBE_SQL = "WITH " + _GROUPS.strip() + """
SELECT weekday, false AS is_total, count(*) AS count FROM groups GROUP BY weekday
UNION ALL
SELECT NULL, true, count(*) FROM groups
"""

WEEKDAY_COUNT_HISTOGRAM_SQL = "WITH " + _GROUPS.strip() + """,
cube AS (
    SELECT CAST(count(*) AS DOUBLE) AS x FROM groups GROUP BY weekday
    UNION ALL SELECT CAST(count(*) AS DOUBLE) FROM groups
),
lim AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM cube),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 11) t(b)),
edges AS (SELECT bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end FROM bins, lim),
assigned AS (
    SELECT CASE WHEN lim.hi = lim.lo THEN 1
                ELSE 1 + (SELECT count(*) FROM range(1, 10) t(j) WHERE cube.x >= lim.lo + j * lim.w) END AS bin
    FROM cube, lim
)
SELECT e.bin, e.bin_start, e.bin_end, count(a.bin) AS count
FROM edges e LEFT JOIN assigned a ON a.bin = e.bin GROUP BY e.bin, e.bin_start, e.bin_end
"""

DISTINCT_ITEMS_SQL = "SELECT DISTINCT description FROM invoice_lines"

_SHORT_STORE = "right(CAST(store_id AS VARCHAR), 4)"
_POS_DATE = (
    "CASE WHEN regexp_full_match(CAST(day_id AS VARCHAR), '[0-9]{8}') "
    "THEN CAST(try_strptime(CAST(day_id AS VARCHAR), '%Y%m%d') AS DATE) END"
)

PREPARE_POS_SQL = f"""
SELECT pos_transaction_id, {_SHORT_STORE} AS store_id, day_id, item_transaction_qty, deal_id, {_POS_DATE} AS date
FROM pos_lines
"""

POS_BASKET_SIZES_SQL = f"""
SELECT pos_transaction_id, {_SHORT_STORE} AS store_id, {_POS_DATE} AS date,
       CAST(sum(item_transaction_qty) AS BIGINT) AS basket_size
FROM pos_lines GROUP BY ALL
"""

STORE_DEAL_COUNTS_SQL = f"""
SELECT store_id, count(*) AS num_deals,
       CAST(row_number() OVER (ORDER BY store_id ASC NULLS FIRST) AS INTEGER) AS store_alias
FROM (SELECT DISTINCT {_SHORT_STORE} AS store_id, deal_id FROM pos_lines)
GROUP BY store_id
"""

BASKET_SIZE_TRAINING_TABLE_SQL = f"""
WITH sizes AS ({POS_BASKET_SIZES_SQL}), stores AS ({STORE_DEAL_COUNTS_SQL})
SELECT s.pos_transaction_id, s.store_id, s.date, s.basket_size, t.num_deals, t.store_alias,
       CAST(month(s.date) AS INTEGER) AS monthnum
FROM sizes s JOIN stores t ON t.store_id = s.store_id
"""

STORE_FEATURES_SQL = """
SELECT store_id,
       CASE WHEN lighting_count IS NULL OR snowthrower_count IS NULL OR golf_count IS NULL THEN NULL
            ELSE [lighting_count, snowthrower_count, golf_count] END AS features
FROM store_departments
"""

STREAM_PRODUCT_LINE_COUNTS_SQL = "SELECT description, count(quantity) AS qcount FROM invoice_lines GROUP BY description"

STREAM_BASKET_UPSERT_SQL = f"""
SELECT invoice_no, list_sort(list_distinct(list(description))) AS items, max({_LOADED_AT}) AS last_loaded_at
FROM invoice_lines GROUP BY invoice_no
"""

STREAM_DAILY_PRODUCTS_SQL = """
WITH d AS (
    SELECT CAST(CASE WHEN regexp_full_match(invoice_date_ws, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(invoice_date_ws, '%m/%d/%Y') END AS DATE) AS day, description, loaded_at
    FROM invoice_lines
)
SELECT day, count(DISTINCT description) AS products
FROM d
WHERE day IS NOT NULL AND description IS NOT NULL
  AND epoch_us(loaded_at) <= (CAST(day - DATE '1970-01-01' AS BIGINT) + 8) * 86400000000
GROUP BY day
"""

MERGE_INVOICE_LOADS_SQL = "SELECT DISTINCT * FROM (" + STAGE_INVOICES_SQL + ")"

BASKET_STATS_BY_WEEKDAY_SQL = """
WITH per_invoice AS (
    SELECT {wd} AS weekday, invoice_no, count(DISTINCT description) AS items
    FROM invoice_lines GROUP BY ALL
)
SELECT weekday, count(*) AS invoices, avg(items) AS avg_items, CAST(max(items) AS BIGINT) AS max_items
FROM per_invoice GROUP BY weekday
""".replace("{wd}", _weekday("invoice_date_ws"))

RETURNS_BY_PRODUCT_SQL = """
SELECT description, count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS return_lines,
       CAST(-sum(quantity) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS units_returned,
       CAST(count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS DOUBLE) / count(*) AS return_share
FROM invoice_lines GROUP BY description
HAVING count(*) FILTER (WHERE starts_with(invoice_no, 'C')) > 0
"""

RULE_COVERAGE_BY_COUNTRY_SQL = (
    _mined(_D, 0.002) + "," + _one_consequent_rules(0.1) + ", kept AS (" + _rule_select(0.1) + "),"
    + "recs AS (" + _recommend_select() + "),"
    + """
countries AS (SELECT invoice_no, min(country) AS country FROM invoice_lines GROUP BY invoice_no)
SELECT c.country, count(*) AS invoices, count(*) FILTER (WHERE len(r.prediction) > 0) AS covered,
       CAST(count(*) FILTER (WHERE len(r.prediction) > 0) AS DOUBLE) / count(*) AS coverage
FROM recs r JOIN countries c USING (invoice_no)
GROUP BY c.country
"""
)

REFERENCE_SQL: dict[str, str] = {
    "top_itemsets_by_description": TOP_ITEMSETS_BY_DESCRIPTION_SQL,
    "frequent_itemsets_by_description": FREQUENT_ITEMSETS_BY_DESCRIPTION_SQL,
    "basket_file_itemsets": BASKET_FILE_ITEMSETS_SQL,
    "read_basket_file": READ_BASKET_FILE_SQL,
    "stock_code_itemsets": STOCK_CODE_ITEMSETS_SQL,
    "stock_code_rules": STOCK_CODE_RULES_SQL,
    "stock_code_recommendations": STOCK_CODE_RECOMMENDATIONS_SQL,
    "description_rules": DESCRIPTION_RULES_SQL,
    "description_recommendations": DESCRIPTION_RECOMMENDATIONS_SQL,
    "apriori_itemsets_by_description": APRIORI_ITEMSETS_BY_DESCRIPTION_SQL,
    "apriori_rules_by_stock_code": APRIORI_RULES_BY_STOCK_CODE_SQL,
    "apriori_rules_by_description": APRIORI_RULES_BY_DESCRIPTION_SQL,
    "apriori_rules_low_support": APRIORI_RULES_LOW_SUPPORT_SQL,
    "itemsets_containing_item": ITEMSETS_CONTAINING_ITEM_SQL,
    "itemsets_matching_text": ITEMSETS_MATCHING_TEXT_SQL,
    "items_to_itemsets": ITEMS_TO_ITEMSETS_SQL,
    "item_itemset_share": ITEM_ITEMSET_SHARE_SQL,
    "item_multi_share": ITEM_MULTI_SHARE_SQL,
    "item_occurrences": ITEM_OCCURRENCES_SQL,
    "itemsets_min_size": ITEMSETS_MIN_SIZE_SQL,
    "ranked_pairs": RANKED_PAIRS_SQL,
    "ranked_triples": RANKED_TRIPLES_SQL,
    "longest_itemsets": LONGEST_ITEMSETS_SQL,
    "itemsets_roundtrip": ITEMSETS_ROUNDTRIP_SQL,
    "basket_pairs": BASKET_PAIRS_SQL,
    "copurchase_pairs_export": COPURCHASE_PAIRS_SQL,
    "pair_list_roundtrip": COPURCHASE_PAIRS_SQL,
    "edge_vertices": EDGE_VERTICES_SQL,
    "pair_graph_vertices": PAIR_GRAPH_VERTICES_SQL,
    "pair_graph_edges": PAIR_GRAPH_EDGES_SQL,
    "frequent_pair_graph": FREQUENT_PAIR_GRAPH_SQL,
    "weighted_pair_edges": WEIGHTED_PAIR_EDGES_SQL,
    "copurchase_components": COPURCHASE_COMPONENTS_SQL,
    "stage_invoices": STAGE_INVOICES_SQL,
    "dedupe_invoice_lines": DEDUPE_INVOICE_LINES_SQL,
    "invalid_invoice_dates": INVALID_INVOICE_DATES_SQL,
    "invoice_preview": INVOICE_PREVIEW_SQL,
    "basket_items": BASKET_ITEMS_SQL,
    "baskets_by_description": BASKETS_BY_DESCRIPTION_SQL,
    "baskets_by_stock_code": BASKETS_BY_STOCK_CODE_SQL,
    "support_threshold": SUPPORT_THRESHOLD_SQL,
    "baskets_as_text": BASKETS_AS_TEXT_SQL,
    "one_hot_baskets": ONE_HOT_BASKETS_SQL,
    "product_line_counts": PRODUCT_LINE_COUNTS_SQL,
    "product_group_counts": PRODUCT_GROUP_COUNTS_SQL,
    "product_days": PRODUCT_DAYS_SQL,
    "products_per_day": PRODUCTS_PER_DAY_SQL,
    "customer_product_counts": CUSTOMER_PRODUCT_COUNTS_SQL,
    "products_per_customer": PRODUCTS_PER_CUSTOMER_SQL,
    "customer_product_day_counts": CUSTOMER_PRODUCT_DAY_COUNTS_SQL,
    "weekday_cube": WEEKDAY_CUBE_SQL,
    "weekday_count_histogram": WEEKDAY_COUNT_HISTOGRAM_SQL,
    "distinct_items": DISTINCT_ITEMS_SQL,
    "prepare_pos": PREPARE_POS_SQL,
    "pos_basket_sizes": POS_BASKET_SIZES_SQL,
    "store_deal_counts": STORE_DEAL_COUNTS_SQL,
    "basket_size_training_table": BASKET_SIZE_TRAINING_TABLE_SQL,
    "store_features": STORE_FEATURES_SQL,
    "stream_stage_invoices": STAGE_INVOICES_SQL,
    "stream_product_line_counts": STREAM_PRODUCT_LINE_COUNTS_SQL,
    "stream_basket_upsert": STREAM_BASKET_UPSERT_SQL,
    "stream_daily_products": STREAM_DAILY_PRODUCTS_SQL,
    "merge_invoice_loads": MERGE_INVOICE_LOADS_SQL,
    "basket_stats_by_weekday": BASKET_STATS_BY_WEEKDAY_SQL,
    "returns_by_product": RETURNS_BY_PRODUCT_SQL,
    "rule_coverage_by_country": RULE_COVERAGE_BY_COUNTRY_SQL,
}
