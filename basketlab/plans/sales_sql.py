"""Reference SQL (DuckDB dialect) of the jobs on revenue, customers and repeat visits, used to test them."""

from __future__ import annotations

from basketlab.plans.reference_sql import _levelwise_ctes, _one_consequent_rules

DAY_SQL = (
    "CASE WHEN regexp_full_match(invoice_date_ws, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(invoice_date_ws, '%m/%d/%Y') AS DATE) END"
)

LINE_VALUES_CTE = f"""
daily AS (
    SELECT stock_code, valid_from, max(price_pence) AS price_pence FROM product_prices
    WHERE valid_from IS NOT NULL AND price_pence IS NOT NULL GROUP BY ALL
),
sold AS (SELECT DISTINCT *, {DAY_SQL} AS day FROM invoice_lines),
priced AS (
    SELECT s.*, s.quantity::BIGINT * (
        SELECT arg_max(d.price_pence, d.valid_from) FROM daily d
        WHERE d.stock_code = s.stock_code AND d.valid_from <= s.day
    ) AS pence
    FROM sold s
)"""

INVOICE_VALUES_SQL = f"""
WITH {LINE_VALUES_CTE}
SELECT invoice_no, CAST(coalesce(sum(pence), 0) AS BIGINT) AS value_pence, count(*) AS lines,
       count(*) - count(pence) AS unpriced_lines
FROM priced GROUP BY invoice_no
"""

CUSTOMER_RFM_SQL = f"""
WITH {LINE_VALUES_CTE},
c AS (
    SELECT customer_id, max(day) FILTER (quantity > 0) AS last_day,
           count(DISTINCT invoice_no) FILTER (quantity > 0) AS invoices,
           CAST(coalesce(sum(pence), 0) AS BIGINT) AS value_pence
    FROM priced WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_day NULLS FIRST) - 1) // (SELECT count(*) FROM c) AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // (SELECT count(*) FROM c) AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY value_pence) - 1) // (SELECT count(*) FROM c) AS INT) AS value_score
FROM c
"""

NEXT_PURCHASES_SQL = f"""
WITH visits AS (
    SELECT DISTINCT customer_id, {DAY_SQL} AS day, stock_code FROM invoice_lines
    WHERE customer_id IS NOT NULL AND quantity > 0 AND {DAY_SQL} IS NOT NULL
),
steps AS (
    SELECT * FROM (
        SELECT customer_id, day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next_day
        FROM (SELECT DISTINCT customer_id, day FROM visits)
    ) WHERE next_day IS NOT NULL
),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM steps),
a AS (SELECT s.*, stock_code AS first_code FROM steps s JOIN visits v ON v.customer_id = s.customer_id AND v.day = s.day),
b AS (SELECT s.*, stock_code AS next_code FROM steps s JOIN visits v ON v.customer_id = s.customer_id AND v.day = s.next_day),
pairs AS (SELECT first_code, next_code, count(*) AS steps FROM a JOIN b USING (customer_id, day) GROUP BY ALL),
rated AS (
    SELECT first_code, next_code, steps, CAST(steps AS DOUBLE) / f.k AS confidence,
           CAST(steps AS DOUBLE) / f.k / (l.k / (SELECT n FROM total)) AS lift
    FROM pairs JOIN (SELECT first_code, count(*) AS k FROM a GROUP BY ALL) f USING (first_code)
    JOIN (SELECT next_code, count(*) AS k FROM b GROUP BY ALL) l USING (next_code)
)
SELECT * FROM rated
WHERE steps >= 2 AND steps >= CAST(0.002 AS DOUBLE) * (SELECT n FROM total) AND confidence >= CAST(0.1 AS DOUBLE)
"""

REPAIR_DESCRIPTIONS_SQL = """
WITH counts AS (
    SELECT stock_code, nullif(trim(description, ' '), '') AS text, count(*) AS n FROM invoice_lines
    WHERE nullif(trim(description, ' '), '') IS NOT NULL GROUP BY ALL
),
usual AS (
    SELECT stock_code, text AS usual FROM counts
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, text) = 1
),
fixed AS (
    SELECT l.*, CASE WHEN nullif(trim(description, ' '), '') IS NULL OR lower(trim(description, ' ')) = lower(usual)
                THEN usual ELSE trim(description, ' ') END AS fixed
    FROM invoice_lines l LEFT JOIN usual u ON u.stock_code = l.stock_code
)
SELECT invoice_no, stock_code, fixed AS description, quantity, invoice_date, invoice_date_ws, customer_id, country,
       loaded_at, fixed IS DISTINCT FROM description AS repaired
FROM fixed
"""

ITEMSET_REVENUE_SQL = f"""
WITH {LINE_VALUES_CTE},
baskets AS (
    SELECT invoice_no AS bid, list_sort(list_distinct(list(description))) AS items FROM invoice_lines GROUP BY invoice_no
),
{_levelwise_ctes(0.002, min_count=2)},
earned AS (SELECT invoice_no AS bid, description, coalesce(sum(pence), 0) AS pence FROM priced GROUP BY ALL),
worth AS (SELECT bid, sum(pence) AS pence FROM earned GROUP BY bid),
held AS (SELECT f.items, f.freq, b.bid FROM fi f JOIN baskets b ON list_has_all(b.items, f.items) WHERE len(f.items) >= 2),
own AS (SELECT items, sum(pence) AS pence FROM held JOIN earned USING (bid) WHERE list_contains(items, description) GROUP BY items),
whole AS (SELECT items, freq, sum(pence) AS pence FROM held JOIN worth USING (bid) GROUP BY ALL)
SELECT items, freq, CAST(own.pence AS BIGINT) AS items_pence, CAST(whole.pence AS BIGINT) AS basket_pence,
       CAST(whole.pence AS DOUBLE) / nullif((SELECT CAST(sum(pence) AS DOUBLE) FROM worth), 0) AS revenue_support
FROM whole JOIN own USING (items)
"""

RULE_BACKTEST_SQL = f"""
WITH dated AS (SELECT invoice_no, description, {DAY_SQL} AS day FROM invoice_lines),
baskets AS (
    SELECT invoice_no AS bid, list_sort(list_distinct(list(description))) AS items FROM dated
    WHERE day < DATE '2023-01-01' GROUP BY invoice_no
),
later AS (
    SELECT invoice_no AS bid, list_sort(list_distinct(list(description))) AS items FROM dated
    WHERE day >= DATE '2023-01-01' GROUP BY invoice_no
),
{_levelwise_ctes(0.002, min_count=2)},
{_one_consequent_rules(0.1)},
kept AS (SELECT * FROM scored WHERE confidence >= CAST(0.1 AS DOUBLE)),
tried AS (
    SELECT k.antecedent, k.consequent, k.confidence, k.lift, count(b.bid) AS later_baskets,
           count(*) FILTER (list_has_all(b.items, k.consequent)) AS hits
    FROM kept k LEFT JOIN later b ON list_has_all(b.items, k.antecedent) GROUP BY ALL
),
popular AS (SELECT [item] AS consequent, count(*) AS k FROM (SELECT unnest(items) AS item FROM later) GROUP BY item)
SELECT antecedent, consequent, confidence, lift, later_baskets,
       CAST(hits AS DOUBLE) / nullif(later_baskets, 0) AS later_confidence,
       CAST(hits AS DOUBLE) / nullif(later_baskets, 0) / (p.k / (SELECT CAST(count(*) AS DOUBLE) FROM later)) AS later_lift
FROM tried LEFT JOIN popular p USING (consequent)
"""

SALES_SQL: dict[str, str] = {
    "invoice_values": INVOICE_VALUES_SQL,
    "customer_rfm": CUSTOMER_RFM_SQL,
    "next_purchases": NEXT_PURCHASES_SQL,
    "repair_descriptions": REPAIR_DESCRIPTIONS_SQL,
    "itemset_revenue": ITEMSET_REVENUE_SQL,
    "rule_backtest": RULE_BACKTEST_SQL,
}
