"""DuckDB reference SQL for :mod:`tillwise.queries.receipts`."""

from tillwise.queries import ANCHOR, TARGET
from tillwise.queries.common_sql import BASKETS

RECEIPT_PREVIEW = """
SELECT *, count(*) OVER () AS total_rows FROM receipt_lines ORDER BY line_no LIMIT 5"""

RECEIPT_PROFILE = """
SELECT count(*) AS n_lines, count(DISTINCT basket_id) AS n_baskets, count(DISTINCT item) AS n_items,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM receipt_lines"""

BASKET_QUALITY_REPORT = """
WITH per_basket AS (
    SELECT count(DISTINCT ts) AS times, count(item) AS items, count(price) AS prices,
           first(ts ORDER BY line_no) FILTER (ts IS NOT NULL) > min(ts) AS starts_late
    FROM receipt_lines WHERE basket_id IS NOT NULL GROUP BY basket_id
)
SELECT 'line_without_basket' AS finding, count(*) AS n FROM receipt_lines WHERE basket_id IS NULL
UNION ALL SELECT 'line_without_ts', count(*) FROM receipt_lines WHERE ts IS NULL
UNION ALL SELECT 'line_without_item', count(*) FROM receipt_lines WHERE item IS NULL
UNION ALL SELECT 'line_without_price', count(*) FROM receipt_lines WHERE price IS NULL
UNION ALL SELECT 'line_negative_price', count(*) FROM receipt_lines WHERE price < 0
UNION ALL SELECT 'basket_without_ts', count(*) FROM per_basket WHERE times = 0
UNION ALL SELECT 'basket_without_item', count(*) FROM per_basket WHERE items = 0
UNION ALL SELECT 'basket_without_price', count(*) FROM per_basket WHERE prices = 0
UNION ALL SELECT 'basket_mixed_ts', count(*) FROM per_basket WHERE times > 1
UNION ALL SELECT 'basket_first_not_earliest', count(*) FROM per_basket WHERE starts_late"""

ITEM_PRICES = """
SELECT item, count(*) AS n_lines, count(price) AS n_priced,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
       revenue::DOUBLE / nullif(n_priced, 0) AS mean_price
FROM receipt_lines WHERE item IS NOT NULL GROUP BY item"""

ITEM_MIX_DRIFT = """
WITH sold AS (
    SELECT date_trunc('week', ts)::DATE AS sold_in, item
    FROM receipt_lines WHERE ts IS NOT NULL AND item IS NOT NULL
),
mixes AS (
    SELECT week_start, count(*) FILTER (sold_in = week_start) AS now,
           count(*) FILTER (sold_in < week_start) AS earlier
    FROM (SELECT DISTINCT sold_in AS week_start FROM sold) JOIN sold ON sold_in <= week_start
    WHERE week_start > (SELECT min(sold_in) FROM sold) GROUP BY week_start, item
),
shares AS (
    SELECT *, now / sum(now) OVER week - earlier / sum(earlier) OVER week AS shift
    FROM mixes WINDOW week AS (PARTITION BY week_start)
)
SELECT week_start, sum(now)::BIGINT AS n_lines, count(*) FILTER (earlier = 0) AS n_new_items,
       sum(abs(shift)) / 2 AS drift
FROM shares GROUP BY ALL"""

LINES_WITHOUT_CANDIDATES = """
SELECT * FROM receipt_lines ANTI JOIN addon_candidates ON item = candidate"""

CANDIDATE_LINES = (
    "SELECT * FROM receipt_lines SEMI JOIN addon_candidates ON item = candidate"
)

ANCHOR_COHORT = f"""
SELECT * FROM receipt_lines
WHERE basket_id IN (SELECT basket_id FROM receipt_lines WHERE item = '{ANCHOR}')"""

BASKET_TABLE = f"WITH {BASKETS} SELECT * FROM baskets"

FEATURE_TABLE = f"""WITH {BASKETS}
SELECT * FROM (
    SELECT basket_id, list(item ORDER BY item) AS item_names,
           list(units ORDER BY item) AS item_counts
    FROM contents GROUP BY ALL
) JOIN baskets USING (basket_id)"""

ITEM_COUNT_MATRIX = f"""WITH {BASKETS},
cells AS (
    SELECT basket_id, unnest((SELECT list(DISTINCT item) FROM contents)) AS item
    FROM baskets WHERE cart_size > 0
)
SELECT basket_id, list(coalesce(units, 0) ORDER BY item) AS counts
FROM cells LEFT JOIN contents USING (basket_id, item) GROUP BY ALL"""

PRESENCE_LABELS = f"""
SELECT basket_id, count(*) FILTER (item = '{TARGET}') AS target_lines,
       (target_lines > 0)::INT AS label
FROM receipt_lines WHERE basket_id IS NOT NULL GROUP BY basket_id"""

BASKETS_WITHOUT_CANDIDATES = f"""WITH {BASKETS}
SELECT basket_id, cart_size FROM baskets
WHERE basket_id NOT IN (SELECT basket_id FROM contents JOIN addon_candidates ON item = candidate)"""

ATTACH_RATES_ALL_PAIRS = f"""WITH {BASKETS},
holders AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM contents)
SELECT a.item AS anchor_item, t.item AS target_item, a.n AS n_anchor, t.n AS n_target,
       count(*) AS n_both, n_both / a.n AS attach_rate,
       attach_rate / (t.n / (SELECT count(DISTINCT basket_id) FROM contents)) AS lift
FROM holders a JOIN holders t ON a.basket_id = t.basket_id AND a.item <> t.item
GROUP BY a.item, t.item, a.n, t.n"""
