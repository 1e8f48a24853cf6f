"""DuckDB reference SQL for the final results of :mod:`tillwise.queries.streams`."""

from tillwise.queries.changes_sql import LATEST_FEED_RECORDS
from tillwise.queries.common_sql import BASKETS
from tillwise.queries.exports_sql import GOOD_RECORDS
from tillwise.queries.outside_sql import LABELLED_SCORES
from tillwise.queries.receipts_sql import BASKET_TABLE
from tillwise.queries.upsell_sql import BAYES_MODEL, CART_UPSELL

STREAM_CSV_LOAD = GOOD_RECORDS

STREAM_BASKET_TABLE = BASKET_TABLE

STREAM_BAYES_MODEL = BAYES_MODEL

STREAM_CART_UPSELL = CART_UPSELL

STREAM_LINE_UPSERT = f"""
SELECT line_no, feed_no,
       if(line_no IN (SELECT line_no FROM receipt_lines),
          if(voided, 'deleted', 'replaced'), if(voided, 'ignored', 'inserted')) AS outcome,
       if(voided, NULL, basket_id) AS basket_id, if(voided, NULL, ts) AS ts,
       if(voided, NULL, item) AS item, if(voided, NULL, price) AS price
FROM ({LATEST_FEED_RECORDS})"""

STREAM_HOURLY_ATTACH_RATE = f"""WITH {BASKETS}
SELECT anchor_item, target_item, date_trunc('hour', ts) AS hour_start, count(*) AS n_anchor,
       count(t.item) AS n_both, count(t.item) / count(*) AS attach_rate
FROM attach_pairs JOIN contents a ON a.item = anchor_item JOIN baskets USING (basket_id)
LEFT JOIN contents t ON t.basket_id = a.basket_id AND t.item = target_item
WHERE ts IS NOT NULL GROUP BY ALL"""

STREAM_CANDIDATE_RANKINGS = """
SELECT candidate, count(item) AS n_lines, coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
       avg(price) AS mean_price,
       row_number() OVER (ORDER BY n_lines DESC, list_pos)::INT AS popularity_rank,
       if(n_lines > 0, row_number() OVER (ORDER BY n_lines = 0, revenue DESC, candidate), NULL)::INT
           AS revenue_rank
FROM addon_candidates LEFT JOIN receipt_lines ON item = candidate GROUP BY candidate, list_pos"""

STREAM_SCORE_MONITOR = f"""WITH {LABELLED_SCORES}
SELECT scorer, ts::DATE AS day, count(*) AS n, sum(label)::BIGINT AS n_positive,
       count(*) FILTER (label = prediction) AS n_correct, avg(prob) AS mean_prob
FROM judged WHERE ts IS NOT NULL GROUP BY ALL"""
