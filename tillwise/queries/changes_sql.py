"""DuckDB reference SQL for :mod:`tillwise.queries.changes`, implemented as full rebuilds."""

from tillwise.queries.receipts_sql import BASKET_TABLE
from tillwise.queries.upsell_sql import BAYES_MODEL

LATEST_FEED_RECORDS = """
SELECT * FROM line_feed
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY feed_no DESC) = 1"""

LINE_FEED_MERGE = f"""
SELECT line_no, basket_id, ts, item, price, feed_no FROM ({LATEST_FEED_RECORDS}) WHERE NOT voided
UNION ALL SELECT *, NULL FROM receipt_lines ANTI JOIN line_feed USING (line_no)"""


def _with_merged_lines(query: str) -> str:
    return f"""WITH merged AS ({LINE_FEED_MERGE})
SELECT * FROM (WITH receipt_lines AS (FROM merged) SELECT * FROM ({query}))"""


BASKET_TABLE_REFRESH = f"""
SELECT later.*, CASE WHEN earlier.basket_id IS NULL THEN 'inserted'
                     WHEN earlier IS DISTINCT FROM later THEN 'updated'
                     ELSE 'unchanged' END AS change
FROM ({_with_merged_lines(BASKET_TABLE)}) later
LEFT JOIN ({BASKET_TABLE}) earlier ON earlier.basket_id = later.basket_id"""

BAYES_MODEL_REFRESH = _with_merged_lines(BAYES_MODEL)
