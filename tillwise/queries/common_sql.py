"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They follow the definitions as literally as possible, with no regard for scalability, so that they
share no optimisations with the Spark jobs that they validate.
"""

BASKETS = """
contents AS (
    SELECT basket_id, item, count(*) AS units, coalesce(sum(price), 0) AS value
    FROM receipt_lines WHERE basket_id IS NOT NULL AND item IS NOT NULL GROUP BY ALL
),
basket_totals AS (
    SELECT basket_id, count(item) AS cart_size, count(DISTINCT item) AS distinct_products,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_value,
           first(ts ORDER BY line_no) FILTER (ts IS NOT NULL) AS ts
    FROM receipt_lines WHERE basket_id IS NOT NULL GROUP BY ALL
),
baskets AS (
    SELECT *, isodow(ts)::INT AS day_of_week, hour(ts)::INT AS hour,
           coalesce(isodow(ts) >= 6, false)::INT AS is_weekend
    FROM basket_totals
),
sides AS (
    SELECT basket_id, md5('42:' || basket_id) AS draw,
           if(('0x' || draw[:8])::BIGINT % 100 < 20, 'test', 'train') AS split
    FROM baskets
)"""

PRICES = """
prices AS (
    SELECT item AS candidate, sum(price)::DOUBLE / nullif(count(price), 0) AS mean_price
    FROM receipt_lines GROUP BY ALL
)"""

K_VALUES = "lengths AS (SELECT unnest([1, 3, 5]) AS k)"

HIT_COUNTS = """
count(basket_id) AS trials, count(basket_id) FILTER (rank <= k) AS hits,
coalesce(hits / nullif(trials, 0), 0) AS hit_rate"""


def datasets(leak_free: bool = False) -> str:
    """Build the ``datasets`` CTE: one labelled row per candidate and basket with another item."""
    leak_free_flag = int(leak_free)
    return f"""
datasets AS (
    SELECT c.candidate, b.basket_id, s.split, (own.units IS NOT NULL)::INT AS label,
           b.cart_size - {leak_free_flag} * coalesce(own.units, 0) AS cart_size,
           b.distinct_products - {leak_free_flag} * label AS distinct_products,
           (b.total_value - {leak_free_flag} * coalesce(own.value, 0))::DECIMAL(28, 2) AS total_value,
           coalesce(b.day_of_week, 0) AS day_of_week, coalesce(b.hour, 0) AS hour, b.is_weekend
    FROM baskets b JOIN sides s USING (basket_id)
    JOIN (
        SELECT DISTINCT basket_id, candidate
        FROM contents JOIN addon_candidates ON item <> candidate
    ) c USING (basket_id)
    LEFT JOIN contents own ON own.basket_id = b.basket_id AND own.item = c.candidate
)"""


def feature_values_sql(
    table: str, keys: str, hidden: str = "candidate", with_hour: bool = False
) -> str:
    """Build a subquery that unpivots basket features and item counts, except item ``hidden``."""
    columns = [
        "cart_size",
        "distinct_products",
        "total_value",
        "day_of_week",
        "is_weekend",
    ]
    basket_selects = [
        f"SELECT {keys}, '{name}' AS feature, {name}::DOUBLE AS value FROM {table}"
        for name in columns + ["hour"] * with_hour
    ]
    item_select = f"""SELECT {keys}, 'item:' || item, units
    FROM {table} JOIN contents USING (basket_id) WHERE item <> {hidden}"""
    return "(" + "\n    UNION ALL ".join([*basket_selects, item_select]) + ")"


def bayes_model(train_table: str, group_key: str = "candidate") -> str:
    """Build the ``model`` CTE: Bernoulli naive Bayes fit on ``train_table`` per ``group_key``."""
    return f"""
class_sizes AS (
    SELECT {group_key}, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1
    FROM {train_table} GROUP BY ALL
),
model AS (
    SELECT {group_key}, feature, n0, n1,
           count(*) FILTER (value > 0 AND label = 0) AS on0,
           count(*) FILTER (value > 0 AND label = 1) AS on1,
           n1 / (n0 + n1) AS prior, (on0 + 1) / (n0 + 2) AS theta0, (on1 + 1) / (n1 + 2) AS theta1
    FROM {feature_values_sql(train_table, f"{group_key}, label")} JOIN class_sizes USING ({group_key})
    GROUP BY {group_key}, feature, n0, n1
)"""


def bayes_scores(
    table: str, keys: str, group_key: str = "candidate", hidden: str = "candidate"
) -> str:
    """Build the ``scores`` CTE: each row's posterior, using every feature of its ``model``."""
    return f"""
likelihoods AS (
    SELECT {group_key}, {keys}, label, any_value(prior) AS prior,
           sum(ln(if(value > 0, theta1, 1 - theta1)) ORDER BY feature) AS log1,
           sum(ln(if(value > 0, theta0, 1 - theta0)) ORDER BY feature) AS log0
    FROM {table} LEFT JOIN model USING ({group_key})
    LEFT JOIN {feature_values_sql(table, f"{group_key}, {keys}", hidden)} USING ({group_key}, {keys}, feature)
    GROUP BY ALL
),
scores AS (
    SELECT {group_key}, {keys}, label,
           CASE WHEN coalesce(prior, 0) = 0 THEN 0 WHEN prior = 1 THEN 1
                ELSE 1 / (1 + (1 - prior) / prior * exp(log0 - log1)) END AS p
    FROM likelihoods
)"""
