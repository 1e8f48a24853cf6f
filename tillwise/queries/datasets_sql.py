"""DuckDB reference SQL for :mod:`tillwise.queries.datasets`."""

from tillwise.queries.common_sql import BASKETS, datasets, feature_values_sql

BASKET_SPLIT = f"""WITH {BASKETS}
SELECT basket_id, split, count(*) AS n_lines FROM sides JOIN receipt_lines USING (basket_id)
GROUP BY ALL"""

BASKET_SPLIT_EXACT = f"""WITH {BASKETS}
SELECT basket_id, row_number() OVER (ORDER BY draw, basket_id) AS draw_no,
       if(draw_no <= ceil(count(*) OVER () / 5), 'test', 'train') AS split
FROM sides"""

_WITH_ITEM_LISTS = """
SELECT candidate, basket_id, split, label,
       list(item ORDER BY item) AS item_names, list(units ORDER BY item) AS item_counts,
       cart_size, distinct_products, total_value, day_of_week, hour, is_weekend
FROM datasets JOIN contents USING (basket_id) WHERE item <> candidate GROUP BY ALL"""

CANDIDATE_DATASETS = f"WITH {BASKETS}, {datasets()} {_WITH_ITEM_LISTS}"

CANDIDATE_DATASETS_LEAK_FREE = (
    f"WITH {BASKETS}, {datasets(leak_free=True)} {_WITH_ITEM_LISTS}"
)

_CORRELATIONS = """(
    SELECT candidate, measure, count(*) AS n_rows,
           if(min(value) < max(value) AND min(label) < max(label), corr(value, label), NULL) AS r
    FROM (
        SELECT candidate, label, cart_size::DOUBLE AS cart_size,
               distinct_products::DOUBLE AS distinct_products, total_value::DOUBLE AS total_value,
               (cart_size - list_sum(item_counts))::DOUBLE AS remainder
        FROM ({rows})
    ) UNPIVOT (value FOR measure IN (cart_size, distinct_products, total_value, remainder))
    GROUP BY candidate, measure
)"""

LABEL_LEAK_AUDIT = f"""
SELECT candidate, measure, coalesce(standard.n_rows, 0) AS n_rows,
       standard.r AS corr_standard, leak_free.r AS corr_leak_free
FROM (
    SELECT candidate,
           unnest(['cart_size', 'distinct_products', 'total_value', 'remainder']) AS measure
    FROM addon_candidates
)
LEFT JOIN {_CORRELATIONS.format(rows=CANDIDATE_DATASETS)} standard USING (candidate, measure)
LEFT JOIN {_CORRELATIONS.format(rows=CANDIDATE_DATASETS_LEAK_FREE)} leak_free
    USING (candidate, measure)"""

ELIGIBLE_CANDIDATES = f"""WITH {BASKETS}, {datasets()}
SELECT basket_id, candidate, list_pos FROM datasets JOIN addon_candidates USING (candidate)
WHERE label = 0"""

HOLDOUT_TRIALS = f"""WITH {BASKETS}
SELECT basket_id, item AS held_out, units AS removed_lines, cart_size - units AS remaining_lines,
       (SELECT count(*) FROM addon_candidates) + 1 - count(*) OVER (PARTITION BY basket_id)
           AS n_eligible
FROM contents JOIN addon_candidates ON item = candidate
JOIN baskets USING (basket_id) JOIN sides USING (basket_id)
WHERE split = 'test' AND cart_size > units"""

BINARY_FEATURES = f"""WITH {BASKETS}
SELECT basket_id, 'item:' || item AS feature FROM contents
UNION ALL
SELECT basket_id, feature FROM (FROM baskets WHERE cart_size > 0) UNPIVOT (
    value FOR feature IN (cart_size, distinct_products, total_value, day_of_week, hour, is_weekend)
) WHERE value > 0"""

CANDIDATE_SCALERS = f"""WITH {BASKETS}, {datasets()},
train AS (FROM datasets WHERE split = 'train'),
sparse AS {feature_values_sql("train", "candidate, basket_id")},
dense AS (
    SELECT candidate, feature, coalesce(value, 0) AS x
    FROM train JOIN (SELECT DISTINCT candidate, feature FROM sparse) USING (candidate)
    LEFT JOIN sparse USING (candidate, basket_id, feature)
)
SELECT candidate, feature, count(*) AS n_rows, avg(x) AS mean,
       if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM dense GROUP BY candidate, feature"""

ALIGNED_TEST_COUNTS = f"""WITH {BASKETS}, {datasets()},
test AS (FROM datasets WHERE split = 'test'),
vocabulary AS (
    SELECT DISTINCT candidate, item FROM datasets JOIN contents USING (basket_id)
    WHERE split = 'train' AND item <> candidate
),
laid_out AS (
    SELECT candidate, basket_id, list(coalesce(units, 0) ORDER BY item) AS counts
    FROM test JOIN vocabulary USING (candidate) LEFT JOIN contents USING (basket_id, item)
    GROUP BY ALL
),
unseen AS (
    SELECT candidate, basket_id, sum(units) AS lines
    FROM test JOIN contents USING (basket_id) ANTI JOIN vocabulary USING (candidate, item)
    WHERE item <> candidate GROUP BY ALL
)
SELECT candidate, basket_id, label, coalesce(counts, []) AS counts,
       coalesce(lines, 0)::BIGINT AS dropped_lines
FROM test LEFT JOIN laid_out USING (candidate, basket_id)
LEFT JOIN unseen USING (candidate, basket_id)"""
