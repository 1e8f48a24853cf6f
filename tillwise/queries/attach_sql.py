"""DuckDB reference SQL for the :mod:`tillwise.queries.attach` queries that need no fitting."""

from tillwise.queries import ANCHOR, TARGET
from tillwise.queries.common_sql import BASKETS, feature_values_sql

_COHORT = f"""{BASKETS},
cohort AS (
    SELECT basket_id,
           (basket_id IN (SELECT basket_id FROM contents WHERE item = '{TARGET}'))::INT AS label,
           cart_size, distinct_products, total_value,
           coalesce(day_of_week, 0) AS day_of_week, coalesce(hour, 0) AS hour, is_weekend
    FROM baskets WHERE basket_id IN (SELECT basket_id FROM contents WHERE item = '{ANCHOR}')
),
quotas AS (
    SELECT cohort.*, row_number() OVER (PARTITION BY label ORDER BY draw, basket_id) AS place,
           ceil(count(*) OVER () / 5) AS tests,
           floor(tests * sum(label) OVER () / count(*) OVER () + 0.5) AS positive_tests
    FROM cohort JOIN sides USING (basket_id)
),
stratified AS (
    SELECT *, if(place <= if(label = 1, positive_tests, tests - positive_tests), 'test', 'train')
        AS split
    FROM quotas
)"""

ATTACH_DATASET = f"""WITH {_COHORT}
SELECT basket_id, label, list(item ORDER BY item) AS item_names,
       list(units ORDER BY item) AS item_counts,
       cart_size, distinct_products, total_value, day_of_week, hour, is_weekend
FROM cohort JOIN contents USING (basket_id) WHERE item <> '{TARGET}' GROUP BY ALL"""

ATTACH_SPLIT = f"WITH {_COHORT} SELECT basket_id, label, split FROM stratified"

CLASS_BALANCE = f"""WITH {_COHORT}
SELECT scope, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative, avg(label) AS positive_rate
FROM (SELECT unnest(['all', 'train', 'test']) AS scope)
LEFT JOIN stratified ON scope IN ('all', split) GROUP BY ALL"""

MAJORITY_BASELINE = f"""WITH {_COHORT}
SELECT *, (train_rate >= 0.5)::INT AS prediction FROM (
    SELECT basket_id, label, (SELECT avg(label) FROM stratified WHERE split = 'train') AS train_rate
    FROM stratified WHERE split = 'test'
) WHERE train_rate IS NOT NULL"""

ATTACH_SCALED_FEATURES = f"""WITH {_COHORT},
sparse AS {feature_values_sql("stratified", "basket_id, split", repr(TARGET), with_hour=True)},
dense AS (
    SELECT basket_id, split, feature, coalesce(value, 0) AS raw
    FROM (
        SELECT basket_id, split,
               unnest((SELECT list(DISTINCT feature) FROM sparse WHERE split = 'train')) AS feature
        FROM stratified
    ) LEFT JOIN sparse USING (basket_id, split, feature)
),
scalers AS (
    SELECT feature, avg(raw) AS mean, if(min(raw) = max(raw), 1, stddev_pop(raw)) AS scale
    FROM dense WHERE split = 'train' GROUP BY feature
)
SELECT basket_id, feature, raw, (raw - mean) / scale AS scaled
FROM dense JOIN scalers USING (feature) WHERE split = 'test'"""
