"""DuckDB reference SQL for :mod:`tillwise.queries.outside`."""

from tillwise.queries.common_sql import BASKETS, HIT_COUNTS, PRICES

LABELLED_SCORES = f"""{BASKETS},
kept AS (
    SELECT scorer, basket_id, candidate, arg_max(prob, score_no) AS prob
    FROM outside_scores WHERE prob >= 0 AND prob <= 1 GROUP BY ALL
),
judged AS (
    SELECT kept.*, ts, distinct_products, (units IS NOT NULL)::INT AS label,
           (prob >= 0.5)::INT AS prediction
    FROM kept JOIN baskets USING (basket_id)
    LEFT JOIN contents ON contents.basket_id = kept.basket_id AND item = candidate
)"""

OUTSIDE_TOP3 = f"""WITH {LABELLED_SCORES}, {PRICES}
SELECT scorer, ranked_by, basket_id, row_number() OVER (
           PARTITION BY scorer, ranked_by, basket_id ORDER BY round(score, 12) DESC, list_pos
       )::INT AS rank, candidate, score
FROM (
    SELECT *, unnest(['probability', 'expected_value']) AS ranked_by,
           unnest([prob, prob * coalesce(mean_price, 1)]) AS score
    FROM judged JOIN addon_candidates USING (candidate) LEFT JOIN prices USING (candidate)
    WHERE label = 0 AND distinct_products > 0
) QUALIFY rank <= 3"""

OUTSIDE_HIT_PRECISION = f"""WITH {LABELLED_SCORES},
listed AS (FROM judged JOIN addon_candidates USING (candidate)),
held_out AS (
    SELECT DISTINCT scorer, basket_id, item FROM listed JOIN contents USING (basket_id)
    WHERE distinct_products > 1 AND item IN (SELECT candidate FROM addon_candidates)
),
ranks AS (
    SELECT scorer, basket_id, item,
           row_number() OVER (PARTITION BY scorer, basket_id, item ORDER BY prob DESC, list_pos)
               AS rank
    FROM held_out JOIN listed USING (scorer, basket_id)
    WHERE label = 0 OR candidate = item QUALIFY candidate = item
)
SELECT scorer, k, {HIT_COUNTS}, hit_rate / k AS precision_at_k
FROM (SELECT DISTINCT scorer, unnest([1, 3, 5]) AS k FROM outside_scores)
LEFT JOIN held_out USING (scorer) LEFT JOIN ranks USING (scorer, basket_id, item)
GROUP BY scorer, k"""

OUTSIDE_CONFUSION = f"""WITH {LABELLED_SCORES}
SELECT scorer, candidate, label, prediction, count(basket_id) AS n
FROM (
    SELECT DISTINCT scorer, candidate, unnest([0, 0, 1, 1]) AS label,
           unnest([0, 1, 0, 1]) AS prediction
    FROM judged
) LEFT JOIN judged USING (scorer, candidate, label, prediction) GROUP BY ALL"""

OUTSIDE_METRICS = f"""WITH {LABELLED_SCORES}
SELECT scorer, candidate, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
       coalesce(avg(label) FILTER (prediction = 1), 0) AS precision,
       coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
       2 * sum(label * prediction) / greatest(sum(label + prediction), 1) AS f1
FROM judged GROUP BY scorer, candidate"""

OUTSIDE_ROC_POINTS = f"""WITH {LABELLED_SCORES},
curve AS (
    SELECT scorer, prob AS threshold, (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
           (sum(sum(label)) OVER falling)::BIGINT AS tp
    FROM judged GROUP BY scorer, prob WINDOW falling AS (PARTITION BY scorer ORDER BY prob DESC)
),
corners AS (
    FROM curve WINDOW falling AS (PARTITION BY scorer ORDER BY threshold DESC)
    QUALIFY coalesce(2 * fp <> lag(fp) OVER falling + lead(fp) OVER falling
                  OR 2 * tp <> lag(tp) OVER falling + lead(tp) OVER falling, true)
    UNION ALL SELECT DISTINCT scorer, NULL, 0, 0 FROM curve
)
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY fp + tp) - 1 AS point_no,
       threshold, fp, tp, fp / nullif(max(fp) OVER (PARTITION BY scorer), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY scorer), 0) AS tpr
FROM corners"""

OUTSIDE_ROC_AUC = f"""WITH {LABELLED_SCORES},
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM judged WINDOW rising AS (PARTITION BY scorer, candidate ORDER BY prob)
)
SELECT scorer, candidate, sum(label)::BIGINT AS n_positive, count(*) - n_positive AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc
FROM ranked GROUP BY scorer, candidate"""
