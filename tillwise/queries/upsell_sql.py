"""DuckDB SQL equivalents of the queries in :mod:`tillwise.queries.upsell`."""

from tillwise.queries.common_sql import (
    BASKETS,
    HIT_COUNTS,
    K_VALUES,
    PRICES,
    bayes_model,
    bayes_scores,
    datasets,
)

_TRAINED = f"""
train AS (FROM datasets WHERE split = 'train'),
test AS (FROM datasets WHERE split = 'test'),
{bayes_model("train")}, {PRICES}, {K_VALUES}"""

_EXPECTED_VALUES = """
valued AS (
    SELECT *, p * coalesce(mean_price, 1) AS score
    FROM scores JOIN addon_candidates USING (candidate) NATURAL LEFT JOIN prices
)"""

_SUGGESTIONS = """
suggestions AS (
    SELECT basket_id,
           row_number() OVER (PARTITION BY basket_id ORDER BY round(score, 12) DESC, list_pos)::INT
               AS rank,
           candidate, p, score
    FROM valued WHERE label = 0 QUALIFY rank <= 3
)"""

_COMPETING_CANDIDATES = """
rivals AS (
    SELECT rival.*, own.candidate AS held_out FROM valued own JOIN valued rival USING (basket_id)
    WHERE own.label = 1 AND (rival.label = 0 OR rival.candidate = own.candidate)
)"""

_TRIAL_RANKS = """
trial_ranks AS (
    SELECT *, row_number() OVER (
        PARTITION BY basket_id, held_out ORDER BY round(score, 12) DESC, list_pos
    ) AS rank
    FROM rivals QUALIFY candidate = held_out
)"""

_SCORED = f"{BASKETS}, {datasets()}, {_TRAINED}, {bayes_scores('test', 'basket_id')}, {_EXPECTED_VALUES}"

_BASELINES = """
sales AS (
    SELECT candidate, list_pos, count(item) AS n_lines,
           coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM addon_candidates
    LEFT JOIN (FROM receipt_lines JOIN sides USING (basket_id) WHERE split = 'train')
        ON item = candidate
    GROUP BY ALL
),
popularity AS (
    SELECT candidate, n_lines, row_number() OVER (ORDER BY n_lines DESC, list_pos)::INT AS rank
    FROM sales
),
earnings AS (
    SELECT candidate, revenue, row_number() OVER (ORDER BY revenue DESC, candidate)::INT AS rank
    FROM sales WHERE n_lines > 0
),
purchases AS (
    SELECT basket_id, candidate FROM contents JOIN addon_candidates ON item = candidate
    JOIN sides USING (basket_id) WHERE split = 'test'
),
list_ranks AS (
    SELECT 'popularity' AS method, basket_id, rank FROM purchases JOIN popularity USING (candidate)
    UNION ALL SELECT 'revenue', basket_id, rank FROM purchases LEFT JOIN earnings USING (candidate)
)"""

BAYES_MODEL = f"WITH {BASKETS}, {datasets()}, {_TRAINED} SELECT * FROM model"

BAYES_SCORES = f"WITH {_SCORED} SELECT * FROM scores"

BAYES_CALIBRATION = f"""WITH {_SCORED}
SELECT candidate, least(floor(p::DECIMAL(18, 12) * 10), 9)::INT AS band, count(*) AS n,
       sum(label)::BIGINT AS n_positive, avg(p) AS mean_p, avg(label) AS observed_rate
FROM scores GROUP BY ALL"""

UPSELL_TOP3 = f"WITH {_SCORED}, {_SUGGESTIONS} SELECT * FROM suggestions"

EXAMPLE_RECOMMENDATION = f"""WITH {_SCORED}, {_SUGGESTIONS}
SELECT * FROM (
    SELECT basket_id, string_agg(item, ' | ' ORDER BY item) AS basket_items
    FROM contents JOIN sides USING (basket_id) LEFT JOIN addon_candidates ON item = candidate
    WHERE split = 'test' GROUP BY ALL HAVING count(candidate) = 0 ORDER BY basket_id LIMIT 1
) JOIN suggestions USING (basket_id)"""

UPSELL_EXPOSURE = f"""WITH {_SCORED}, {_SUGGESTIONS}
SELECT candidate, count(rank) AS times_shown, count(*) FILTER (rank = 1) AS times_first,
       times_shown / (SELECT greatest(count(*), 1) FROM suggestions) AS slot_share,
       coalesce(sum(score), 0) AS expected_revenue
FROM addon_candidates LEFT JOIN suggestions USING (candidate) GROUP BY candidate"""

CART_UPSELL = f"""WITH {BASKETS}, {datasets()}, {_TRAINED}
SELECT basket_id AS cart_id, * EXCLUDE basket_id FROM (
    WITH receipt_lines AS (
        SELECT 0 AS line_no, cart_id AS basket_id, ts, unnest(cart_lines, recursive := true)
        FROM (SELECT DISTINCT * FROM open_carts)
    ), {BASKETS}, {datasets()}, {bayes_scores("datasets", "basket_id")}, {_EXPECTED_VALUES}, {_SUGGESTIONS}
    SELECT * FROM suggestions
)"""

WHOLE_MENU_UPSELL = f"""WITH {BASKETS},
addon_candidates AS (
    SELECT item AS candidate, row_number() OVER (ORDER BY item) AS list_pos
    FROM contents JOIN sides USING (basket_id) WHERE split = 'train' GROUP BY item
), {datasets()}, {_TRAINED}, {bayes_scores("test", "basket_id")}, {_EXPECTED_VALUES}, {_SUGGESTIONS}
SELECT * FROM suggestions"""

UPSELL_REPORT = f"""WITH {_SCORED}, {_COMPETING_CANDIDATES}, {_TRIAL_RANKS}, {_BASELINES}
SELECT method, k, {HIT_COUNTS}
FROM (SELECT k, unnest(['naive_bayes', 'popularity', 'revenue']) AS method FROM lengths)
LEFT JOIN (FROM list_ranks UNION ALL SELECT 'naive_bayes', basket_id, rank FROM trial_ranks)
    USING (method)
GROUP BY method, k"""

UPSELL_HITS_BY_CANDIDATE = f"""WITH {_SCORED}, {_COMPETING_CANDIDATES}, {_TRIAL_RANKS}
SELECT candidate, k, {HIT_COUNTS}, avg(rank) AS mean_rank
FROM (SELECT candidate, unnest([1, 3, 5]) AS k FROM addon_candidates)
LEFT JOIN trial_ranks USING (candidate) GROUP BY candidate, k"""

UPSELL_HITS_LEAK_FREE = f"""WITH {BASKETS}, {datasets(leak_free=True)}, {_TRAINED},
reduced AS (
    SELECT own.* REPLACE (rival.candidate AS candidate), own.candidate AS held_out
    FROM test own JOIN test rival ON own.basket_id = rival.basket_id
    WHERE own.label = 1 AND (rival.label = 0 OR rival.candidate = own.candidate)
), {bayes_scores("reduced", "basket_id, held_out", hidden="held_out")}, {_EXPECTED_VALUES},
rivals AS (FROM valued), {_TRIAL_RANKS}
SELECT k, {HIT_COUNTS} FROM lengths LEFT JOIN trial_ranks ON true GROUP BY k"""

WEEKLY_RETRAIN_BACKTEST = f"""WITH {BASKETS}, {datasets()},
dated AS (
    SELECT basket_id, date_trunc('week', ts)::DATE AS sold_in FROM baskets WHERE ts IS NOT NULL
),
history AS (
    SELECT week_start, basket_id
    FROM (SELECT DISTINCT sold_in AS week_start FROM dated) JOIN dated ON sold_in < week_start
),
prices AS (
    SELECT week_start, item AS candidate, sum(price)::DOUBLE / nullif(count(price), 0) AS mean_price
    FROM history JOIN receipt_lines USING (basket_id) GROUP BY ALL
),
train AS (FROM datasets JOIN history USING (basket_id)),
test AS (SELECT *, sold_in AS week_start FROM datasets JOIN dated USING (basket_id)),
{bayes_model("train", "week_start, candidate")},
{bayes_scores("test", "basket_id", "week_start, candidate")}, {_EXPECTED_VALUES}, {_COMPETING_CANDIDATES}, {_TRIAL_RANKS}
SELECT week_start, k, n_train, {HIT_COUNTS}
FROM (
    SELECT week_start, count(*) AS n_train, unnest([1, 3, 5]) AS k FROM history GROUP BY week_start
) LEFT JOIN trial_ranks USING (week_start) GROUP BY week_start, k, n_train"""

POPULARITY_RANKING = f"WITH {BASKETS}, {_BASELINES} SELECT * FROM popularity"

REVENUE_RANKING = f"WITH {BASKETS}, {_BASELINES} SELECT * FROM earnings"

BASELINE_HIT_RATES = f"""WITH {BASKETS}, {_BASELINES}
SELECT method, k, {HIT_COUNTS}
FROM (
    SELECT row_number() OVER ()::INT AS k, unnest(['popularity', 'revenue']) AS method
    FROM addon_candidates
) LEFT JOIN list_ranks USING (method) GROUP BY method, k"""
