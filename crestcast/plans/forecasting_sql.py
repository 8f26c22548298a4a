"""DuckDB SQL equivalents of the ``forecasting`` plans that need no fitted model."""

from crestcast.operators.features import FEATURES
from crestcast.plans.fleet_sql import FLEET_FEATURES, SERIES
from crestcast.plans.planners_sql import ERROR_TOTALS

SPLIT_ROWS = f"""
SELECT *,
       row_number() OVER (series ORDER BY bucket_start) > count(*) OVER series * 4 // 5 AS is_test
FROM ({FLEET_FEATURES}) JOIN gpu_prices USING (gpu_type) WINDOW series AS (PARTITION BY {SERIES})
"""

TRAIN_TEST_SPLIT = f"""
WITH expected AS (
    SELECT cluster_id, unnest((SELECT list(p) FROM gpu_prices p), recursive := true)
    FROM (SELECT DISTINCT cluster_id FROM pool_readings))
SELECT {SERIES}, if(bool_or(NOT is_test), 'ok', 'skipped') AS status, unit_price,
       count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       min(bucket_start) FILTER (NOT is_test) AS train_from,
       max(bucket_start) FILTER (NOT is_test) AS train_to,
       min(bucket_start) FILTER (is_test) AS test_from,
       max(bucket_start) FILTER (is_test) AS test_to
FROM expected LEFT JOIN ({SPLIT_ROWS}) USING ({SERIES}, unit_price) GROUP BY {SERIES}, unit_price
"""

_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) FILTER (NOT is_test) OVER series)
        / if(count(DISTINCT {name}) FILTER (NOT is_test) OVER series > 1,
             stddev_pop({name}) FILTER (NOT is_test) OVER series, 1) AS z_{name}"""
    for name in FEATURES
)

STANDARDIZED_FEATURES = f"""
SELECT {SERIES}, bucket_start, is_test, target_util_max_24h, {_Z_SCORES}
FROM ({SPLIT_ROWS}) WINDOW series AS (PARTITION BY {SERIES})
QUALIFY bool_or(NOT is_test) OVER series
"""

NAIVE_FORECAST_COSTS = f"""
WITH split AS (SELECT *, target_util_max_24h AS actual FROM ({SPLIT_ROWS})),
constants AS (
    SELECT {SERIES}, list_sort(list(actual))[(19 * count(*) + 19) // 20] AS best_constant
    FROM split WHERE NOT is_test GROUP BY ALL),
rules AS (
    SELECT *, unnest(['today', 'yesterday', 'reserved', 'constant']) AS rule_name,
           unnest([util_max, lag_util_max_24h, plan_mean, best_constant]) AS forecast
    FROM split JOIN constants USING ({SERIES}) WHERE is_test)
SELECT {SERIES}, rule_name, count(*) AS n_test, {ERROR_TOTALS},
       avg((actual <= forecast)::INT) AS coverage
FROM (SELECT *, greatest(0, forecast - actual) AS waste, greatest(0, actual - forecast) AS shortage
      FROM rules)
GROUP BY ALL
"""
