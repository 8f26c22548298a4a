"""DuckDB SQL equivalents of the ``planners`` plans."""

PLANNER = "cluster_id, gpu_type, model_name"

ACTIVE_FORECASTS = f"""
SELECT {PLANNER}, bucket_start, forecast_id, issued_at, predicted_peak
FROM forecast_log
QUALIFY row_number() OVER (
    PARTITION BY {PLANNER}, bucket_start ORDER BY issued_at DESC, forecast_id DESC) = 1
"""

SCORED_FORECASTS = f"""
SELECT {PLANNER}, bucket_start, util_max AS actual, predicted_peak AS forecast,
       actual > forecast AS is_short, greatest(0, actual - forecast) AS shortage,
       greatest(0, forecast - actual) AS waste
FROM ({ACTIVE_FORECASTS})
JOIN (SELECT DISTINCT * FROM pool_readings) USING (cluster_id, gpu_type, bucket_start)
WHERE util_max IS NOT NULL
"""

PRICED_FORECASTS = (
    f"SELECT * FROM ({SCORED_FORECASTS}) JOIN gpu_prices USING (gpu_type)"
)

ERROR_TOTALS = """
sum(waste) AS waste, sum(shortage) AS shortage, sum(unit_price * (waste + 19 * shortage)) AS cost
"""

PROVISIONING_COST = f"""
SELECT {PLANNER}, count(*) AS n_buckets, unit_price, {ERROR_TOTALS},
       avg((NOT is_short)::INT) AS coverage
FROM ({PRICED_FORECASTS}) GROUP BY ALL
"""

CHEAPEST_MODEL_TOTAL = f"""
SELECT *, sum(best_cost) OVER (PARTITION BY cluster_id) AS cluster_cost,
       sum(best_cost) OVER () AS fleet_cost
FROM (
    SELECT cluster_id, gpu_type, count(*) OVER series AS n_models, model_name AS best_model,
           cost AS best_cost
    FROM ({PROVISIONING_COST}) WINDOW series AS (PARTITION BY cluster_id, gpu_type)
    QUALIFY row_number() OVER (series ORDER BY round(cost, 6), model_name) = 1)
"""

SHORTAGE_TIMELINE = f"""
SELECT * FROM ({SCORED_FORECASTS})
QUALIFY row_number() OVER (PARTITION BY {PLANNER} ORDER BY bucket_start DESC) <= 240
"""

COST_BY_SERVICE_LEVEL = f"""
SELECT *, (row_number() OVER (
    PARTITION BY gpu_type, level_pct ORDER BY round(cost, 6), model_name))::INT AS cost_rank
FROM (
    SELECT gpu_type, model_name, level_pct,
           sum(unit_price * (waste + level_pct / (100 - level_pct) * shortage)) AS cost
    FROM (SELECT *, unnest([50, 80, 90, 95, 99]) AS level_pct FROM ({PRICED_FORECASTS}))
    GROUP BY ALL)
"""

FORECAST_HEADROOM = f"""
WITH split AS (
    SELECT *, actual - forecast AS miss, count(*) OVER planner * 4 // 5 AS n_train,
           row_number() OVER (planner ORDER BY bucket_start) > n_train AS is_test
    FROM ({PRICED_FORECASTS}) WINDOW planner AS (PARTITION BY {PLANNER})),
margins AS (
    SELECT {PLANNER}, list_sort(list(miss))[(19 * count(*) + 19) // 20] AS headroom
    FROM split WHERE NOT is_test GROUP BY ALL)
SELECT {PLANNER}, n_train, count(*) AS n_test, headroom,
       sum(unit_price * greatest(-miss, 19 * miss)) AS cost_before,
       sum(unit_price * greatest(headroom - miss, 19 * (miss - headroom))) AS cost_after
FROM split JOIN margins USING ({PLANNER}) WHERE is_test GROUP BY ALL
"""
