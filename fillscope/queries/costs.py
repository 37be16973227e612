"""Arrival cost by exchange, security, size and time, and selection of orders for review."""

from pyspark.sql import DataFrame, SparkSession

from fillscope.operators.ranking import stratified_sample
from fillscope.plans import costs
from fillscope.queries.shared_sql import COSTS, SCORED_ORDERS, TRADES
from fillscope.scratch import new_folder
from fillscope.sources.dataset import Dataset
from fillscope.sources.tables import BatchTable


def exchange_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cost per exchange and day, with exchange subtotals and a grand total."""
    data = Dataset(spark, folder)
    table = BatchTable(spark, new_folder(spark, "scorecard"))
    table.replace(costs.exchange_scorecard(data.orders, data.quotes))
    return table.read()


EXCHANGE_SCORECARD_SQL = f"""
SELECT grain, if(grain = 'all', NULL, mic_exchange) AS mic_exchange,
       if(grain = 'day', trade_date, NULL) AS trade_date,
       count(*) AS order_count, count(cost) AS scored_count, avg(cost) AS mean_cost,
       sum(money) AS notional, sum(cost * money) / sum(money) AS weighted_cost
FROM (
    SELECT *, unnest(['day', 'exchange', 'all']) AS grain,
           if(cost IS NOT NULL AND order_size > 0, order_size * execution_price, NULL) AS money
    FROM {COSTS})
GROUP BY 1, 2, 3
"""


def cost_by_order_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean and median cost by order size relative to average daily volume (ADV)."""
    data = Dataset(spark, folder)
    return costs.cost_by_order_size(data.orders, data.quotes)


COST_BY_ORDER_SIZE_SQL = f"""
WITH days AS (
    SELECT security_id, timestamp::DATE AS day, sum(volume) AS volume FROM {TRADES} GROUP BY ALL
), sized AS (
    SELECT cost, order_size / (
        SELECT avg(volume) FROM (
            SELECT volume FROM days d WHERE d.security_id = o.security_id AND day < trade_date
            ORDER BY day DESC LIMIT 20)) AS share
    FROM {SCORED_ORDERS} o
)
SELECT CASE WHEN share IS NULL OR share <= 0 THEN 'unknown' WHEN share < 0.01 THEN 'small'
            WHEN share < 0.1 THEN 'medium' WHEN share < 1 THEN 'large'
            ELSE 'block' END AS size_band,
       count(*) AS order_count, avg(cost) AS mean_cost, median(cost) AS median_cost
FROM sized GROUP BY ALL
"""


def worst_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten executions by monetary cost for each exchange."""
    data = Dataset(spark, folder)
    return costs.worst_executions(data.orders, data.quotes)


WORST_EXECUTIONS_SQL = f"""
SELECT mic_exchange,
       (rank() OVER (PARTITION BY mic_exchange ORDER BY money_cost DESC))::INT AS cost_rank,
       security_id, fulfill_time, order_size, execution_price, pre_trade_price, money_cost
FROM (SELECT *, abs(execution_price - pre_trade_price) * order_size AS money_cost FROM {SCORED_ORDERS})
WHERE order_size > 0 QUALIFY cost_rank <= 10
"""


def cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-cost outlier executions per security using the median absolute deviation."""
    data = Dataset(spark, folder)
    return costs.cost_outliers(data.orders, data.quotes)


COST_OUTLIERS_SQL = f"""
SELECT security_id, mic_exchange, fulfill_time, execution_price, cost, median_cost,
       median(abs(cost - median_cost)) OVER peers AS mad
FROM (SELECT *, median(cost) OVER (PARTITION BY security_id) AS median_cost FROM {SCORED_ORDERS})
WINDOW peers AS (PARTITION BY security_id)
QUALIFY count(*) OVER peers >= 10 AND mad > 0 AND cost - median_cost > 5 * mad
"""


def best_exchange_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each security's exchanges by median cost."""
    data = Dataset(spark, folder)
    return costs.best_exchange_ranking(data.orders, data.quotes)


BEST_EXCHANGE_RANKING_SQL = f"""
SELECT security_id, mic_exchange, count(*) AS order_count, median(cost) AS median_cost,
       (rank() OVER (PARTITION BY security_id ORDER BY median(cost)))::INT AS exchange_rank,
       count(*) / any_value(all_orders) AS order_share
FROM (SELECT *, count(*) OVER (PARTITION BY security_id) AS all_orders FROM {SCORED_ORDERS})
WHERE mic_exchange IS NOT NULL GROUP BY security_id, mic_exchange HAVING count(*) >= 5
"""


def rolling_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rolling seven-day mean cost with the prior seven days, per exchange and day."""
    data = Dataset(spark, folder)
    return costs.rolling_cost_trend(data.orders, data.quotes)


ROLLING_COST_TREND_SQL = f"""
WITH scored AS {SCORED_ORDERS}, aged AS (
    SELECT d.*, d.trade_date - o.trade_date AS age, cost
    FROM (SELECT DISTINCT mic_exchange, trade_date FROM scored) d
    JOIN scored o ON o.mic_exchange IS NOT DISTINCT FROM d.mic_exchange
)
SELECT mic_exchange, trade_date, avg(cost) FILTER (age = 0) AS day_cost,
       count(*) FILTER (age < 7) AS week_count, avg(cost) FILTER (age < 7) AS week_cost,
       count(*) FILTER (age >= 7) AS prior_count, avg(cost) FILTER (age >= 7) AS prior_cost
FROM aged WHERE age BETWEEN 0 AND 13 GROUP BY ALL
"""


def clipped_cost_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cost statistics per security after sigma clipping until no outliers remain."""
    data = Dataset(spark, folder)
    return costs.clipped_cost_stats(data.orders, data.quotes)


CLIPPED_COST_STATS_SQL = f"""
WITH RECURSIVE trims AS (
    SELECT security_id, count(*) AS order_count, 0 AS trim_count, list(cost) AS kept
    FROM {SCORED_ORDERS} GROUP BY ALL
    UNION ALL
    SELECT security_id, order_count, trim_count + 1,
           [cost FOR cost IN kept IF abs(cost - mean) <= 3 * deviation] AS rest
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM trims)
    WHERE list_min(kept) < list_max(kept) AND len(rest) < len(kept)
)
SELECT security_id, order_count, len(kept) AS kept_count, trim_count AS round_count,
       list_avg(kept) AS mean_cost, list_max(kept) AS max_cost
FROM trims QUALIFY trim_count = max(trim_count) OVER (PARTITION BY security_id)
"""


def order_review_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 1% random sample of orders, stratified by exchange."""
    return stratified_sample(Dataset(spark, folder).orders, ["mic_exchange"], 100, seed)
