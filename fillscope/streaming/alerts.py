"""Streaming alerts for orders whose arrival shortfall exceeds a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fillscope.operators.days import collect_distinct_days
from fillscope.plans.arrival import arrival_shortfalls
from fillscope.plans.selection import security_filter
from fillscope.sources.history import QuoteHistory
from fillscope.sources.manifests import BatchName
from fillscope.sources.tables import BatchTable
from fillscope.streaming.runtime import Progress, with_materialized_batch


def start_cost_alerts(
    orders: DataFrame,
    quotes: DataFrame,
    alerts: BatchTable,
    progress: Progress,
    threshold_pct: float = 0.5,
) -> StreamingQuery:
    """Append orders whose absolute arrival shortfall exceeds the threshold to ``alerts``.

    ``quotes`` is a static history. On first start, it is partitioned by day and stored under
    ``progress.folder``. Each micro-batch then reads only its own days, plus the closing quotes
    carried forward into them.
    """
    prices = quotes.drop("condition_code", "trade_price", "volume")
    history = QuoteHistory(prices, f"{progress.folder}/history")

    def write_alerts(batch: DataFrame, name: BatchName) -> None:
        prevailing_quotes = history.in_force_on(
            collect_distinct_days(batch, "fulfill_time")
        )
        shortfalls = arrival_shortfalls(
            batch, security_filter(prevailing_quotes, batch)
        )
        alerts.append(
            shortfalls.filter(F.abs("arrival_shortfall_bps") > threshold_pct), name
        )

    fills = orders.select(
        "security_id", "mic_exchange", "fulfill_time", "execution_price"
    )
    return progress.start(fills, with_materialized_batch(write_alerts))
