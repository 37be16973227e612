"""Filter quotes using per-exchange deny-lists of condition codes.

Quotes have no exchange column, so they are mapped to exchanges through orders in the same security.
The standard filter drops a quote only if every one of those exchanges bans its code.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null
from fillscope.functions.prices import mid_price
from fillscope.operators.lookup import lookup_join

_RULE_KEYS = ["mic_exchange", "condition_code"]
_SECURITY_CODE_KEYS = ["security_id", "condition_code"]


def _effective_rules(rules: DataFrame) -> DataFrame:
    code = F.col("condition_code_to_drop").alias("condition_code")
    return rules.select("mic_exchange", code).dropna().distinct()


def order_venues(orders: DataFrame) -> DataFrame:
    """Return the ``order_count`` per security and exchange. A null exchange forms its own group."""
    return (
        orders.filter(all_not_null("security_id"))
        .groupBy("security_id", "mic_exchange")
        .agg(F.count("*").alias("order_count"))
    )


def _rules_by_security(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rules to securities, flagging codes banned by all of a security's exchanges."""
    venue_count = F.count("*").over(Window.partitionBy("security_id"))
    ban_count = F.count("*").over(Window.partitionBy(*_SECURITY_CODE_KEYS))
    return (
        order_venues(orders)
        .withColumn("venue_count", venue_count)
        .join(_effective_rules(rules), "mic_exchange")
        .select(
            "security_id",
            *_RULE_KEYS,
            (ban_count == F.col("venue_count")).alias("unanimous")
        )
    )


def banned_codes(orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the (``security_id``, ``condition_code``) pairs that the standard filter drops."""
    return (
        _rules_by_security(orders, rules)
        .filter("unanimous")
        .select(*_SECURITY_CODE_KEYS)
    )


def allowed_quotes(quotes: DataFrame, orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the standard filter without duplicating rows. ``quotes`` may be a stream."""
    allowed = lookup_join(
        quotes, banned_codes(orders, rules), _SECURITY_CODE_KEYS, "left_anti"
    )
    return allowed.select(*quotes.columns)


def mark_allowed(quotes: DataFrame, orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Add an ``is_allowed`` flag indicating whether each quote passes the standard filter."""
    banned = banned_codes(orders, rules).withColumn("is_banned", F.lit(True))
    flagged_quotes = lookup_join(quotes, banned, _SECURITY_CODE_KEYS, "left")
    return flagged_quotes.select(
        *quotes.columns, F.isnull("is_banned").alias("is_allowed")
    )


def filter_quotes(quotes: DataFrame, orders: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply the standard filter and replace the bid and ask with the mid price.

    Columns outside the quote schema, such as a feed's ``received_at``, are placed last.
    """
    base_columns = [
        "security_id",
        "timestamp",
        "trade_price",
        "condition_code",
        "volume",
    ]
    extra_columns = [
        name
        for name in quotes.columns
        if name not in (*base_columns, "bid_price", "ask_price")
    ]
    return allowed_quotes(quotes, orders, rules).select(
        *base_columns, mid_price().alias("mid_price"), *extra_columns
    )


def quote_venue_join(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join each quote to every exchange that has orders for its security.

    ``order_count`` is the number of orders for that security and exchange. A quote whose security
    has no orders appears once, with a null exchange and a count of 0.
    """
    venue_quotes = lookup_join(quotes, order_venues(orders), ["security_id"], "left")
    return venue_quotes.fillna({"order_count": 0})


def condition_anti_join(venue_quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop the rows whose own ``mic_exchange`` bans their ``condition_code``."""
    allowed = venue_quotes.join(_effective_rules(rules), _RULE_KEYS, "left_anti")
    return allowed.select(*venue_quotes.columns)


def venue_quote_tape(
    quotes: DataFrame, orders: DataFrame, rules: DataFrame
) -> DataFrame:
    """Build each exchange's quote tape for securities ordered there, excluding its banned codes."""
    return condition_anti_join(quote_venue_join(quotes, orders), rules).select(
        "security_id",
        "mic_exchange",
        "timestamp",
        "condition_code",
        mid_price().alias("mid_price"),
        "order_count",
    )


def condition_rule_impact(
    quotes: DataFrame, orders: DataFrame, rules: DataFrame
) -> DataFrame:
    """Count the quotes each rule matches and how many of them the standard filter drops.

    A rule with no matches is unused. A rule has matches but no drops when other exchanges allow
    the code.
    """
    impact = (
        _rules_by_security(orders, rules)
        .join(quotes.groupBy(*_SECURITY_CODE_KEYS).count(), _SECURITY_CODE_KEYS)
        .groupBy(*_RULE_KEYS)
        .agg(
            F.count("*").alias("securities_hit"),
            F.sum("count").alias("quotes_hit"),
            F.sum(F.when(F.col("unanimous"), F.col("count"))).alias("quotes_dropped"),
        )
    )
    return (
        _effective_rules(rules)
        .join(impact, _RULE_KEYS, "left")
        .fillna(0)
        .withColumnRenamed("condition_code", "condition_code_to_drop")
    )
