"""Cross-border capacity auctions and the bids placed in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.times import time_bucket
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore, write_routed

BID_COLUMNS = (
    "auctionId", "date", "horizon", "participant", "quantity", "price", "resoldQuantity", "productMinutesDelivered",
)


def _store(spark, source_dir, store):
    return store or TableStore(spark, dataset_store_root(spark, source_dir, "auctions"))


def loaded_bids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct bids of known, non-intraday auctions, tagged with corridor and target table.

    The join to auctions is a plain equi-join: adaptive execution broadcasts the
    auction side when its measured size is small and shuffles both otherwise.
    """
    bids = read_table(spark, source_dir, "auction_bids").select(*BID_COLUMNS).distinct()
    auctions = read_table(spark, source_dir, "auctions").select(F.col("id").alias("auctionId"), "corridor")
    tagged = bids.filter(F.lower("horizon") != "intraday").join(auctions, "auctionId", "inner")
    return tagged.select(
        F.concat(F.lit("bids_"), F.lower("horizon")).alias("table_name"),
        "auctionId", "date", "horizon", "corridor", "participant", "quantity", "price", "resoldQuantity",
        "productMinutesDelivered",
    )


def bids_without_auction(spark: SparkSession, source_dir: str) -> DataFrame:
    bids = read_table(spark, source_dir, "auction_bids").select(*BID_COLUMNS).distinct()
    auctions = read_table(spark, source_dir, "auctions").select(F.col("id").alias("auctionId"))
    return bids.join(auctions, "auctionId", "left_anti")


def load_border_auctions(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the auctions (no intraday), the bids routed to one table per horizon, and the orphan bids.

    The bids are written once, partitioned by their target table name; each
    ``bids_<horizon>`` table of the store is a partition of that write.
    """
    store = _store(spark, source_dir, store)
    auctions = read_table(spark, source_dir, "auctions").filter(F.lower("horizon") != "intraday")
    store.replace(auctions, "auctions")
    write_routed(store, loaded_bids(spark, source_dir), "bids", "table_name")
    store.replace(bids_without_auction(spark, source_dir), "bids_without_auction")
    return store.read("bids").select(
        "table_name", "auctionId", "date", "horizon", "corridor", "participant", "quantity", "price",
        "resoldQuantity", "productMinutesDelivered",
    )


def auction_price(
    spark: SparkSession,
    source_dir: str,
    pattern: str = "%DE-CH%",
    start: str = "2023-01-01 00:00:00",
    end: str = "2024-12-31 23:59:59",
    width: str = "7 days",
) -> DataFrame:
    """Mean price of the auctions per matching corridor and time bucket, intraday ones aside; zero prices count."""
    rows = read_table(spark, source_dir, "auctions").filter(
        (F.lower("horizon") != "intraday")
        & F.col("corridor").like(pattern)
        & (F.col("date") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("date") <= F.lit(end).cast("timestamp_ntz"))
    )
    return rows.groupBy(time_bucket("date", width).alias("time"), "corridor").agg(
        F.avg("auctionPrice").alias("auction_price")
    )


def resold_bid_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct daily and monthly bids whose resold quantity is set and not zero."""
    both = loaded_bids(spark, source_dir).filter(F.col("table_name").isin("bids_daily", "bids_monthly")).distinct()
    return both.agg(
        F.count(F.when(F.col("resoldQuantity").isNotNull() & (F.col("resoldQuantity") != 0), 1)).alias("resold_bids")
    )


def delivered_days_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly bids counted by whole days of product delivered (null days included, counted 0)."""
    bids = loaded_bids(spark, source_dir).filter(F.col("table_name") == "bids_monthly")
    minutes = F.col("productMinutesDelivered")
    days = F.expr("(productMinutesDelivered div 60) div 24").cast("long").alias("days")
    return bids.groupBy(days).agg(F.count(minutes).alias("value"))


# ----------------------------------------------------------------- reference SQL (DuckDB)
LOADED_BIDS_SQL = """
WITH bids AS (
  SELECT DISTINCT auctionId, date, horizon, participant, quantity, price, resoldQuantity, productMinutesDelivered
  FROM auction_bids
)
SELECT 'bids_' || lower(b.horizon) AS table_name, b.auctionId, b.date, b.horizon, a.corridor, b.participant,
       b.quantity, b.price, b.resoldQuantity, b.productMinutesDelivered
FROM bids b JOIN auctions a ON a.id = b.auctionId
WHERE lower(b.horizon) <> 'intraday'
"""

LOAD_BORDER_AUCTIONS_SQL = LOADED_BIDS_SQL

AUCTION_PRICE_SQL = """
SELECT TIMESTAMP '2000-01-03' + to_days(CAST(floor(epoch(date - TIMESTAMP '2000-01-03') / 604800) AS INTEGER) * 7) AS time,
       corridor, avg(auctionPrice) AS auction_price
FROM auctions
WHERE lower(horizon) <> 'intraday' AND corridor LIKE '%DE-CH%' AND date BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-12-31 23:59:59'
GROUP BY 1, 2
"""

RESOLD_BID_COUNT_SQL = f"""
WITH loaded AS ({LOADED_BIDS_SQL}),
both_tables AS (
  SELECT * FROM loaded WHERE table_name = 'bids_daily'
  UNION
  SELECT * FROM loaded WHERE table_name = 'bids_monthly'
)
SELECT count(*) FILTER (WHERE resoldQuantity IS NOT NULL AND resoldQuantity <> 0) AS resold_bids FROM both_tables
"""

DELIVERED_DAYS_HISTOGRAM_SQL = f"""
WITH loaded AS ({LOADED_BIDS_SQL})
SELECT (productMinutesDelivered // 60) // 24 AS days, count(productMinutesDelivered) AS value
FROM loaded WHERE table_name = 'bids_monthly'
GROUP BY 1
"""
