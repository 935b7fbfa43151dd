"""Auction loading: intraday left out, bids routed per horizon, bids without an auction reported."""

from __future__ import annotations

import pyarrow.parquet as pq

from wattframe.plans import auctions
from wattframe.sinks.tables import TableStore


def test_routed_tables_and_orphans(spark, odd, scratch_dir):
    store = TableStore(spark, scratch_dir)
    loaded = auctions.load_border_auctions(spark, odd, store)
    raw_auctions = pq.read_table(f"{odd}/auctions.parquet").to_pandas()
    raw_bids = pq.read_table(f"{odd}/auction_bids.parquet").to_pandas().drop_duplicates()
    stored = store.read("auctions").toPandas()
    assert len(stored) == (raw_auctions.horizon.str.lower() != "intraday").sum()
    routes = {r.table_name for r in loaded.select("table_name").distinct().collect()}
    known = raw_bids[raw_bids.auctionId.isin(set(raw_auctions.id)) & (raw_bids.horizon.str.lower() != "intraday")]
    assert routes == {"bids_" + h.lower() for h in known.horizon.unique()}
    assert loaded.count() == len(known)
    daily = store.read("bids_daily").count()
    assert daily == loaded.filter("table_name = 'bids_daily'").count()
    orphans = raw_bids[~raw_bids.auctionId.isin(set(raw_auctions.id))]
    assert store.read("bids_without_auction").count() == len(orphans)


def test_price_panel_leaves_intraday_out(spark, scratch_dir):
    rows = [
        ("2024-01-01", "DE-CH", "Daily", 4.0),
        ("2024-01-02", "DE-CH", "Weekly", 0.0),
        ("2024-01-03", "DE-CH", "Daily", None),
        ("2024-01-03", "DE-CH", "INTRADAY", 50.0),
        ("2024-01-09", "DE-CH", "Intraday", 50.0),
        ("2024-01-01", "DE-DK1", "Daily", 9.0),
    ]
    made = spark.createDataFrame(rows, "date string, corridor string, horizon string, auctionPrice double")
    made.selectExpr("cast(date as timestamp_ntz) date", "corridor", "horizon", "auctionPrice").write.parquet(f"{scratch_dir}/auctions.parquet")
    found = auctions.auction_price(spark, scratch_dir).collect()
    assert [(str(row.time), row.corridor, row.auction_price) for row in found] == [("2024-01-01 00:00:00", "DE-CH", 2.0)]
