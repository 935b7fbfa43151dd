"""Fuel, carbon and oil prices with exchange rates aligned to the price dates.

Quotes arrive as one long table ``(series, quote_date, value, unit)``. Each
loader picks its series, aligns a rate series to the price dates and converts
to euros. Every series here is one row per calendar day at most, so the
ordered windows below are bounded by the number of days, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wattframe.functions.numbers import per_barrel_to_per_kwh, per_gj_to_per_kwh, per_mwh_to_per_kwh
from wattframe.operators.series import fill_gaps, upsample_backfill
from wattframe.session import dataset_store_root, read_table
from wattframe.sinks.tables import TableStore


def quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "price_quotes").distinct()


def series(q: DataFrame, name: str, alias: str) -> DataFrame:
    return q.filter(F.col("series") == name).select(F.col("quote_date").alias("date"), F.col("value").alias(alias))


def align_rates(prices: DataFrame, rates: DataFrame, rate_col: str, directions=("backward", "forward")) -> DataFrame:
    """Attach the rate of the exact date, then fill gaps along the price dates.

    Rates on dates without a price are never used: this is not an as-of join.
    """
    joined = prices.join(rates, "date", "left").withColumn("_series", F.lit(1))
    return fill_gaps(joined, [rate_col], ["_series"], "date", directions).drop("_series")


def month_start_rates(rates: DataFrame, rate_col: str) -> DataFrame:
    """Each month start, from the first rate's month to the last's, takes the first rate on or after it.

    A month whose first rate is null takes over the month before.
    """
    bounds = rates.agg(F.trunc(F.min("date"), "month").alias("lo"), F.trunc(F.max("date"), "month").alias("hi"))
    starts = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("date"))
    marked = rates.select("date", F.col(rate_col).alias("_rate"), F.lit(0).alias("_is_start")).unionByName(
        starts.select("date", F.lit(None).cast("double").alias("_rate"), F.lit(1).alias("_is_start"))
    )
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("date").desc(), F.col("_is_start").asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    quoted = F.when(F.col("_is_start") == 0, F.struct("_rate"))
    filled = marked.withColumn("_next", F.last(quoted, ignorenulls=True).over(w)["_rate"])
    starts_only = filled.filter(F.col("_is_start") == 1).select("date", F.col("_next").alias(rate_col))
    return fill_gaps(starts_only.withColumn("_series", F.lit(1)), [rate_col], ["_series"], "date", ["forward"]).drop("_series")


def _long(df: DataFrame, table: str, measures: list[str]) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        "date",
        F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])),
    )


def eu_ets_prices(q: DataFrame) -> DataFrame:
    ets = series(q, "eu_ets", "eur_per_tco2").withColumn("_series", F.lit(1))
    daily = upsample_backfill(ets, "date", ["_series"], ["eur_per_tco2"]).drop("_series")
    return _long(daily, "eu_ets", ["eur_per_tco2"])


def coal_prices(q: DataFrame, rate: str = "pln_eur") -> DataFrame:
    rates = series(q, rate, "rate")
    by_month = month_start_rates(rates, "rate")
    prices = series(q, "coal_pln_per_gj", "coal_pln_per_gj").join(series(q, "coal_pln_per_t", "coal_pln_per_t"), "date", "left")
    aligned = fill_gaps(
        prices.join(by_month, "date", "left").withColumn("_series", F.lit(1)), ["rate"], ["_series"], "date", ["forward"]
    )
    out = aligned.select(
        "date",
        "coal_pln_per_gj",
        "coal_pln_per_t",
        (F.col("coal_pln_per_gj") * F.col("rate")).alias("steam_coal_eur_per_gj"),
        (F.col("coal_pln_per_t") * F.col("rate")).alias("steam_coal_eur_per_t"),
    ).withColumn("price_eur_per_kwh", per_gj_to_per_kwh(F.col("steam_coal_eur_per_gj")))
    return _long(
        out, "coal_price",
        ["coal_pln_per_gj", "coal_pln_per_t", "steam_coal_eur_per_gj", "steam_coal_eur_per_t", "price_eur_per_kwh"],
    )


def gas_prices(q: DataFrame, rate: str = "pln_eur") -> DataFrame:
    aligned = align_rates(series(q, "gas_pln_per_mwh", "price_pln_per_mwh"), series(q, rate, "rate"), "rate")
    out = aligned.select(
        "date", "price_pln_per_mwh", (F.col("price_pln_per_mwh") * F.col("rate")).alias("price_eur_per_mwh")
    ).withColumn("price_eur_per_kwh", per_mwh_to_per_kwh(F.col("price_eur_per_mwh")))
    return _long(out, "gas_price", ["price_pln_per_mwh", "price_eur_per_mwh", "price_eur_per_kwh"])


def load_fuel_prices(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write tables eu_ets, coal_price and gas_price; return their rows in long form."""
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "fuel_prices"))
    q = quotes(spark, source_dir)
    for name, df in (("eu_ets", eu_ets_prices(q)), ("coal_price", coal_prices(q)), ("gas_price", gas_prices(q))):
        store.replace(df, name)
    parts = [store.read(n) for n in ("eu_ets", "coal_price", "gas_price")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("table_name", "date", "measure", "value")


def oil_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    q = quotes(spark, source_dir)
    basket = series(q, "opec_basket", "usd_per_barrel")
    with_rate = align_rates(basket, series(q, "usd_eur", "usd_eur"), "usd_eur")
    with_futures = align_rates(with_rate, series(q, "crude_futures", "yahoo_usd_per_barrel"), "yahoo_usd_per_barrel")
    euro = F.col("usd_eur") * F.col("usd_per_barrel")
    return with_futures.select(
        "date",
        "usd_per_barrel",
        "usd_eur",
        "yahoo_usd_per_barrel",
        euro.alias("euro_per_barrel"),
        per_barrel_to_per_kwh(euro).alias("euro_per_kwh"),
    )


def load_oil_prices(spark: SparkSession, source_dir: str, store: TableStore | None = None, recreate: bool = False) -> DataFrame:
    """Write table ``opec`` once: it is rebuilt only if missing, empty or ``recreate``."""
    store = store or TableStore(spark, dataset_store_root(spark, source_dir, "oil_prices"))
    store.load_once(lambda: oil_prices(spark, source_dir), "opec", recreate=recreate)
    return store.read("opec").select("date", "usd_per_barrel", "usd_eur", "yahoo_usd_per_barrel", "euro_per_barrel", "euro_per_kwh")


# ----------------------------------------------------------------- reference SQL (DuckDB)
_Q = "WITH q AS (SELECT DISTINCT * FROM price_quotes)"


def _fill_sql(col: str) -> str:
    return (
        f"coalesce(first_value({col} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),"
        f" last_value({col} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
    )


LOAD_OIL_PRICES_SQL = f"""
{_Q},
basket AS (SELECT quote_date AS date, value AS usd_per_barrel FROM q WHERE series = 'opec_basket'),
joined AS (
  SELECT b.date, b.usd_per_barrel, r.value AS usd_eur, f.value AS fut
  FROM basket b
  LEFT JOIN (SELECT quote_date, value FROM q WHERE series = 'usd_eur') r ON r.quote_date = b.date
  LEFT JOIN (SELECT quote_date, value FROM q WHERE series = 'crude_futures') f ON f.quote_date = b.date
), filled AS (
  SELECT date, usd_per_barrel, {_fill_sql('usd_eur')} AS usd_eur, {_fill_sql('fut')} AS yahoo_usd_per_barrel FROM joined
)
SELECT date, usd_per_barrel, usd_eur, yahoo_usd_per_barrel, usd_eur * usd_per_barrel AS euro_per_barrel,
       usd_eur * usd_per_barrel / 159 / 10 AS euro_per_kwh
FROM filled
"""

LOAD_FUEL_PRICES_SQL = f"""
{_Q},
ets AS (SELECT quote_date AS date, value FROM q WHERE series = 'eu_ets'),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day FROM ets),
eu AS (SELECT d.day AS date, e.value FROM days d ASOF JOIN ets e ON e.date >= d.day),
rates AS (SELECT quote_date AS date, value AS rate FROM q WHERE series = 'pln_eur'),
starts AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS DATE) AS date
  FROM rates
),
start_rates AS (SELECT s.date, r.rate FROM starts s ASOF JOIN rates r ON r.date >= s.date),
coal AS (
  SELECT g.quote_date AS date, g.value AS coal_pln_per_gj, t.value AS coal_pln_per_t, sr.rate
  FROM (SELECT quote_date, value FROM q WHERE series = 'coal_pln_per_gj') g
  LEFT JOIN (SELECT quote_date, value FROM q WHERE series = 'coal_pln_per_t') t ON t.quote_date = g.quote_date
  LEFT JOIN start_rates sr ON sr.date = g.quote_date
), coal_filled AS (
  SELECT date, coal_pln_per_gj, coal_pln_per_t,
         last_value(rate IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rate
  FROM coal
), gas AS (
  SELECT g.quote_date AS date, g.value AS price_pln_per_mwh, r.rate
  FROM (SELECT quote_date, value FROM q WHERE series = 'gas_pln_per_mwh') g LEFT JOIN rates r ON r.date = g.quote_date
), gas_filled AS (SELECT date, price_pln_per_mwh, {_fill_sql('rate')} AS rate FROM gas)
SELECT 'eu_ets' AS table_name, date, 'eur_per_tco2' AS measure, value FROM eu
UNION ALL SELECT 'coal_price', date, 'coal_pln_per_gj', coal_pln_per_gj FROM coal_filled
UNION ALL SELECT 'coal_price', date, 'coal_pln_per_t', coal_pln_per_t FROM coal_filled
UNION ALL SELECT 'coal_price', date, 'steam_coal_eur_per_gj', coal_pln_per_gj * rate FROM coal_filled
UNION ALL SELECT 'coal_price', date, 'steam_coal_eur_per_t', coal_pln_per_t * rate FROM coal_filled
UNION ALL SELECT 'coal_price', date, 'price_eur_per_kwh', coal_pln_per_gj * rate / (1e6 / 3600) FROM coal_filled
UNION ALL SELECT 'gas_price', date, 'price_pln_per_mwh', price_pln_per_mwh FROM gas_filled
UNION ALL SELECT 'gas_price', date, 'price_eur_per_mwh', price_pln_per_mwh * rate FROM gas_filled
UNION ALL SELECT 'gas_price', date, 'price_eur_per_kwh', price_pln_per_mwh * rate / 1000 FROM gas_filled
"""
