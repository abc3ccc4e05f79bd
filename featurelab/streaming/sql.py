"""DuckDB reference queries that compute the streaming jobs' final tables from the full inputs."""

from featurelab.plans.options import sql as options
from featurelab.plans.videos import sql as videos

LIVE_PRICES = options.LIVE_PRICES

OPTION_FEATURES = f"""
SELECT file_id, line_no, ticker, quote_unixtime, expire_date, strike, dte, underlying_last, p_last,
       p_int_value, p_ext_value, put_up, put_dn, p_0
FROM ({options.derived_features_sql(options.CSV_INGEST)})"""

CURRENT_PUT_CHAINS = f"""
SELECT ticker, expiry, strike, fetched_at, last_price, bid, ask, volume, iv
FROM ({options.CHAIN_CLEANING})
SEMI JOIN (SELECT ticker, expiry, max(fetched_at) AS fetched_at FROM put_chains GROUP BY 1, 2)
USING (ticker, expiry, fetched_at)"""

REQUEST_VALUATION = f"SELECT * EXCLUDE (mode, days_left) FROM ({options.REQUEST_VALUATION}) WHERE mode = 'standard'"

CONTRACT_OUTCOMES = f"""
SELECT ticker, expire_date, strike, count(*) AS n_quotes, min(dte) AS min_dte,
       max(if(p_last > 0.01, 1, 0)) FILTER (dte = 0) AS itm_exp
FROM ({options.FINITE_HISTORY}) WHERE expire_date IS NOT NULL AND strike IS NOT NULL GROUP BY ALL"""

SAMPLED_FRAMES = f"SELECT * EXCLUDE image_no FROM ({videos.SAMPLED_FRAMES})"
