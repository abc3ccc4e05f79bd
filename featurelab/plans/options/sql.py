"""DuckDB SQL equivalents of the option jobs, run against views named after the input tables."""

from featurelab.sources.schemas import VENDOR_QUOTE

_FIELDS = list(VENDOR_QUOTE)
_DOUBLES = [name for name, dtype in VENDOR_QUOTE.items() if dtype == "double"]
_PUT_COLUMNS = """underlying_last, expire_date, dte, strike, p_bid, p_ask, p_last, p_delta, p_rho, p_iv, p_volume,
    strike_distance_pct"""
_MODE = "unnest(['as_written', 'standard']) AS mode"


def _finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _parse_number(text: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {_finite(f'try_cast({text} AS DOUBLE)')} END"


def _normal_pdf(x: str) -> str:
    return f"(exp(-({x}) * ({x}) / 2) / sqrt(2 * pi()))"


def _normal_cdf(x: str) -> str:
    """Build the standard normal CDF from its power series, to stay independent of the library's approximation."""
    series = f"list_reduce(range(160, 0, -1)::DOUBLE[], lambda total, n: 1 + total * ({x}) * ({x}) / (2 * n + 1))"
    return f"CASE WHEN abs({x}) > 8 THEN ({x} > 0)::DOUBLE ELSE 0.5 + {_normal_pdf(x)} * ({x}) * {series} END"


def _black_scholes_cte(input_query: str) -> str:
    """Build CTEs that compute put prices and Greeks from a query with columns s, k, v, years and mode."""
    return f"""
checked AS (SELECT *, if(s > 0 AND k > 0 AND v > 0 AND years > 0, years, NULL) AS t FROM ({input_query})),
distances AS (
    SELECT *, ln(if(t > 0, s / k, NULL)) AS l,
           if(mode = 'standard', (l + (0.015 + v * v / 2) * t) / (v * sqrt(t)), (l + v * v / 2) / v) AS d1,
           if(mode = 'standard', d1 - v * sqrt(t), (l + 0.015 - v * v / 2) * t / (v * sqrt(t))) AS d2
    FROM checked
),
terms AS (SELECT *, k * exp(-0.015 * t) * {_normal_cdf("-d2")} AS bond, -{_normal_cdf("-d1")} AS delta FROM distances),
priced AS (
    SELECT *, bond + s * delta AS fair_price, {_normal_pdf("d1")} / (s * v * sqrt(t)) AS gamma,
           s * {_normal_pdf("d1")} * sqrt(t) AS vega, -t * bond AS rho,
           0.015 * bond - s * {_normal_pdf("d1")} * v / (2 * if(mode = 'standard', sqrt(t), t)) AS theta
    FROM terms
)"""


def derived_features_sql(quotes_query: str) -> str:
    """Build a query that filters to short-dated quotes and adds the derived features in 'as_written' mode."""
    return f"""
SELECT *, abs(underlying_last - strike) AS p_int_value, abs(p_last - p_int_value) AS p_ext_value,
       1.25 * underlying_last AS exp_up, 0.8 * underlying_last AS exp_dn,
       strike - exp_up AS up_temp, strike - exp_dn AS dn_temp, 0 AS zero,
       greatest(up_temp, 0) AS put_up, greatest(dn_temp, 0) AS put_dn,
       0.6 * put_up + 0.4 * put_dn AS put_exp, put_exp / 0.015 AS p_0
FROM ({quotes_query}) WHERE dte < 60"""


FINITE_HISTORY = f"SELECT * REPLACE ({', '.join(f'{_finite(n)} AS {n}' for n in _DOUBLES)}) FROM option_history"

FEATURE_EXPORT = derived_features_sql(
    f"SELECT quote_id, ticker, {_PUT_COLUMNS} FROM ({FINITE_HISTORY})"
)

STANDARD_FEATURES = f"""
SELECT quote_id, (strike - underlying_last + abs(strike - underlying_last)) / 2 AS p_int_value,
       p_last - p_int_value AS p_ext_value, greatest(strike - 1.25 * underlying_last, 0) AS put_up,
       greatest(strike - 0.8 * underlying_last, 0) AS put_dn, (0.6 * put_up + 0.4 * put_dn) / 1.015 AS p_0
FROM ({FINITE_HISTORY})"""

_QUOTED_COLUMNS = "underlying_last, dte, strike, p_bid, p_ask, p_delta, p_rho, p_iv, p_volume, strike_distance_pct"

COMPLETE_ROWS = f"""
SELECT * FROM (SELECT quote_id, {_QUOTED_COLUMNS}, p_last FROM ({FINITE_HISTORY})) WHERE dte < 60 AND COLUMNS(*) IS NOT NULL"""


def _min_max_scale(name: str) -> str:
    return f"coalesce(({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0), 0)"


SCALED_MATRIX = f"""
SELECT quote_id,
       [{", ".join(map(_min_max_scale, f"{_QUOTED_COLUMNS}, p_int_value, p_ext_value, put_up, put_dn, p_0".split(", ")))}] AS features,
       {_min_max_scale("p_last")} AS target
FROM ({FEATURE_EXPORT})"""

_PAIRS_CTE = f"""
long AS (
    FROM (SELECT * EXCLUDE expire_date REPLACE (zero::DOUBLE AS zero) FROM ({FEATURE_EXPORT}))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (quote_id, ticker))))
),
pairs AS (
    SELECT a.ticker, a.feature AS feature_a, b.feature AS feature_b,
           a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
    FROM long a JOIN long b USING (quote_id)
)"""
_PEARSON = "count(x) AS n_pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r"

CORRELATION_MATRIX = f"WITH {_PAIRS_CTE} SELECT feature_a, feature_b, {_PEARSON} FROM pairs GROUP BY 1, 2"

PREMIUM_CORRELATION_RANKING = f"""
WITH {_PAIRS_CTE}
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY round(r, 9) DESC NULLS LAST, feature))::INT AS rank
FROM (SELECT ticker, feature_a AS feature, {_PEARSON} FROM pairs WHERE feature_b = 'p_last' GROUP BY 1, 2)"""

HISTORY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, count(x) AS n_present, n_rows - n_present AS n_missing,
               min(x) AS min_value, max(x) AS max_value
        FROM (SELECT {_finite(name)} AS x FROM option_history)"""
    for name in _DOUBLES
)

HISTORY_SORTED = f"""
SELECT quote_id, expire_date, dte,
       row_number() OVER (ORDER BY expire_date DESC NULLS LAST, dte DESC NULLS LAST, quote_id) AS position
FROM ({FINITE_HISTORY})"""

EXPIRY_DATES_FIRST_SEEN = """
SELECT ticker, expire_date, min(quote_id) AS first_quote_id,
       (row_number() OVER (PARTITION BY ticker ORDER BY min(quote_id)))::INT AS position
FROM option_history WHERE expire_date IS NOT NULL GROUP BY ticker, expire_date"""

_TICKS = """
SELECT ticker, priced_at, max(price) AS price FROM spot_prices WHERE isfinite(price) AND price > 0 GROUP BY 1, 2"""

LIVE_PRICES = f"SELECT * FROM ({_TICKS}) QUALIFY priced_at = max(priced_at) OVER (PARTITION BY ticker)"

EXPECTED_MOVE_FILTER = f"""
SELECT quote_id, ticker, underlying_last, price AS live_price, price - price * 0.1::DOUBLE AS threshold
FROM ({FINITE_HISTORY}) JOIN ({LIVE_PRICES}) USING (ticker) WHERE underlying_last > threshold"""

ITM_AT_EXPIRY_LABELS = f"""
WITH quotes AS (SELECT *, dte = 0 AND p_last > 0.01 AS marked FROM ({FINITE_HISTORY}))
SELECT quote_id, if(marked OR dte > 0 AND EXISTS (
    FROM quotes m WHERE m.marked AND m.ticker = q.ticker AND m.expire_date = q.expire_date AND m.strike = q.strike
), 1, 0) AS itm_exp
FROM quotes q"""

_LATEST_FIRST = "ORDER BY quote_unixtime DESC NULLS LAST, quote_id DESC"

EXPIRY_DATASET = f"""
WITH history AS ({FINITE_HISTORY}),
prices AS (
    SELECT DISTINCT ON (ticker, quote_date) ticker, quote_date AS expire_date, underlying_last AS expiry_underlying
    FROM history WHERE underlying_last IS NOT NULL {_LATEST_FIRST}),
premiums AS (
    SELECT DISTINCT ON (ticker, expire_date, strike) ticker, expire_date, strike, p_last AS expiry_premium
    FROM history WHERE p_last IS NOT NULL AND quote_date = expire_date {_LATEST_FIRST})
SELECT quote_id, ticker, expire_date, strike, underlying_last, p_last, put_up, put_dn, put_exp, expiry_underlying,
       expiry_premium, (strike - expiry_underlying + abs(strike - expiry_underlying)) / 2 AS expiry_payoff
FROM ({FEATURE_EXPORT})
LEFT JOIN prices USING (ticker, expire_date) LEFT JOIN premiums USING (ticker, expire_date, strike)"""

_PRICED_HISTORY_CTE = _black_scholes_cte(f"""
SELECT quote_id, ticker, p_last, underlying_last AS s, strike AS k, p_iv AS v,
       (expire_date - quote_date) / 365 AS years, {_MODE}
FROM ({FINITE_HISTORY})""")

FAIR_PRICES = f"""
WITH {_PRICED_HISTORY_CTE}
SELECT quote_id, max(fair_price) FILTER (mode = 'as_written') AS price_as_written,
       max(fair_price) FILTER (mode = 'standard') AS price_standard
FROM priced GROUP BY quote_id"""

GREEKS = f"WITH {_PRICED_HISTORY_CTE} SELECT quote_id, mode, delta, gamma, vega, theta, rho FROM priced"

FAIR_PRICE_ERRORS = f"""
WITH {_PRICED_HISTORY_CTE}
SELECT ticker, mode, count(*) AS n_quotes, avg(abs(fair_price - p_last)) AS mae, avg((fair_price - p_last) ^ 2) AS mse,
       sqrt(mse) AS rmse, CASE WHEN min(p_last) < max(p_last) THEN 1 - mse / var_pop(p_last) END AS r2
FROM priced WHERE fair_price - p_last IS NOT NULL GROUP BY ticker, mode"""

_LINES_CTE = f"""
cut AS (
    SELECT *, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS bare,
           list_transform(string_split(bare, ','), lambda field: trim(field, ' ')) AS f
    FROM option_csv_lines
),
lines AS (
    SELECT *, if(regexp_full_match(f[1], '[0-9]{{1,18}}'), try_cast(f[1] AS BIGINT), NULL) AS quote_unixtime,
           CASE WHEN regexp_full_match(f[6], '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}') AND f[6] >= '0001'
                THEN try_cast(replace(f[6], '/', '-') AS DATE) END AS expire_date,
           {", ".join(f"{_parse_number(f'f[{_FIELDS.index(n) + 1}]')} AS {n}" for n in f"{_QUOTED_COLUMNS}, p_last".split(", "))},
           CASE WHEN line IS NULL OR f = [''] THEN 'blank' WHEN f[1] = '[QUOTE_UNIXTIME]' THEN 'header'
                WHEN len(f) <> 33 THEN 'wrong_width'
                WHEN quote_unixtime IS NULL OR expire_date IS NULL OR strike IS NULL THEN 'bad_key'
                ELSE 'accepted' END AS outcome
    FROM cut
)"""

CSV_INGEST = f"""
WITH {_LINES_CTE} SELECT file_id, line_no, ticker, quote_unixtime, {_PUT_COLUMNS} FROM lines WHERE outcome = 'accepted'"""

CSV_FILE_AUDIT = f"""
WITH {_LINES_CTE}
SELECT file_id, count(*) AS n_lines, count(*) FILTER (outcome = 'blank') AS n_blank,
       count(*) FILTER (outcome = 'header') AS n_header, count(*) FILTER (outcome = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (outcome = 'bad_key') AS n_bad_key, count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome = 'accepted' AND list_count([{_QUOTED_COLUMNS}, p_last]) < 11) AS n_incomplete
FROM lines GROUP BY file_id"""

CSV_TYPE_INFERENCE = f"""
WITH {_LINES_CTE},
kinds AS (
    SELECT position, CASE WHEN text IN ('', 'NaN', 'nan', 'NA', 'N/A', 'NULL', 'null') THEN 'missing'
                          WHEN regexp_full_match(text, '[+-]?[0-9]{{1,18}}') THEN 'integer'
                          WHEN {_parse_number("text")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind
    FROM (SELECT unnest(range(33)) AS position, unnest(f) AS text FROM lines WHERE outcome IN ('bad_key', 'accepted'))
),
counts AS (
    SELECT position, count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'integer') AS n_integer,
           count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text
    FROM range(33) fields(position) LEFT JOIN kinds USING (position) GROUP BY position
)
SELECT position::INT AS position, {_FIELDS}[position + 1] AS column_name,
       CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_missing + n_decimal = 0 THEN 'bigint'
            ELSE 'double' END AS inferred_type, * EXCLUDE position
FROM counts"""

HISTORY_UPSERT = f"""
WITH {_LINES_CTE},
versions AS (
    SELECT *, false AS is_line FROM ({FINITE_HISTORY})
    WHERE quote_unixtime IS NOT NULL AND expire_date IS NOT NULL AND strike IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS is_line FROM lines WHERE outcome = 'accepted'
)
SELECT ticker, quote_unixtime, {_PUT_COLUMNS},
       CASE WHEN NOT is_line THEN 'kept' WHEN bool_and(is_line) OVER quote THEN 'inserted' ELSE 'updated' END AS action
FROM versions WINDOW quote AS (PARTITION BY ticker, quote_unixtime, expire_date, strike)
QUALIFY row_number()
    OVER (quote ORDER BY is_line DESC, delivered_at DESC, file_id DESC, line_no DESC, quote_id DESC) = 1"""

_LISTINGS = f"""
SELECT ticker, expiry, fetched_at, strike, {", ".join(f"{_finite(n)} AS {n}" for n in ("last_price", "bid", "ask"))},
       {_parse_number("trim(replace(volume, ',', ''), ' ')")} AS volume,
       {_parse_number("trim(replace(replace(implied_volatility, '%', ''), ',', ''), ' ')")} / 100 AS iv,
       count(*) OVER (PARTITION BY ticker, expiry, fetched_at, strike) AS n_rows
FROM (SELECT DISTINCT * FROM put_chains WHERE isfinite(strike))"""

CHAIN_CLEANING = f"SELECT * EXCLUDE n_rows FROM ({_LISTINGS}) WHERE n_rows = 1"

_REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT request_id, requested_at, {_finite("strike")} AS strike, requested_at::DATE AS as_of,
           translate(trim(ticker, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS ticker,
           if(exp_year BETWEEN 1 AND 9999, try(make_date(exp_year, exp_month, exp_day)), NULL) AS expiry,
           (expiry - as_of)::INT AS days_left
    FROM price_requests
)"""

EXPIRY_CALENDAR = f"""
WITH {_REQUESTS_CTE}
SELECT request_id, as_of, expiry, month(expiry) || '/' || day(expiry) || '/' || year(expiry) AS expiry_text,
       days_left, days_left / 365 AS years_left,
       (sign(days_left) * len(list_filter(range(abs(days_left)),
           lambda n: isodow(as_of + (sign(days_left) * n)::INT) < 6)))::INT AS business_days
FROM requests"""

_RESULT_COLUMNS = ("fetched_at", "spot", "bid", "ask", "last_price", "volume", "iv")
_LOOKUP_CTE = f"""{_REQUESTS_CTE},
known AS (
    SELECT *,
           (SELECT max(fetched_at) FROM put_chains c
            WHERE c.ticker = r.ticker AND c.expiry = r.expiry AND fetched_at <= requested_at) AS fetched_at,
           (SELECT arg_max(price, priced_at) FROM ({_TICKS}) t
            WHERE t.ticker = r.ticker AND priced_at <= requested_at) AS spot
    FROM requests r
),
matched AS (
    SELECT DISTINCT ON (request_id) *,
           CASE WHEN ticker IS NULL OR expiry IS NULL OR strike IS NULL THEN 'bad_request'
                WHEN fetched_at IS NULL THEN 'no_chain' WHEN n_rows IS NULL THEN 'no_strike'
                WHEN n_rows > 1 THEN 'ambiguous' WHEN spot IS NULL THEN 'no_spot' ELSE 'ok' END AS status
    FROM known LEFT JOIN ({_LISTINGS}) USING (ticker, expiry, fetched_at, strike)
),
found AS (
    SELECT request_id, ticker, expiry, status,
           {", ".join(f"if(status = 'ok', {n}, NULL) AS {n}" for n in _RESULT_COLUMNS)},
           strike, days_left
    FROM matched
)"""

CHAIN_LOOKUP = f"WITH {_LOOKUP_CTE} SELECT * EXCLUDE (strike, days_left) FROM found"

_VALUATION_CTE = f"""{_LOOKUP_CTE},
{_black_scholes_cte(f"SELECT *, spot AS s, strike AS k, iv AS v, days_left / 365 AS years, {_MODE} FROM found")}"""

REQUEST_VALUATION = f"""
WITH {_VALUATION_CTE} SELECT request_id, mode, status, days_left, fair_price, delta, gamma, vega, theta, rho FROM priced"""

REQUEST_FEATURES = f"""
WITH {_VALUATION_CTE}
SELECT request_id, mode, s AS underlying_last, days_left::DOUBLE AS dte, strike, bid AS p_bid, ask AS p_ask,
       delta AS p_delta, rho AS p_rho, iv AS p_iv, volume AS p_volume, (k - s) / s AS strike_distance_pct,
       if(mode = 'standard', greatest(k - s, 0), abs(s - k)) AS p_int_value,
       if(mode = 'standard', NULL, abs(last_price - p_int_value)) AS p_ext_value,
       greatest(k - 1.25 * s, 0) AS put_up, greatest(k - 0.8 * s, 0) AS put_dn,
       (0.6 * put_up + 0.4 * put_dn) / 1.015 AS p_0
FROM priced WHERE status = 'ok'"""
