"""The price queries in DuckDB SQL."""

from barweave.defaults import BAR_VALUE_COLUMNS, OHLCV, PRICE_COLUMNS
from barweave.queries.shared_sql import LANDED, NOT_NAN, REQUESTS, format_each

_PARSED_FILES = r"""split AS (
    SELECT folder_id, file_kind, line_no, [trim(cell, ' ' || chr(13)) FOR cell IN string_split(line, ',')] AS cells
    FROM price_file_lines WHERE file_kind IN ('ohlcv', 'close')),
headers AS (
    SELECT folder_id, file_kind, cells[2:] AS names,
           file_kind = 'ohlcv' OR folder_id NOT IN (SELECT folder_id FROM split WHERE file_kind = 'ohlcv') AS used
    FROM split WHERE line_no = 0),
data AS (
    SELECT folder_id, file_kind, line_no, cells, len(cells) = len(names) + 1 AS fits,
           if(fits AND regexp_full_match(cells[1], '\d{4}-\d\d-\d\d'), try_cast(cells[1] AS DATE), NULL) AS date
    FROM split JOIN headers USING (folder_id, file_kind) WHERE line_no <> 0),
named AS (
    SELECT DISTINCT folder_id, file_kind, used, names,
           regexp_replace(name, '_(Open|High|Low|Close|Volume)$', '') AS ticker
    FROM (SELECT *, unnest(names) AS name FROM headers) WHERE NOT suffix(name, '_Adj Close')),
tickers AS (
    SELECT *, list_has_all(names, [ticker || s FOR s IN ['_Open', '_High', '_Low', '_Close', '_Volume']]) AS is_full,
           NOT is_full AND list_contains(names, ticker)
               AND NOT regexp_matches(ticker, '_(Open|High|Low|Close|Volume|Adj Close)$') AS is_bare
    FROM named WHERE ticker <> '')"""

_NUMBER = r"""if(regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast({0} AS DOUBLE)),
    try_cast({0} AS DOUBLE), NULL) AS {0}"""

FILE_BARS = f"""{_PARSED_FILES},
winners AS (
    FROM data WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder_id, file_kind, date ORDER BY line_no DESC) = 1),
texts AS (
    SELECT folder_id, ticker, date,
           cells[1 + list_position(names, ticker || if(is_full, '_Open', ''))] AS open,
           cells[1 + list_position(names, ticker || if(is_full, '_High', ''))] AS high,
           cells[1 + list_position(names, ticker || if(is_full, '_Low', ''))] AS low,
           cells[1 + list_position(names, ticker || if(is_full, '_Close', ''))] AS close,
           if(is_full, cells[1 + list_position(names, ticker || '_Volume')], NULL) AS volume
    FROM tickers JOIN winners USING (folder_id, file_kind) WHERE used AND (is_full OR is_bare)),
file_bars AS (SELECT folder_id, ticker, date, {format_each(_NUMBER, OHLCV)} FROM texts)"""

LOAD_PRICES_JOB = f"""
WITH {LANDED}, {REQUESTS},
asked AS (FROM requests JOIN landed USING (ticker) WHERE date >= since AND date < until),
grid AS (
    FROM (SELECT DISTINCT list_id, ticker, mention FROM asked)
    JOIN (SELECT DISTINCT list_id, date FROM asked) USING (list_id))
SELECT list_id, date, list(ticker ORDER BY mention) AS tickers,
       flatten(list([{", ".join(BAR_VALUE_COLUMNS)}] ORDER BY mention)) AS cells, list(close ORDER BY mention) AS closes
FROM grid LEFT JOIN landed USING (ticker, date) GROUP BY ALL"""

READ_WIDE_PRICES = f"WITH {FILE_BARS} FROM file_bars"

PRICE_FILE_AUDIT = f"""
WITH {_PARSED_FILES},
line_counts AS (
    SELECT folder_id, file_kind, used, count(line_no) AS data_lines, count(*) FILTER (NOT fits) AS bad_width,
           count(*) FILTER (fits AND date IS NULL) AS bad_date, count(DISTINCT date) AS dates,
           count(date) - count(DISTINCT date) AS superseded, min(date) AS first_date, max(date) AS last_date
    FROM headers LEFT JOIN data USING (folder_id, file_kind) GROUP BY ALL),
ticker_counts AS (
    SELECT folder_id, file_kind, count(*) FILTER (is_full) AS full_tickers,
           count(*) FILTER (is_bare) AS close_only_tickers,
           count(*) FILTER (NOT is_full AND NOT is_bare) AS skipped_tickers
    FROM headers LEFT JOIN tickers USING (folder_id, file_kind) GROUP BY ALL)
FROM line_counts JOIN ticker_counts USING (folder_id, file_kind)"""

INGEST_BARS = f"""
WITH {LANDED}
FROM landed
WHERE date >= '2010-01-01' AND date < '2025-10-31' AND close IS NOT NULL
  AND {format_each("coalesce(isfinite({0}) AND {0} > 0, true)", PRICE_COLUMNS, " AND ")}
  AND coalesce(isfinite(volume) AND volume >= 0, true) AND coalesce(high >= low, true)"""

UPSERT_BARS = f"""
WITH {LANDED},
first AS (
    SELECT ticker, date, load_id, {format_each(NOT_NAN, BAR_VALUE_COLUMNS)} FROM price_bars WHERE loaded_at < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY load_id DESC) = 1)
SELECT landed.*,
       CASE WHEN first.load_id IS NULL THEN 'inserted'
            WHEN first.load_id = landed.load_id THEN 'kept'
            WHEN {format_each("landed.{0} IS DISTINCT FROM first.{0}", BAR_VALUE_COLUMNS, " OR ")} THEN 'updated'
            ELSE 'confirmed' END AS action
FROM landed LEFT JOIN first USING (ticker, date)"""

BACKFILL_BARS = f"""
WITH {LANDED}, {FILE_BARS}
SELECT ticker, date, {", ".join(BAR_VALUE_COLUMNS)}, if(folder_id IS NULL, 'landed', 'file') AS source, folder_id
FROM (FROM landed UNION ALL BY NAME FROM file_bars) WHERE isfinite(close) AND close > 0
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY folder_id DESC NULLS FIRST) = 1"""

BAR_QUALITY_REPORT = f"""
WITH {LANDED},
delivered AS (
    SELECT ticker, count(*) AS deliveries, count(*) - count(DISTINCT (load_id, date)) AS repeats,
           count(DISTINCT date) AS bars, min(date) AS first_date, max(date) AS last_date
    FROM price_bars GROUP BY ticker),
closes AS (
    SELECT ticker, date, count(*) AS versions
    FROM (SELECT DISTINCT ticker, date, {NOT_NAN.format("close")} FROM price_bars) GROUP BY ALL),
checked AS (
    SELECT ticker, count(*) FILTER (versions > 1) AS revised,
           count(*) - count(*) FILTER (isfinite(close) AND close > 0) AS bad_closes,
           count(*) FILTER (high < low) AS inverted, count(*) FILTER (volume = 0) AS zero_volumes
    FROM landed JOIN closes USING (ticker, date) GROUP BY ticker)
SELECT delivered.*, revised,
       (SELECT count(DISTINCT date) FROM landed WHERE date BETWEEN first_date AND last_date) - bars AS missing_dates,
       bad_closes, inverted, zero_volumes
FROM delivered JOIN checked USING (ticker)"""

WATCHLIST_COVERAGE = f"""
WITH {LANDED}, {REQUESTS},
found AS (SELECT *, if(date >= since AND date < until, date, NULL) AS day FROM requests LEFT JOIN landed USING (ticker))
SELECT list_id, ticker, count(day) AS bars, min(day) AS first_date, max(day) AS last_date,
       CASE WHEN count(day) > 0 THEN 'covered' WHEN count(date) > 0 THEN 'outside_period' ELSE 'unknown' END AS status
FROM found GROUP BY ALL"""

ALIGN_CALENDAR = f"""
WITH {LANDED},
grid AS (
    SELECT ticker, unnest((SELECT list(DISTINCT date) FROM landed)) AS date FROM (SELECT DISTINCT ticker FROM landed))
SELECT ticker, date, dense_rank() OVER (ORDER BY date) - 1 AS day_index, load_id IS NOT NULL AS has_bar,
       {", ".join(OHLCV)}
FROM grid LEFT JOIN landed USING (ticker, date)"""
