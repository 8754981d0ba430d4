"""Fold planning queries in DuckDB SQL. Fitted models are tested against NumPy instead."""

from barweave.defaults import FEATURE_COLUMNS, LABEL_COLUMN
from barweave.queries.shared_sql import FEATURES, format_each

_NULL_CELLS = format_each("({} IS NULL)::INT", (*FEATURE_COLUMNS, LABEL_COLUMN), " + ")

_FOLD_ROWS = f"""{FEATURES},
folds AS (
    SELECT ticker, ((row_index - 504) // 63)::INT AS fold FROM features WHERE row_index >= 504 AND row_index % 63 = 0),
fold_rows AS (
    SELECT ticker, fold, date, row_index - 63 * fold AS place, {format_each("coalesce({0}, 0) AS {0}", (*FEATURE_COLUMNS, LABEL_COLUMN))}
    FROM folds JOIN features USING (ticker) WHERE place BETWEEN 0 AND 566)"""

DESIGN_MATRIX = f"""
WITH {FEATURES}
SELECT ticker, date, row_index, [{format_each("coalesce({}, 0)", FEATURE_COLUMNS)}] AS features, coalesce({LABEL_COLUMN}, 0) AS label,
       {_NULL_CELLS} AS filled_cells
FROM features"""

HISTORY_COVERAGE = f"""
WITH {FEATURES}
SELECT ticker, count(*) AS row_count, count(*) FILTER ({_NULL_CELLS} = 0) AS complete_rows,
       min(date) AS first_date, max(date) AS last_date, count(*) FILTER (row_index >= 504) AS scorable_rows,
       ceil(scorable_rows / 63)::BIGINT AS folds, (sum(scorable_rows) OVER ())::BIGINT AS total_scorable
FROM features GROUP BY ticker"""

WALK_FORWARD_FOLDS = f"""
WITH {_FOLD_ROWS}
SELECT ticker, fold, min(date) AS train_start, max(date) FILTER (place < 504) AS train_end,
       min(date) FILTER (place >= 504) AS score_start, max(date) AS score_end, (count(*) - 504)::INT AS score_rows
FROM fold_rows GROUP BY ticker, fold"""

TIME_SERIES_CV_SPLITS = f"""
WITH {_FOLD_ROWS},
split_rows AS (
    SELECT *, place < 126 * split AS trains,
           avg({LABEL_COLUMN}) FILTER (trains) OVER (PARTITION BY ticker, fold, split) AS guess
    FROM (SELECT *, unnest([1, 2, 3]) AS split FROM fold_rows) WHERE place < 126 * (split + 1))
SELECT ticker, fold, split, (count(*) FILTER (trains))::INT AS train_rows,
       min(date) AS train_start, max(date) FILTER (trains) AS train_end,
       min(date) FILTER (NOT trains) AS valid_start, max(date) AS valid_end,
       if(bool_and(isfinite({LABEL_COLUMN})), avg(pow({LABEL_COLUMN} - guess, 2)) FILTER (NOT trains), NULL) AS baseline_mse
FROM split_rows GROUP BY ticker, fold, split"""

FOLD_SCALERS = f"""
WITH {_FOLD_ROWS}
SELECT ticker, fold, feature, if(bool_and(isfinite(value)), avg(value), NULL) AS center,
       CASE WHEN center IS NULL THEN NULL WHEN min(value) = max(value) THEN 1
            ELSE stddev_pop(value) FILTER (isfinite(value)) END AS scale
FROM fold_rows UNPIVOT (value FOR feature IN ({", ".join(FEATURE_COLUMNS)}))
WHERE place < 504 GROUP BY ticker, fold, feature"""
