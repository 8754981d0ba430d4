"""Naive reference implementations used to validate the distributed models."""

import itertools

import numpy as np
import pandas as pd

from barweave.defaults import FEATURE_COLUMNS, LABEL_COLUMN, TEST_START
from barweave.sources.tables import FEATURE_ROWS

ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)


def read_latest_features(data_dir):
    """Read the latest feature export for each ticker and date, sorted by ticker and date."""
    exports = pd.read_parquet(FEATURE_ROWS.path_in(str(data_dir))).sort_values(
        ["ticker", "date", "run_id"]
    )
    return exports.drop_duplicates(["ticker", "date"], keep="last")


def finite_inputs(df, inputs):
    """Return the feature matrix with NaN and infinity replaced by zero, as in the market-wide models."""
    return np.nan_to_num(df[list(inputs)].to_numpy(), posinf=0, neginf=0)


def split_at_test_start(features):
    """Split into labelled training rows before the test period and all rows in the test period."""
    is_test = features["date"] >= TEST_START
    return features[~is_test & np.isfinite(features[LABEL_COLUMN])], features[is_test]


def fit_standardizer(inputs):
    """Return a function that standardizes rows using the training mean and standard deviation."""
    is_constant = (inputs == inputs[0]).all(axis=0)
    center = np.where(is_constant, inputs[0], inputs.mean(axis=0))
    scale = np.where(is_constant, 1, inputs.std(axis=0))
    return lambda rows: (rows - center) / scale


class RidgeFit:
    """Ridge regression solved as ordinary least squares, augmented with one row per penalized coefficient."""

    def __init__(self, inputs, labels, alpha):
        self.standardize = fit_standardizer(inputs)
        self.intercept = labels[0] if (labels == labels[0]).all() else labels.mean()
        augmented = np.vstack(
            [self.standardize(inputs), np.sqrt(alpha) * np.eye(inputs.shape[1])]
        )
        self.coefficients = np.linalg.lstsq(
            augmented, np.pad(labels - self.intercept, (0, inputs.shape[1]))
        )[0]

    def predict(self, rows):
        return self.standardize(rows) @ self.coefficients + self.intercept


class Fold:
    """A walk-forward fold for one ticker: a model tuned and refitted on 504 rows, plus its test rows."""

    def __init__(self, ticker, fold_index, history, inputs, gap):
        self.key = {"ticker": ticker, "fold": fold_index}
        train_df = history[63 * fold_index :][:504]
        test_df = history[63 * fold_index + 504 + gap :][:63]
        self.inputs = train_df[inputs].fillna(0).to_numpy()
        self.labels = train_df[LABEL_COLUMN].fillna(0).to_numpy()
        self.dates = list(test_df["date"])
        self.unseen = test_df[inputs].fillna(0).to_numpy()
        self.is_usable = (
            np.isfinite(self.inputs).all() and np.isfinite(self.labels).all()
        )
        self.errors = [
            self._error(alpha) if self.is_usable else None for alpha in ALPHAS
        ]
        self.alpha = ALPHAS[np.argmin(self.errors)] if self.is_usable else None
        self.fit = (
            RidgeFit(self.inputs, self.labels, self.alpha) if self.is_usable else None
        )

    def _error(self, alpha):
        residuals = [
            RidgeFit(self.inputs[:size], self.labels[:size], alpha).predict(
                self.inputs[size:][:126]
            )
            - self.labels[size:][:126]
            for size in (126, 252, 378)
        ]
        return np.square(residuals).mean()


def build_folds(features, inputs=FEATURE_COLUMNS, gap=0):
    """Build the walk-forward folds for every ticker."""
    return [
        Fold(ticker, fold_index, history, list(inputs), gap)
        for ticker, history in features.groupby("ticker")
        for fold_index, _ in enumerate(range(504 + gap, len(history), 63))
    ]


def ridge_forecasts(features, inputs=FEATURE_COLUMNS, gap=0):
    """Return the fold, alpha and out-of-sample prediction for each ticker and date."""
    forecasts = {
        (ticker, date): {
            "ticker": ticker,
            "date": date,
            "fold": None,
            "alpha": None,
            "prediction": None,
        }
        for ticker, date in zip(features["ticker"], features["date"])
    }
    for fold in build_folds(features, inputs, gap):
        for date, row in zip(fold.dates, fold.unseen):
            prediction = (
                fold.fit.predict(row)
                if fold.is_usable and np.isfinite(row).all()
                else None
            )
            forecasts[fold.key["ticker"], date] |= {
                **fold.key,
                "alpha": fold.alpha,
                "prediction": prediction,
            }
    return list(forecasts.values())


def tree_predictions(
    inputs,
    targets,
    weights,
    test_inputs,
    max_depth,
    min_leaf_size,
    use_midpoint=False,
    max_leaves=np.inf,
):
    """Grow a regression tree best-first with an exhaustive split search and predict on the test inputs."""

    def weighted_mean(mask):
        return np.average(targets[mask], weights=weights[mask])

    def squared_error(mask):
        return weights[mask] @ np.square(targets[mask] - weighted_mean(mask))

    def make_leaf(train_mask, test_mask, remaining_depth):
        splits = [
            (
                squared_error(left)
                + squared_error(train_mask & ~left)
                - squared_error(train_mask),
                feature,
                (lower + upper) / 2 if use_midpoint else lower,
            )
            for feature, values in enumerate(inputs.T if remaining_depth else [])
            for lower, upper in itertools.pairwise(np.unique(values[train_mask]))
            if min_leaf_size
            <= (left := train_mask & (values <= lower)).sum()
            <= train_mask.sum() - min_leaf_size
        ]
        return (
            min(splits, default=(0, None, None)),
            train_mask,
            test_mask,
            remaining_depth,
        )

    leaves = [
        make_leaf(
            np.ones(len(inputs), bool), np.ones(len(test_inputs), bool), max_depth
        )
    ]
    while len(leaves) < max_leaves and leaves[0][0][0] < 0:
        (_, feature, threshold), train_mask, test_mask, remaining_depth = leaves.pop(0)
        for compare in (np.less_equal, np.greater):
            leaves.append(
                make_leaf(
                    train_mask & compare(inputs[:, feature], threshold),
                    test_mask & compare(test_inputs[:, feature], threshold),
                    remaining_depth - 1,
                )
            )
        leaves.sort(key=lambda leaf: leaf[0][0])
    return sum(
        test_mask * weighted_mean(train_mask) for _, train_mask, test_mask, _ in leaves
    )
