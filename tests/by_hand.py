"""Brute-force Python and NumPy reference implementations for logic that SQL cannot express."""

from __future__ import annotations

import csv
import io
from collections import Counter
from contextlib import suppress
from datetime import datetime

import numpy as np

from fareloom.functions.parsing import NULL_MARKERS
from fareloom.queries import sql_parts
from fareloom.schema import (
    CATEGORICAL_INPUTS,
    FARE,
    HEADERS,
    NUMERIC_INPUTS,
    REQUIRED_HEADERS,
    TICKET_HEADERS,
)
from tests.compare import sql_rows

csv.field_size_limit(10**7)


def csv_rows(text: str | None) -> list[list[str]]:
    content = (text or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    return [row for row in csv.reader(io.StringIO(content, newline="")) if row]


def parse_export(text: str | None) -> tuple[str | None, list[tuple]]:
    """Parse a CSV export and return its rejection reason, if any, and its ticket records."""
    header, *records = csv_rows(text) or [[]]
    if not set(REQUIRED_HEADERS) <= set(header):
        return "missing_required_headers", []
    if csv_rows(f"{text}\nend")[-1] != ["end"]:
        return "open_quote", []
    if any(len(record) > len(header) for record in records):
        return "too_many_cells", []

    def get_cell(record: list[str], name: str) -> str | None:
        value = (
            dict(enumerate(record)).get(header.index(name)) if name in header else None
        )
        return None if value in NULL_MARKERS else value

    return None, [
        tuple(get_cell(record, name) for name in TICKET_HEADERS.values())
        for record in records
    ]


def parse_timestamps(
    texts: list[str | None],
) -> list[tuple[str | None, datetime | None]]:
    """Infer the format from the first non-null value and return (format name, timestamp) for each value."""
    formats = {
        "seconds": "%Y-%m-%d %H:%M:%S",
        "iso": "%Y-%m-%dT%H:%M:%S",
        "minutes": "%Y-%m-%d %H:%M",
        "date": "%Y-%m-%d",
        "month_first": "%m/%d/%Y %H:%M",
        "day_first": "%d/%m/%Y %H:%M",
    }

    def try_formats(text: str | None) -> dict:
        parsed = {}
        for name, fmt in formats.items():
            with suppress(ValueError):
                if datetime.strptime(text or "", fmt).strftime(fmt) == text:
                    parsed[name] = datetime.strptime(text, fmt)
        return parsed | {"mixed": next(iter(parsed.values()), None)}

    inferred_format = next(
        (next(iter(try_formats(text))) for text in texts if text is not None), None
    )
    return [(inferred_format, try_formats(text).get(inferred_format)) for text in texts]


class DenseMatrix:
    """Fare history from a data directory as dense arrays, using the standard feature encoding."""

    def __init__(self, data_dir: str):
        rows = sql_rows(
            f"select * from {sql_parts.MODEL_ROWS} order by fare_id", data_dir
        )
        train_rows = [row for row in rows if not row["is_test"]]
        non_null = {
            name: [row[name] for row in train_rows if row[name] is not None]
            for name in train_rows[0]
        }
        self.fills = {name: np.median(non_null[name]) for name in NUMERIC_INPUTS}
        for name in CATEGORICAL_INPUTS:
            counts = Counter(non_null[name])
            self.fills[name] = min(
                counts, key=lambda value: (-counts[value], value), default=None
            )
        self.categories = [
            (name, value)
            for name in CATEGORICAL_INPUTS
            for value in sorted(set(non_null[name]))
        ]
        self.names = [f"num__{HEADERS[name]}" for name in NUMERIC_INPUTS]
        self.names += [
            f"cat__{HEADERS[name]}_{value}" for name, value in self.categories
        ]
        self.centre, self.unit = self._numbers(train_rows).mean(axis=0), self._numbers(
            train_rows
        ).std(axis=0)
        self.ids = np.array([row["fare_id"] for row in rows])
        self.test = np.array([row["is_test"] for row in rows])
        self.train = ~self.test
        self.x = self.encode(rows)
        self.y = np.array([row[FARE] for row in rows])

    def _filled(self, row: dict, name: str):
        return self.fills[name] if row[name] is None else row[name]

    def _numbers(self, rows: list[dict]) -> np.ndarray:
        return np.array(
            [[self._filled(row, name) for name in NUMERIC_INPUTS] for row in rows],
            dtype=float,
        )

    def encode(self, rows: list[dict]) -> np.ndarray:
        one_hot = [
            [self._filled(row, name) == value for name, value in self.categories]
            for row in rows
        ]
        return np.hstack(
            [
                (self._numbers(rows) - self.centre) / self.unit,
                np.array(one_hot, dtype=float),
            ]
        )

    def ridge(
        self, alpha: float, rows: np.ndarray | None = None
    ) -> tuple[np.ndarray, float]:
        x, y = (
            values[self.train if rows is None else rows] for values in (self.x, self.y)
        )
        augmented_x = np.vstack(
            [x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])]
        )
        weights = np.linalg.lstsq(
            augmented_x, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-10
        )[0]
        return weights, y.mean() - x.mean(axis=0) @ weights

    def lasso(
        self, alpha: float, rows: np.ndarray | None = None, n_iter: int = 1500
    ) -> tuple[np.ndarray, float]:
        """Fit lasso regression by cyclic coordinate descent and return the weights and intercept."""
        x, y = (
            values[self.train if rows is None else rows] for values in (self.x, self.y)
        )
        centred = x - x.mean(axis=0)
        gram = centred.T @ centred / len(y)
        xty = centred.T @ y / len(y)
        weights = np.zeros(x.shape[1])
        for _ in range(n_iter):
            for index in np.flatnonzero(gram.diagonal()):
                rho = (
                    xty[index]
                    - gram[index] @ weights
                    + gram[index, index] * weights[index]
                )
                weights[index] = (
                    np.sign(rho) * max(abs(rho) - alpha, 0) / gram[index, index]
                )
        return weights, y.mean() - x.mean(axis=0) @ weights

    def lasso_objective(self, weights: np.ndarray, alpha: float) -> float:
        return (self.y - self.x @ weights)[self.train].var() / 2 + alpha * np.abs(
            weights
        ).sum()

    def metrics(self, weights: np.ndarray, intercept: float) -> dict[str, float]:
        scores = {}
        for split, mask in (("train", self.train), ("test", self.test)):
            residuals = (self.y - self.x @ weights - intercept)[mask]
            scores[f"{split}_r2"] = 1 - np.mean(residuals**2) / self.y[mask].var()
            scores[f"{split}_mae"] = np.abs(residuals).mean()
            scores[f"{split}_rmse"] = np.sqrt(np.mean(residuals**2))
        return scores

    def ridge_fares(self, rows: list[dict]) -> list[float]:
        weights, intercept = self.ridge(1.0)
        return (self.encode(rows) @ weights + intercept).tolist()


def greedy_tree_predictions(
    x, y, depth: int, min_split: int, min_leaf: int, x_eval=None, sampler=range
) -> np.ndarray:
    """Fit a regression tree by exhaustive threshold search and predict on ``x_eval``, which defaults to ``x``.

    At each node, ``sampler`` takes the feature count and returns the candidate feature indices.
    """
    x_eval = x if x_eval is None else x_eval
    predictions = np.full(len(x_eval), y.mean())
    split_errors = {}
    for feature in sampler(x.shape[1]):
        for threshold in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= threshold
            if min_leaf <= left.sum() <= len(y) - min_leaf:
                split_errors[feature, threshold] = sum(
                    y[mask].var() * mask.sum() for mask in (left, ~left)
                )
    if depth and len(y) >= min_split and split_errors:
        feature, threshold = min(split_errors, key=split_errors.get)
        for compare in (np.less_equal, np.greater):
            mask, eval_mask = compare(x[:, feature], threshold), compare(
                x_eval[:, feature], threshold
            )
            predictions[eval_mask] = greedy_tree_predictions(
                x[mask],
                y[mask],
                depth - 1,
                min_split,
                min_leaf,
                x_eval[eval_mask],
                sampler,
            )
    return predictions


def split_gains(x: np.ndarray, y: np.ndarray, depth: int, sampler) -> np.ndarray:
    """Return each feature's squared error reduction in a tree that tries every threshold of the sampled features."""
    gains = np.zeros(x.shape[1])
    if not depth or len(y) < 2:
        return gains
    features = sampler(x.shape[1])
    order = np.argsort(x[:, features], axis=0)
    values = np.take_along_axis(x[:, features], order, axis=0)
    n_left = np.arange(1, len(y))[:, None]
    reduction = (
        np.cumsum((y - y.mean())[order], axis=0)[:-1] ** 2
        * len(y)
        / (n_left * (len(y) - n_left))
    )
    reduction *= values[1:] > values[:-1]
    row, column = np.unravel_index(reduction.argmax(), reduction.shape)
    gains[features[column]] = reduction.max()
    left = x[:, features[column]] <= values[row, column]
    return gains + sum(
        split_gains(x[mask], y[mask], depth - 1, sampler)
        for mask in (left, ~left)
        if reduction.any()
    )
