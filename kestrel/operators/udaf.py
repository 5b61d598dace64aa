"""User-defined aggregates that merge partial states, in two forms.

``NativeAggregate`` keeps its state in built-in aggregate columns and finishes
with a column expression: Spark combines partial states map-side, so this is
the fast form. ``MergeableAggregate`` keeps an opaque Python state: each task
reduces every Arrow batch to one state per key and hands it on at once, so its memory does
not grow with the number of keys, and only those small partial
states are shuffled and merged. Neither form ever loads a whole group at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NativeAggregate:
    """State as named built-in aggregates and a ``finish`` over those names."""

    state: dict[str, Column]
    finish: Callable[[dict[str, Column]], Column]

    def apply(self, df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        grouped = df.groupBy(*keys) if keys else df
        parts = grouped.agg(*[c.alias(n) for n, c in self.state.items()])
        return parts.select(*keys, self.finish({n: F.col(n) for n in self.state}).alias(name))


@dataclass(frozen=True)
class MergeableAggregate:
    """Opaque-state aggregate: ``zero``, ``reduce`` (state, pandas batch), ``merge``, ``finish``."""

    zero: Callable[[], Any]
    reduce: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: str

    def apply(self, df: DataFrame, keys: Sequence[str], inputs: Sequence[str], name: str) -> DataFrame:
        """One row per key (one row overall without keys) with the finished value."""
        keys = list(keys)
        zero, reduce, merge, finish = self.zero, self.reduce, self.merge, self.finish
        key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
        partial_schema = (key_schema + ", " if keys else "") + "_state binary"

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            whole, seen = zero(), False
            for batch in batches:
                if batch.empty:
                    continue
                if not keys:
                    whole, seen = reduce(whole, batch[list(inputs)]), True
                    continue
                rows = []
                for key, part in batch.groupby(keys, dropna=False, sort=False):
                    key = key if isinstance(key, tuple) else (key,)
                    rows.append((*(None if _missing(x) else x for x in key), pickle.dumps(reduce(zero(), part[list(inputs)]))))
                yield pd.DataFrame(rows, columns=[*keys, "_state"])
            if seen:
                yield pd.DataFrame({"_state": [pickle.dumps(whole)]})

        def final(group: pd.DataFrame) -> pd.DataFrame:
            state = zero()
            for blob in group["_state"]:
                state = merge(state, pickle.loads(blob))
            out = {k: [group[k].iloc[0]] for k in keys}
            out[name] = [finish(state)]
            return pd.DataFrame(out)

        partials = df.select(*keys, *inputs).mapInPandas(partial, partial_schema)
        out_schema = (key_schema + ", " if keys else "") + f"`{name}` {self.result_type}"
        if keys:
            return partials.groupBy(*keys).applyInPandas(final, out_schema)
        merged = partials.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
            lambda g: final(g.drop(columns=["_all"])), out_schema
        )
        return _one_row_even_if_empty(df, merged, name)


def _missing(value: Any) -> bool:
    """pandas reports a NULL group key as NaN; such keys go back to NULL."""
    try:
        return bool(pd.isna(value))
    except (TypeError, ValueError):
        return False


def _one_row_even_if_empty(df: DataFrame, merged: DataFrame, name: str) -> DataFrame:
    """A global aggregate has one row; on empty input its value is NULL."""
    anchor = df.sparkSession.range(1).select(F.lit(0).alias("_anchor"))
    return anchor.join(merged.withColumn("_anchor", F.lit(0)), "_anchor", "left").select(name)


def mean_aggregate() -> MergeableAggregate:
    """Floating-point mean of the first input column, ignoring NULLs; NULL when empty."""

    def reduce(state: tuple[float, int], batch: pd.DataFrame) -> tuple[float, int]:
        values = batch.iloc[:, 0].dropna()
        return state[0] + float(values.sum()), state[1] + int(values.count())

    return MergeableAggregate(
        zero=lambda: (0.0, 0),
        reduce=reduce,
        merge=lambda a, b: (a[0] + b[0], a[1] + b[1]),
        finish=lambda s: s[0] / s[1] if s[1] else None,
        result_type="double",
    )
