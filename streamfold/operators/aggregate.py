"""Aggregates: extreme rows, histograms, key skew, salted counts, counters, user aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def extreme_row(df: DataFrame, keys: Sequence[str], by: Column, cols: Sequence[str],
                largest: bool = True) -> DataFrame:
    """The whole row with the largest (or smallest) ``by`` per key.

    ``by`` should be a struct ending in tie-breakers so the pick is unique.
    """
    row = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by(row, by) if largest else F.min_by(row, by)
    return df.groupBy(*keys).agg(pick.alias("__row")).select(*keys, "__row.*")


def interpolated_percentile(sorted_values: Column, q: float) -> Column:
    """Percentile at ``pos = q * (n + 1)`` with linear interpolation (1-based positions)."""
    n = F.size(sorted_values)
    pos = F.lit(q) * (n + 1)
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    low = F.element_at(sorted_values, F.greatest(lo, F.lit(1)))
    high = F.element_at(sorted_values, F.least(lo + 1, n))
    return (F.when(n == 0, F.lit(None))
            .when(pos < 1, F.element_at(sorted_values, 1))
            .when(pos >= n, F.element_at(sorted_values, n))
            .otherwise(low + frac * (high - low)))


PERCENTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p98": 0.98, "p99": 0.99, "p999": 0.999}


def value_histogram(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
                    last_n: int = 500) -> DataFrame:
    """Count, min, max, mean, sample stddev and percentiles of the last ``last_n`` values.

    The ``row_number() <= last_n`` filter is planned as a per-task group limit
    before the shuffle, so each key ships at most ``last_n`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    recent = (df.filter(F.col(value).isNotNull())
              .withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") <= last_n))
    stats = recent.groupBy(*keys).agg(
        F.count(value).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"),
        F.array_sort(F.collect_list(value)).alias("__sorted"))
    return (stats.select(*keys, "n", "min", "max", "mean", "stddev",
                         *[interpolated_percentile(F.col("__sorted"), q).alias(name)
                           for name, q in PERCENTILES.items()]))


def key_skew(df: DataFrame, key: str, out_rows: str = "rows") -> DataFrame:
    """Rows per key, its share of all rows and its ratio to the mean rows per key."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out_rows))
    totals = counts.select(F.sum(out_rows).alias("total"), F.count(F.lit(1)).alias("keys"))
    total = totals.select("total").scalar()
    keys = totals.select("keys").scalar()
    return counts.select(key, out_rows, (F.col(out_rows) / total).alias("share"),
                         (F.col(out_rows) / (total / keys)).alias("ratio"))


def salted_count(df: DataFrame, key: str, salt: Column, out: str = "views") -> DataFrame:
    """Count per key in two phases: per (key, salt), then per key.

    The first phase spreads a hot key over its salts; partial aggregation
    already combines rows inside each task before either shuffle.
    """
    partial = df.groupBy(key, salt.alias("__salt")).agg(F.count(F.lit(1)).alias("__n"))
    return partial.groupBy(key).agg(F.sum("__n").alias(out))


def observe_counts(df: DataFrame, name: str, metrics: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach named counters to ``df``; they fill in when an action on it runs."""
    obs = Observation(name)
    return df.observe(obs, *[c.alias(n) for n, c in metrics.items()]), obs


class UserAggregate:
    """A user aggregate given as create, add, merge and result functions.

    ``add(state, values)`` folds a pandas Series into a state dict, ``merge``
    combines two states and ``result`` turns a state into the output dict.
    Partial states are built inside each input partition (``mapInPandas``, no
    shuffle), then shuffled by key and merged (``applyInPandas``), so the
    result does not depend on how rows were split.
    """

    def __init__(self, create: Callable[[], dict], add: Callable[[dict, pd.Series], dict],
                 merge: Callable[[dict, dict], dict], result: Callable[[dict], dict],
                 state_schema: str, result_schema: str):
        self.create, self.add, self.merge, self.result = create, add, merge, result
        self.state_schema = state_schema
        self.result_schema = result_schema

    def apply(self, df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
        keys = list(keys)
        key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                            for f in df.select(*keys).schema.fields)
        state_ddl = f"{key_ddl}, {self.state_schema}"
        out_ddl = f"{key_ddl}, {self.result_schema}"
        state_names = [f.name for f in StructType.fromDDL(self.state_schema).fields]
        create, add, merge, result = self.create, self.add, self.merge, self.result

        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            states: dict[tuple, dict] = {}
            for batch in batches:
                for k, group in batch.groupby(keys, dropna=False, sort=False):
                    k = k if isinstance(k, tuple) else (k,)
                    states[k] = add(states.get(k) or create(), group[value])
            rows = [{**dict(zip(keys, k)), **s} for k, s in states.items()]
            yield pd.DataFrame(rows, columns=[*keys, *state_names])

        def final(group: pd.DataFrame) -> pd.DataFrame:
            state = create()
            for rec in group[state_names].to_dict("records"):
                state = merge(state, rec)
            return pd.DataFrame([{**group[keys].iloc[0].to_dict(), **result(state)}])

        states = df.select(*keys, value).mapInPandas(partial, state_ddl)
        return states.groupBy(*keys).applyInPandas(final, out_ddl)


def mean_aggregate() -> UserAggregate:
    """Count and mean of non-null values as a create/add/merge/result aggregate."""
    def add(state: dict, values: pd.Series) -> dict:
        v = values.dropna()
        return {"cnt": state["cnt"] + int(v.size), "total": state["total"] + float(v.sum())}

    def merge(a: dict, b: dict) -> dict:
        return {"cnt": a["cnt"] + int(b["cnt"]), "total": a["total"] + float(b["total"])}

    def result(state: dict) -> dict:
        return {"cnt": state["cnt"], "mean": state["total"] / state["cnt"] if state["cnt"] else None}

    return UserAggregate(lambda: {"cnt": 0, "total": 0.0}, add, merge, result,
                         "cnt BIGINT, total DOUBLE", "cnt BIGINT, mean DOUBLE")
