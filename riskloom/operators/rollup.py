"""Aggregate event history to one row per entity using a declarative recipe.

Aggregates are plain mappings from an output name to a SQL aggregate, so they combine with ``|``.
Time windows, segments and category levels are all conditions inside those aggregates, so a recipe
scans its table once regardless of their number. Spark partially aggregates before every shuffle,
so even a heavily skewed entity shuffles only one row per task and group.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.naming import feature_name
from riskloom.functions.sql import alias_expressions, literal, quote

AggregateExprs = Mapping[str, str]
AggregateSpec = Mapping[str, Sequence[str]]

_AGGREGATE_TEMPLATES = {
    "sum": "coalesce(sum(double({})), 0)",
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
    "std": "stddev_samp({})",
    "count": "count({})",
    "nunique": "count(DISTINCT {})",
}
_NO_FILTER = {"": None}


def build_aggregates(
    spec: AggregateSpec,
    windows: Mapping[str, str | None] | None = None,
    segments: Mapping[str, str | None] | None = None,
    fill: float | None = None,
) -> dict[str, str]:
    """Expand ``{column: functions}`` into aggregates named ``segment_column_window_function``.

    ``windows`` and ``segments`` map a name to a filter condition, or to ``None`` for all rows.
    Nulls are ignored. An empty sum is 0, and any other null result is replaced with ``fill``.
    """
    return {
        feature_name(segment, column, window, function): _aggregate_expr(
            function, quote(column), [segment_filter, window_filter], fill
        )
        for segment, segment_filter in (segments or _NO_FILTER).items()
        for window, window_filter in (windows or _NO_FILTER).items()
        for column, functions in spec.items()
        for function in functions
    }


def build_level_aggregates(
    column: str,
    levels: Iterable[str],
    functions: Sequence[str],
    segments: Mapping[str, str | None] | None = None,
    fill: float | None = None,
) -> dict[str, str]:
    """Aggregate a 0/1 indicator per level: ``sum`` is a count, ``mean`` a rate, ``max`` a flag."""
    return {
        feature_name(segment, column, level, function): _aggregate_expr(
            function,
            f"int({quote(column)} <=> {literal(level)})",
            [segment_filter],
            fill,
        )
        for segment, segment_filter in (segments or _NO_FILTER).items()
        for level in levels
        for function in functions
    }


def normalize_level_expr(expr: str) -> str:
    """Normalize a string expression to a level name: lowercase, with underscores for spaces."""
    return f"replace(lower({expr}), ' ', '_')"


def latest_value_expr(column: str, by: str) -> str:
    """Return the aggregate for ``column`` in the row with the greatest ``by``, even if null.

    Nulls sort first and ties resolve to the greatest value, so the result is deterministic. Unlike
    a ranking window, this supports partial aggregation before the shuffle and works on streams.
    """
    return f"max(struct({quote(by)}, {quote(column)})).{quote(column)}"


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregates: AggregateExprs
) -> DataFrame:
    """Return one row per group with all the named aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, alias_expressions(aggregates)))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], column: str, by: str
) -> DataFrame:
    """Return one row per key with its maximum ``by`` and the corresponding ``column`` value."""
    return aggregate_by_keys(
        df, keys, {by: f"max({quote(by)})", column: latest_value_expr(column, by)}
    )


@dataclass(frozen=True)
class Recipe:
    """Specification for aggregating a history table into one row of features per ``key``.

    ``prepare`` applies row-level cleaning, filters and derived columns. If a ``unit`` key such as
    the loan ID is set, rows are first aggregated with ``per_unit`` and ``features`` aggregate those
    results, so every unit has equal weight. Features are doubles whose names start with ``prefix``.
    """

    table: str
    key: str
    prefix: str
    features: AggregateExprs
    prepare: Callable[[DataFrame], DataFrame] | None = None
    unit: str | None = None
    per_unit: AggregateExprs = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        """The output column names, excluding the key. They never depend on the data."""
        return [feature_name(self.prefix, name) for name in self.features]

    def only(self, names: Collection[str]) -> "Recipe":
        """Return a copy with only the named features. Spark then prunes unused aggregates."""
        named_features = zip(self.feature_names, self.features.items())
        return replace(
            self,
            features=dict(entry for name, entry in named_features if name in names),
        )

    def __call__(self, history_df: DataFrame) -> DataFrame:
        """Compute the features for every key in the history table."""
        return self.combine(self.units(history_df))

    def units(self, history_df: DataFrame) -> DataFrame:
        """Return one row per unit, or the prepared rows if ``unit`` is not set."""
        prepared_df = self.prepare(history_df) if self.prepare else history_df
        return (
            aggregate_by_keys(prepared_df, [self.unit, self.key], self.per_unit)
            if self.unit
            else prepared_df
        )

    def combine(self, units_df: DataFrame) -> DataFrame:
        """Aggregate the result of ``units`` into the features."""
        feature_exprs = (f"double({aggregate})" for aggregate in self.features.values())
        return aggregate_by_keys(
            units_df, [self.key], dict(zip(self.feature_names, feature_exprs))
        )


def _aggregate_expr(
    function: str, value_expr: str, conditions: Iterable[str | None], fill: float | None
) -> str:
    if function not in _AGGREGATE_TEMPLATES:
        raise ValueError(
            f"unknown function {function!r}; choose from {', '.join(_AGGREGATE_TEMPLATES)}"
        )
    if condition := " AND ".join(
        f"({condition})" for condition in conditions if condition
    ):
        value_expr = f"if({condition}, {value_expr}, NULL)"
    agg_expr = _AGGREGATE_TEMPLATES[function].format(value_expr)
    return agg_expr if fill is None else f"coalesce({agg_expr}, {literal(fill)})"
