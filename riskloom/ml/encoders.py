"""Encode categorical string columns as numeric codes learned from training data.

Columns may have any cardinality. The most frequent levels are stored in the model and inlined as
literals, which avoids a join. The model only keeps a lookup table of codes if there are further
levels, and only joins it for the columns that need it.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import array_expr, literal, quote
from riskloom.ml.stage import ColumnsStage, StageWriter, param
from riskloom.operators.columns import with_expressions
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import melt_by_position
from riskloom.sources.storage import checkpoint, join_path

# Limits on the number of inlined levels per column and on the size of each. Spark scans map
# literals linearly, so they are kept small and ordered by descending frequency.
MAX_INLINE_LEVELS = 100
MAX_INLINE_LEVEL_BYTES = 8_192


class LevelCodeModel(Model, ColumnsStage):
    """Replaces each input column with the code of its level.

    Every level has a list of codes, and the first is the default. If the dataset has ``foldCol``,
    a row in fold ``f`` gets the out-of-fold code at index ``f + 1``.
    """

    keyCol = param(
        "keyCol", "a column with many values, used to spread rows evenly in joins"
    )
    foldCol = param(
        "foldCol", "the column that marks the folds of training rows, or None"
    )
    heldLevels = param(
        "heldLevels", "per column, a list of its frequent levels with their codes"
    )
    unseenCodes = param(
        "unseenCodes", "the codes of a level that training did not have"
    )
    joinedCols = param(
        "joinedCols", "the columns that have further levels in the code table"
    )

    code_table: DataFrame | None = None

    def write(self) -> StageWriter:
        """Return a writer that also saves the code table."""
        return _CodeTableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that also loads the code table."""
        return _CodeTableReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fold_col = self["foldCol"]
        code_index = (
            f"coalesce({quote(fold_col)} + 1, 0)"
            if fold_col in dataset.columns
            else "0"
        )
        code_exprs, temp_cols = {}, []
        for position, name in enumerate(self["inputCols"]):
            candidates = [self._held_codes(name)]
            if name in self["joinedCols"]:
                temp_cols.append(f"_codes_{position}")
                dataset = self._join_rare_codes(dataset, name, position, temp_cols[-1])
                candidates.append(temp_cols[-1])
            candidates.append(literal(self["unseenCodes"]))
            code_exprs[name] = f"coalesce({', '.join(candidates)})[{code_index}]"
        return with_expressions(dataset, code_exprs).drop(*temp_cols)

    def _held_codes(self, name: str) -> str:
        levels = dict(self["heldLevels"][name])
        null_expr = literal(levels.pop(None, None))
        lookup_expr = f"{literal(levels)}[string({quote(name)})]" if levels else "NULL"
        return f"if({quote(name)} IS NULL, {null_expr}, {lookup_expr})"

    def _join_rare_codes(
        self, df: DataFrame, name: str, position: int, alias: str
    ) -> DataFrame:
        """Left-join the codes of levels that are not inlined.

        Rows with an inlined level are salted to avoid skew, and stay unmatched.
        """
        lookup_df = self.code_table.filter(f"position = {position}").selectExpr(
            "struct(value AS level, 0L AS salt) AS _lookup", f"codes AS {alias}"
        )
        salt = f"if({self._held_codes(name)} IS NULL, 0, xxhash64({quote(self['keyCol'])}))"
        join_key = F.expr(f"struct(string({quote(name)}) AS level, {salt} AS salt)")
        return (
            df.withColumn("_lookup", join_key)
            .join(lookup_df, "_lookup", "left")
            .drop("_lookup")
        )


class _LevelEncoder(Estimator, ColumnsStage):
    keyCol = param(
        "keyCol", "a column with many values, used to spread rows evenly in joins"
    )
    maxHeldLevels = param(
        "maxHeldLevels", "the most levels per column to hold as constants"
    )
    DEFAULTS = {"maxHeldLevels": MAX_INLINE_LEVELS}

    def _model(
        self, code_table: DataFrame, unseen: Sequence, fold_col: str | None = None
    ) -> LevelCodeModel:
        """Build the model from one row of ``position, value, copies, codes`` per level."""
        columns = self["inputCols"]
        limit = self["maxHeldLevels"]
        within_size_limit = (
            f"coalesce(octet_length(value) <= {MAX_INLINE_LEVEL_BYTES}, true)"
        )
        frequency_window = Window.partitionBy("position").orderBy(
            F.desc("copies"), "value"
        )
        # Spark pushes the rank limit down to every task, so no task sorts a whole vocabulary.
        top_levels = (
            code_table.withColumn("rank", F.row_number().over(frequency_window))
            .filter(F.col("rank") <= limit + 1)
            .withColumn("is_held", F.expr(f"rank <= {limit} AND {within_size_limit}"))
            .selectExpr(
                "position", "rank", "is_held", "if(is_held, value, NULL)", "codes"
            )
        )
        inline_levels = {name: [] for name in columns}
        joined_cols = set()
        for position, _, is_inline, value, codes in sorted(top_levels.collect()):
            if is_inline:
                inline_levels[columns[position]].append((value, codes))
            else:
                joined_cols.add(columns[position])
        model = LevelCodeModel(
            inputCols=columns,
            keyCol=self["keyCol"],
            foldCol=fold_col,
            heldLevels=inline_levels,
            unseenCodes=unseen,
            joinedCols=sorted(joined_cols),
        )
        if joined_cols:
            model.code_table = checkpoint(
                code_table.select("position", "value", "codes")
            )
        return model


class OrdinalEncoder(_LevelEncoder):
    """Encodes each level as its index in code point order; null and unseen levels get -1."""

    def _fit(self, dataset: DataFrame) -> LevelCodeModel:
        levels = (
            melt_by_position(dataset, self["inputCols"], dtype="string")
            .dropna()
            .groupBy("position", "value")
            .agg(F.count("*").alias("copies"), F.lit(1).alias("levels"))
        )
        ranked = with_running_totals(levels, ["position"], {"value": "asc"}, ["levels"])
        code_table = ranked.withColumn(
            "codes", F.expr("array(int(running_levels - 1))")
        )
        # Without a checkpoint, the optimizer reorders the windows and loses the rank limit pushdown.
        return self._model(checkpoint(code_table), unseen=[-1])


class TargetEncoder(_LevelEncoder):
    """Encodes each level as its positive rate for a 0/1 label, shrunk towards the overall rate.

    The level's own rate has weight ``n * v / (n * v + w)``, where ``n`` is its row count, ``w`` its
    variance and ``v`` the overall variance. Null is treated as a level, and unseen levels get the
    overall rate. If ``foldCol`` is set, out-of-fold codes are also learned by excluding each fold's
    counts, so that a training row's own label never leaks into its encoding.
    """

    labelCol = param("labelCol", "the 0/1 label")
    foldCol = param("foldCol", "the column that numbers the folds from 0, or None")
    foldCount = param("foldCount", "the number of folds in foldCol")
    DEFAULTS = _LevelEncoder.DEFAULTS | {"foldCol": None, "foldCount": 5}

    def _fit(self, dataset: DataFrame) -> LevelCodeModel:
        label_col = self["labelCol"]
        fold_col = self["foldCol"]
        predicates = ["true"]
        if fold_col:
            predicates += [
                f"{quote(fold_col)} <> {fold}" for fold in range(self["foldCount"])
            ]
        counts = F.expr(
            array_expr(
                f"array(count_if({predicate}), count_if({predicate} AND {quote(label_col)} = 1))"
                for predicate in predicates
            )
        ).alias("counts")
        priors = [
            positives / total if total else 0.0
            for total, positives in dataset.agg(counts).first()[0]
        ]
        levels = (
            melt_by_position(
                dataset,
                self["inputCols"],
                [label_col, fold_col] if fold_col else [label_col],
                "string",
            )
            .groupBy("position", "value")
            .agg(counts)
        )
        rate = "try_divide(level[1], level[0])"
        scaled_variance = "level[0] * overall * (1 - overall)"
        weight = (
            f"try_divide({scaled_variance}, {scaled_variance} + {rate} * (1 - {rate}))"
        )
        smoothed_rate = (
            f"coalesce({weight} * {rate} + (1 - {weight}) * overall, overall)"
        )
        code_table = levels.selectExpr(
            "position",
            "value",
            "counts[0][0] AS copies",
            f"zip_with(counts, {literal(priors)}, (level, overall) -> {smoothed_rate}) AS codes",
        )
        return self._model(code_table, priors, fold_col)


class _CodeTableWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        if self.stage.code_table is not None:
            self.stage.code_table.write.parquet(join_path(path, "codes"))


class _CodeTableReader(DefaultParamsReader):
    def load(self, path: str) -> LevelCodeModel:
        model = super().load(path)
        if model["joinedCols"]:
            model.code_table = self.sparkSession.read.parquet(join_path(path, "codes"))
        return model
