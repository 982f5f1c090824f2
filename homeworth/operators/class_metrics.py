"""Classification metrics, computed for any number of groups (runs, models, folds) at once.

Rows with a null actual or predicted class are excluded. Every report first counts rows per group
and class pair. Spark aggregates these counts map-side, so a very large group causes no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, try_divide, when

from homeworth.functions import sql


@dataclass(frozen=True)
class ClassPredictions:
    """Rows with ``actual`` and ``predicted`` integer classes, evaluated per ``by`` group."""

    rows: DataFrame
    actual: str
    predicted: str
    by: Sequence[str] = ()

    def accuracy(self) -> DataFrame:
        """Return ``accuracy`` and the total, correct, too-low and too-high prediction counts."""
        return (
            self._known()
            .groupBy(*self.by)
            .agg(
                expr("count(*) AS n_rows"),
                expr("count_if(_predicted = _actual) AS n_correct"),
                expr("count_if(_predicted < _actual) AS n_too_low"),
                expr("count_if(_predicted > _actual) AS n_too_high"),
                expr(
                    "try_divide(count_if(_predicted = _actual), count(*)) AS accuracy"
                ),
            )
        )

    def compare_models(self, model_col: str) -> DataFrame:
        """Rank ``model_col``, one of the ``by`` columns, by accuracy, partitioned by the rest."""
        window = Window.partitionBy(*[name for name in self.by if name != model_col])
        rank = F.rank().over(window.orderBy(desc("accuracy"))).alias("accuracy_rank")
        return self.accuracy().select(*self.by, "n_rows", "n_correct", "accuracy", rank)

    def confusion_matrix(self, labels: Sequence[int] | None = None) -> DataFrame:
        """Return ``n_rows`` for every pair of labels, including pairs with a zero count.

        ``labels`` defaults to those seen in each group. If given, other labels are filtered out.
        """
        counts_df = self._cells()
        if labels is None:
            label_array = expr(
                "array_union(collect_set(_actual), collect_set(_predicted))"
            )
        else:
            counts_df = counts_df.where(
                col("_actual").isin(*labels) & col("_predicted").isin(*labels)
            )
            label_array = lit(list(labels))
        zero_counts_df = (
            counts_df.groupBy(*self.by)
            .agg(label_array.alias("labels"))
            .withColumn("_actual", explode("labels"))
            .withColumns({"_predicted": explode("labels"), "n_rows": lit(0)})
            .drop("labels")
        )
        grouped = counts_df.unionByName(zero_counts_df).groupBy(
            *self.by, "_actual", "_predicted"
        )
        renames = {"_actual": self.actual, "_predicted": self.predicted}
        return grouped.agg(expr("sum(n_rows) AS n_rows")).withColumnsRenamed(renames)

    def confusion_summary(self, labels: Sequence[int]) -> DataFrame:
        """Return the confusion matrix with per-class ``support`` and per-group ``accuracy``."""
        window = Window.partitionBy(*self.by)
        n_rows = col("n_rows")
        n_correct = when(col(self.actual) == col(self.predicted), n_rows).otherwise(0)
        return self.confusion_matrix(labels).withColumns(
            {
                "accuracy": try_divide(
                    F.sum(n_correct).over(window), F.sum(n_rows).over(window)
                ),
                "support": F.sum(n_rows).over(
                    Window.partitionBy(*self.by, self.actual)
                ),
            }
        )

    def classification_report(self) -> DataFrame:
        """Return per-label precision, recall, F1 and support, plus accuracy and averages.

        Each label is expanded into four weighted rows (label, macro average, weighted average and
        accuracy), so one more aggregation produces every report line. 0/0 is treated as 0.
        """
        label_counts_df = self._cells().selectExpr(
            *self.by,
            "stack(2, _actual, n_rows, 0L, if(_actual = _predicted, n_rows, 0L), "
            "_predicted, 0L, n_rows, 0L) AS (label, n_actual, n_predicted, n_correct)",
        )
        label_metrics_df = label_counts_df.groupBy(*self.by, "label").agg(
            expr("sum(n_actual) AS support"),
            expr(
                "coalesce(try_divide(sum(n_correct), sum(n_predicted)), 0) AS precision"
            ),
            expr("coalesce(try_divide(sum(n_correct), sum(n_actual)), 0) AS recall"),
            expr("2 * sum(n_correct) / sum(n_actual + n_predicted) AS f1"),
        )
        weighted_df = label_metrics_df.selectExpr(
            *self.by,
            "support",
            """stack(4,
                string(label), 1L, precision, recall, f1,
                'macro_avg', 1L, precision, recall, f1,
                'weighted_avg', support, precision, recall, f1,
                'accuracy', support, recall, recall, recall
            ) AS (report_line, weight, precision, recall, f1)""",
        )
        weighted_means = [
            expr(f"sum(weight * {metric}) / sum(weight) AS {metric}_score")
            for metric in ("precision", "recall", "f1")
        ]
        grouped = weighted_df.groupBy(*self.by, "report_line")
        return grouped.agg(*weighted_means, expr("sum(support) AS support"))

    def compare_model_pairs(self, model_col: str, item_col: str) -> DataFrame:
        """Compare each pair of models in a group on the items that both predicted.

        Items with identical outcomes are aggregated before pairs are generated, so pairing adds
        no per-item cost. Each model must have at most one row per item.
        """
        outcome = f"struct({sql.quoted(model_col)} AS model, _predicted, _predicted = _actual AS hit)"
        outcome_counts_df = (
            self._known()
            .groupBy(*self.by, item_col)
            .agg(expr(f"array_sort(collect_set({outcome})) AS outcomes"))
            .groupBy(*self.by, "outcomes")
            .agg(expr("count(*) AS n_items"))
        )
        pairs_df = outcome_counts_df.selectExpr(
            "*", "explode(outcomes) AS a"
        ).selectExpr(
            "*", "explode(filter(outcomes, other -> other.model > a.model)) AS b"
        )
        conditions = {
            "n_shared": "true",
            "both_right": "a.hit AND b.hit",
            "only_a_right": "a.hit AND NOT b.hit",
            "only_b_right": "b.hit AND NOT a.hit",
            "both_wrong": "NOT a.hit AND NOT b.hit",
            "n_agree": "a._predicted = b._predicted",
        }
        aggs = [
            expr(f"sum(if({cond}, n_items, 0)) AS {name}")
            for name, cond in conditions.items()
        ]
        pair_cols = (expr("a.model AS model_a"), expr("b.model AS model_b"))
        return pairs_df.groupBy(*self.by, *pair_cols).agg(*aggs)

    def _known(self) -> DataFrame:
        actual = sql.quoted(self.actual)
        predicted = sql.quoted(self.predicted)
        df = self.rows.selectExpr(
            "*", f"{actual} AS _actual", f"{predicted} AS _predicted"
        )
        return df.where("_actual IS NOT NULL AND _predicted IS NOT NULL")

    def _cells(self) -> DataFrame:
        grouped = self._known().groupBy(*self.by, "_actual", "_predicted")
        return grouped.agg(expr("count(*) AS n_rows"))
