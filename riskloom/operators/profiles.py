"""Compute all preprocessing statistics from a single scan of the training data.

The scan builds a table of value counts per field. Exact medians, scales, modes, category lists,
feature selection scores and tree bins are derived from it, for the full training set and every
cross-validation fold at once. Partial aggregation collapses frequent values before the shuffle,
and high-cardinality fields stay distributed.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row

from riskloom.errors import InputError
from riskloom.frames import aggregate
from riskloom.functions.sql import literals, quoted, explode_rows
from riskloom.model import Feature
from riskloom.operators.cleaning import is_numeric
from riskloom.operators.ordering import number_rows, range_edges, running_totals
from riskloom.workspace import checkpoint

# Sentinel `held_out` value for a fit on the full training set.
NO_FOLD = -1

FIELD_KEY = ("held_out", "field_no")
MAX_VECTOR_LENGTH = 100_000

# Up to this many distinct values, sorting in one task per field is faster than range partitioning.
_ONE_TASK_VALUES = 100_000


class ValueProfile:
    """Value counts of cleaned rows, which have an optional ``label`` and, if `folds` is given, a ``fold``.

    Count and statistics tables have a ``held_out`` column: the excluded fold, or `NO_FOLD`.
    """

    def __init__(self, rows: DataFrame, fields: Sequence[str], folds: int = 0):
        self.fields = tuple(fields)
        self.numeric = tuple(is_numeric(rows, field) for field in fields)
        self.scopes = (NO_FOLD, *range(folds))
        self.field_name = f"get(array({literals(fields)}), field_no)"
        self._is_numeric = f"get(array({', '.join(map(str, self.numeric))}), field_no)"
        self.counts = checkpoint(self._count_values(rows))

    def numeric_stats(self) -> DataFrame:
        """Compute each numeric field's exact median, and its mean and standard deviation after median imputation."""
        numeric_df = self.counts.filter(self._is_numeric).selectExpr(
            "*", "IF(number IS NULL, 0, rows) AS present", "rows * number AS mass"
        )
        ranked_df = running_totals(
            numeric_df, FIELD_KEY, "number", ["present", "mass"], self.edges
        )

        def value_at_rank(rank: str) -> str:
            return f"max(IF(present_before <= {rank}, number, NULL))"

        agg_exprs = {
            "all_rows": "sum(rows)",
            "all_positives": "sum(positives)",
            "present_rows": "sum(present)",
            "distinct_values": "count(number)",
            "median": f"{value_at_rank('(present_total - 1) div 2')} / 2 + {value_at_rank('present_total div 2')} / 2",
            "present_mean": "max(try_divide(mass_total, present_total))",
            "squares": "sum(rows * pow(number - try_divide(mass_total, present_total), 2))",
        }
        non_null_ratio = "(present_rows / all_rows)"
        mean_offset = "(present_mean - median)"
        variance = f"squares / all_rows + {non_null_ratio} * (1 - {non_null_ratio}) * {mean_offset} * {mean_offset}"
        return aggregate(ranked_df, FIELD_KEY, agg_exprs).selectExpr(
            "*",
            f"IF(distinct_values = 1, median, median + {non_null_ratio} * {mean_offset}) AS mean",
            f"IF(distinct_values = 1, 0D, sqrt({variance})) AS std",
            "IF(std = 0, 1D, std) AS spread",
        )

    def text_stats(self) -> DataFrame:
        """Compute each text field's cardinality, first category in sort order, and mode (ties broken by sort order)."""
        agg_exprs = {
            "all_rows": "sum(rows)",
            "all_positives": "sum(positives)",
            "distinct_values": "count(category)",
            "first_category": "min(category)",
            "mode": "min(IF(category IS NULL, NULL, struct(-rows, category))).category",
        }
        return aggregate(
            self.counts.filter(f"NOT {self._is_numeric}"), FIELD_KEY, agg_exprs
        )

    @cached_property
    def stats(self) -> dict[tuple[int, int], Row]:
        """`numeric_stats` and `text_stats` keyed by ``(held_out, field_no)``. Scopes with no rows are omitted."""
        stats_df = self.numeric_stats().unionByName(
            self.text_stats(), allowMissingColumns=True
        )
        return {(row.held_out, row.field_no): row for row in stats_df.collect()}

    def stat(self, name: str, sql_type: str) -> str:
        """Return SQL that looks up a statistic in `stats` by a row's ``held_out`` and ``field_no``."""
        stat_rows = (
            self.stats.get((scope, i))
            for scope in self.scopes
            for i in range(len(self.fields))
        )
        array_expr = f"CAST(array({literals(row and row[name] for row in stat_rows)}) AS array<{sql_type}>)"
        return f"get({array_expr}, (held_out + 1) * {len(self.fields)} + field_no)"

    def class_sizes(self, held_out: int = NO_FOLD) -> tuple[int, int]:
        """Return the row counts for label 0 and label 1."""
        row = self.stats.get((held_out, 0))
        return (row.all_rows - row.all_positives, row.all_positives) if row else (0, 0)

    def filled_numbers(self) -> DataFrame:
        """Counts of each ``number`` once missing values have taken the median."""
        return self._filled(self._is_numeric, "number", self.stat("median", "double"))

    def ranked_numbers(self) -> DataFrame:
        """Return `filled_numbers` with running totals of ``rows``, ``positives`` and distinct ``values``."""
        numeric_df = self.filled_numbers().selectExpr("*", "1 AS values")
        return running_totals(
            numeric_df, FIELD_KEY, "number", ["rows", "positives", "values"], self.edges
        )

    def encoded_categories(self) -> DataFrame:
        """Counts of each ``category`` that yields a feature, once missing values have taken the mode."""
        imputed_df = self._filled(
            f"NOT {self._is_numeric}", "category", self.stat("mode", "string")
        )
        return imputed_df.filter(self._yields_feature())

    def feature_name(self) -> str:
        """Return SQL that builds the feature name from a row's ``field_no`` and ``category``."""
        return f"coalesce('cat__' || {self.field_name} || '_' || category, 'num__' || {self.field_name})"

    def category_dictionary(self) -> DataFrame:
        """Return every category in the full training set, indexed in code point order within its field."""
        categories_df = self.counts.filter(
            f"held_out = {NO_FOLD} AND category IS NOT NULL"
        )
        return number_rows(
            categories_df, ["field_no"], ["category"], "place"
        ).selectExpr(
            f"{self.field_name} AS field_name",
            "category",
            "CAST(place - 1 AS int) AS category_no",
            "rows AS row_count",
            f"category = {self.stat('mode', 'string')} AS is_mode",
            f"IF({self._yields_feature()}, {self.feature_name()}, NULL) AS feature_name",
        )

    def feature(
        self, field_no: int, category: str | None = None, held_out: int = NO_FOLD
    ) -> Feature:
        """Return the fitted feature for a numeric field or for one category of a text field."""
        field = self.fields[field_no]
        stats = self.stats[held_out, field_no]
        if category is None:
            return Feature(field, None, stats.median, stats.mean, stats.spread)
        return Feature(field, category, float(category == stats.mode))

    def numeric_features(self, held_out: int = NO_FOLD) -> dict[str, Feature]:
        """Return the fitted numeric features in field order, skipping all-null fields."""
        return {
            self.fields[field_no]: self.feature(field_no, held_out=held_out)
            for (scope, field_no), stats in sorted(self.stats.items())
            if scope == held_out and stats.median is not None
        }

    @cached_property
    def all_features(self) -> tuple[Feature, ...]:
        """All features of the full training set, in order: numeric fields, then each field's categories.

        A dense vector stores every feature in every row, so the number of categories is limited. Feature
        selection does not need this list and supports any cardinality.
        """
        text_stats = (
            row
            for (scope, i), row in self.stats.items()
            if scope == NO_FOLD and not self.numeric[i]
        )
        if (
            num_categories := sum(row.distinct_values for row in text_stats)
        ) > MAX_VECTOR_LENGTH:
            raise InputError(
                f"{num_categories} categories are too many for a dense vector; select features instead"
            )
        categories_df = (
            self.encoded_categories()
            .filter(f"held_out = {NO_FOLD}")
            .select("field_no", "category")
        )
        one_hot_features = (
            self.feature(field_no, category)
            for field_no, category in sorted(categories_df.collect())
        )
        return (*self.numeric_features().values(), *one_hot_features)

    @cached_property
    def edges(self) -> list[float]:
        """Range partition boundaries for running totals; empty when there are few distinct values."""
        return (
            range_edges(self.counts, "number")
            if self.counts.count() > _ONE_TASK_VALUES
            else []
        )

    def _yields_feature(self) -> str:
        """Return a SQL predicate that drops the redundant first category of a binary field."""
        is_binary = f"{self.stat('distinct_values', 'bigint')} = 2"
        return (
            f"NOT ({is_binary} AND category = {self.stat('first_category', 'string')})"
        )

    def _filled(self, fields: str, column: str, fill_expr: str) -> DataFrame:
        imputed_df = self.counts.filter(fields).selectExpr(
            *FIELD_KEY,
            f"coalesce({column}, {fill_expr}) AS {column}",
            "rows",
            "positives",
        )
        agg_exprs = {"rows": "sum(rows)", "positives": "sum(positives)"}
        return aggregate(
            imputed_df.filter(f"{column} IS NOT NULL"), [*FIELD_KEY, column], agg_exprs
        )

    def _count_values(self, rows: DataFrame) -> DataFrame:
        unpivot_expr = explode_rows(
            {
                "field_no": str(field_no),
                "number": f"double({quoted(field) if numeric else 'NULL'})",
                "category": f"string({'NULL' if numeric else quoted(field)})",
            }
            for field_no, (field, numeric) in enumerate(
                zip(self.fields, self.numeric, strict=True)
            )
        )
        label_expr = "label" if "label" in rows.columns else "0 AS label"
        fold_expr = "fold" if len(self.scopes) > 1 else "0 AS fold"
        agg_exprs = {}
        for i, scope in enumerate(self.scopes):
            agg_exprs[f"rows_{i}"] = f"count_if(fold != {scope})"
            agg_exprs[f"positives_{i}"] = f"count_if(fold != {scope} AND label = 1)"
        group_cols = ["field_no", "number", "category"]
        per_scope_expr = explode_rows(
            {"held_out": str(scope), "rows": f"rows_{i}", "positives": f"positives_{i}"}
            for i, scope in enumerate(self.scopes)
        )
        counts_df = aggregate(
            rows.selectExpr(label_expr, fold_expr, unpivot_expr), group_cols, agg_exprs
        )
        return counts_df.selectExpr(*group_cols, per_scope_expr).filter("rows > 0")
