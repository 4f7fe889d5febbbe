"""DuckDB reference SQL for the queries in `features`."""

from riskloom.plans.inputs_sql import (
    INTAKE,
    LABELLED_SCREENINGS,
    unpivot_fields_sql,
    trim_sql,
)
from riskloom.schema import FIELDS, NUMERIC_FIELDS, TEXT_FIELDS


def _fit_features_sql(values: str) -> str:
    """Build the CTEs that fit ``features`` on rows in the format produced by `unpivot_fields_sql`."""
    return f"""
    training AS MATERIALIZED (FROM {values}),
    numbers AS (
        SELECT field_no, field_name, count(number) AS present_rows, median, avg(coalesce(number, median)) AS mean,
            stddev_pop(coalesce(number, median)) AS std, if(std = 0, 1, std) AS spread
        FROM (SELECT *, median(number) OVER (PARTITION BY field_no) AS median FROM training)
        WHERE median IS NOT NULL GROUP BY field_no, field_name, median
    ),
    categories AS (
        SELECT field_no, field_name, word AS category, count(*) AS row_count,
            (row_number() OVER (PARTITION BY field_no ORDER BY word) - 1)::INT AS category_no,
            row_number() OVER (PARTITION BY field_no ORDER BY count(*) DESC, word) = 1 AS is_mode,
            if(count(*) OVER (PARTITION BY field_no) = 2 AND category_no = 0, NULL,
                'cat__' || field_name || '_' || word) AS feature_name
        FROM training WHERE word IS NOT NULL GROUP BY field_no, field_name, word
    ),
    features AS (
        SELECT * EXCLUDE (field_no),
            (row_number() OVER (ORDER BY category IS NOT NULL, field_no, category) - 1)::INT AS feature_no
        FROM (
            SELECT *, 'num__' || field_name AS feature_name FROM numbers
            UNION ALL BY NAME FROM categories WHERE feature_name IS NOT NULL
        )
    )"""


_FITTED = _fit_features_sql(unpivot_fields_sql(LABELLED_SCREENINGS))
_VALUE = "if(category IS NULL, (coalesce(number, median) - mean) / spread, coalesce(word = category, is_mode)::INT)"

_RANKING = f"""
    ranked_values AS (
        SELECT feature_no, feature_name, label, count(*) OVER one AS n, count(DISTINCT {_VALUE}) OVER one AS kinds,
            rank() OVER (one ORDER BY {_VALUE}) - 1 AS smaller
        FROM training JOIN features USING (field_name) WINDOW one AS (PARTITION BY feature_no)
    ),
    pairs AS (
        SELECT feature_no, feature_name, n, label, bin, count(*) AS c,
            sum(count(*)) OVER (PARTITION BY feature_no, bin) AS bin_rows,
            sum(count(*)) OVER (PARTITION BY feature_no, label) AS label_rows
        FROM (SELECT *, if(kinds <= 32, smaller, 32 * smaller // n) AS bin FROM ranked_values)
        GROUP BY feature_no, feature_name, n, label, bin
    ),
    ranking AS (
        SELECT feature_name, round(sum(c / n * ln(c * n / (bin_rows * label_rows))), 9) AS selection_score,
            row_number() OVER (ORDER BY selection_score DESC, feature_no)::INT AS score_rank,
            score_rank <= 8 AS selected
        FROM pairs GROUP BY feature_no, feature_name
    )"""

NUMERIC_FEATURE_STATS = f"""
WITH {_FITTED}
SELECT field_name, coalesce(present_rows, 0) AS present_rows, median, mean, std, spread
FROM (SELECT unnest({list(NUMERIC_FIELDS)}) AS field_name) LEFT JOIN numbers USING (field_name)
"""

CATEGORY_DICTIONARY = f"""
WITH {_FITTED} SELECT field_name, category, category_no, row_count, is_mode, feature_name FROM categories
"""

_FILLS = {
    name: f"SELECT median FROM numbers WHERE field_name = '{name}'"
    for name in NUMERIC_FIELDS
} | {
    name: f"SELECT category FROM categories WHERE is_mode AND field_name = '{name}'"
    for name in TEXT_FIELDS
}

IMPUTE_MISSING_VALUES = f"""
WITH {_FITTED}
SELECT record_id, {", ".join(f"coalesce(records.{name}, ({_FILLS[name]})) AS {name}" for name in FIELDS)},
    {" + ".join(f"(records.{name} IS NULL)::INT" for name in FIELDS)} AS missing_fields
FROM {INTAKE} AS records
"""

FEATURE_MATRIX = f"""
WITH {_FITTED}
SELECT record_id, coalesce(list({_VALUE} ORDER BY feature_no) FILTER (feature_no IS NOT NULL), []) AS features
FROM {unpivot_fields_sql(INTAKE)} LEFT JOIN features USING (field_name) GROUP BY record_id
"""

MUTUAL_INFORMATION_RANKING = f"WITH {_FITTED}, {_RANKING} SELECT * FROM ranking"

SELECTED_FEATURE_MATRIX = f"""
WITH {_FITTED}, {_RANKING}, kept AS (FROM features JOIN ranking USING (feature_name) WHERE selected)
SELECT record_id, coalesce(list(feature_name ORDER BY feature_no) FILTER (selected), []) AS feature_names,
    coalesce(list({_VALUE} ORDER BY feature_no) FILTER (selected), []) AS features
FROM {unpivot_fields_sql(INTAKE)} LEFT JOIN kept USING (field_name) GROUP BY record_id
"""

INTAKE_FEATURE_SHIFT = f"""
WITH {_FITTED}
SELECT date_trunc('month', received_at)::DATE AS month_start, field_name, count(*) AS row_count,
    count(*) - count(number) AS filled_rows, avg({_VALUE}) AS scaled_mean, stddev_pop({_VALUE}) AS scaled_std
FROM {unpivot_fields_sql(INTAKE)} LEFT JOIN features USING (field_name) WHERE field_name IN {NUMERIC_FIELDS} GROUP BY ALL
"""

_LINE_ITEM_VALUES = f"""(
    SELECT field_no, field_name, if(isfinite(number), number, NULL) AS number, nullif({trim_sql("word")}, '') AS word
    FROM (
        SELECT unnest(range(6)) AS field_no,
            unnest(['l_quantity', 'l_returnflag', 'l_extendedprice', 'l_linestatus', 'l_discount', 'l_tax'])
            AS field_name,
            unnest([l_quantity, NULL, l_extendedprice, NULL, l_discount, l_tax]) AS number,
            unnest([NULL, l_returnflag, NULL, l_linestatus, NULL, NULL]) AS word
        FROM lineitem
    )
)"""

PREPROCESS_ANY_TABLE = f"""
WITH {_fit_features_sql(_LINE_ITEM_VALUES)}
SELECT feature_name, feature_no, min({_VALUE}) AS min_value, max({_VALUE}) AS max_value,
    sum(pow({_VALUE}, 2)) AS square_sum
FROM training JOIN features USING (field_name) GROUP BY ALL
"""
