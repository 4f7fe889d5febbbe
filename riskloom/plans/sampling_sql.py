"""DuckDB reference SQL for the class weights in `sampling`. Randomized queries are tested by their invariants."""

from riskloom.plans.inputs_sql import LABELLED_SCREENINGS

BALANCED_CLASS_WEIGHTS = f"""
SELECT record_id, label, count(*) OVER (PARTITION BY label) AS class_rows,
    count(*) OVER () / (count(DISTINCT label) OVER () * class_rows) AS weight
FROM {LABELLED_SCREENINGS}
"""
