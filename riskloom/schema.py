"""Screening record schema: fields, file headers and entry form constraints."""

from typing import NamedTuple

FIELDS = (
    "gender",
    "age",
    "hypertension",
    "heart_disease",
    "smoking_history",
    "bmi",
    "hba1c_level",
    "blood_glucose_level",
)
TEXT_FIELDS = ("gender", "smoking_history")
FLAG_FIELDS = ("hypertension", "heart_disease")
NUMERIC_FIELDS = tuple(field for field in FIELDS if field not in TEXT_FIELDS)
MEASUREMENT_FIELDS = tuple(
    field for field in NUMERIC_FIELDS if field not in FLAG_FIELDS
)
TARGET = "diabetes"
TRAINING_COLUMNS = (*FIELDS, TARGET)

# Maps each column name to its header in CSV files and workbooks.
FILE_HEADERS = {column: column for column in TRAINING_COLUMNS} | {
    "hba1c_level": "HbA1c_level"
}

# Maps raw target values to class labels.
LABELS = {"1": 1, "Positive": 1, "0": 0, "Negative": 0}

# Names of class 0 and class 1.
CLASS_NAMES = ("negative", "positive")

BYTE_ORDER_MARK = "\ufeff"

# Cell values treated as missing in input files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


class Target(NamedTuple):
    """The target column, with optional positive and negative values that extend the default `LABELS`."""

    column: str = TARGET
    positive_label: str | None = None
    negative_label: str | None = None

    @property
    def labels(self) -> dict[str, int]:
        """Mapping of default and custom target values to class labels."""
        custom_labels = {self.negative_label: 0, self.positive_label: 1}
        return LABELS | {
            value: label for value, label in custom_labels.items() if value is not None
        }


DIABETES_TARGET = Target()

# Visit identifiers and timestamps. These are never used as model features.
VISIT_COLUMNS = ("record_id", "patient_id", "clinic_id", "screened_at", "received_at")


class NumericRange(NamedTuple):
    """Bounds and step size for a numeric input on the entry form."""

    low: float
    high: float
    step: float


# Allowed ranges for the entry form's numeric inputs.
FORM_RANGES = {
    "age": NumericRange(0.0, 120.0, 1.0),
    "bmi": NumericRange(10.0, 80.0, 0.1),
    "hba1c_level": NumericRange(3.0, 12.0, 0.1),
    "blood_glucose_level": NumericRange(50.0, 400.0, 1.0),
}

# Allowed codes and their display labels for the entry form's categorical inputs.
FORM_CHOICES = {
    "gender": {"Female": "女", "Male": "男", "Other": "其他"},
    "hypertension": {"0": "否", "1": "是"},
    "heart_disease": {"0": "否", "1": "是"},
    "smoking_history": {
        "No Info": "未知",
        "never": "从不吸烟",
        "former": "曾经吸烟",
        "current": "当前吸烟",
        "not current": "目前不吸烟",
        "ever": "曾有吸烟史",
    },
}

# Default values for the entry form.
FORM_DEFAULTS = {
    "gender": "Female",
    "age": "45",
    "hypertension": "0",
    "heart_disease": "0",
    "smoking_history": "No Info",
    "bmi": "24.0",
    "hba1c_level": "5.7",
    "blood_glucose_level": "120",
}

_VISIT_SCHEMA = (
    "record_id bigint, patient_id bigint, clinic_id bigint, screened_at timestamp_ntz, "
    "received_at timestamp_ntz, gender string, age double, hypertension int, heart_disease int, "
    "smoking_history string, bmi double, hba1c_level double, blood_glucose_level int, diabetes string"
)

# Explicit schemas for streaming sources and model store tables.
TABLE_SCHEMAS = {
    "screenings": f"{_VISIT_SCHEMA}, remark string",
    "intake_records": f"{_VISIT_SCHEMA}, legacy_class string, remark string",
    "form_posts": (
        "post_id bigint, clinic_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, "
        + ", ".join(f"{field} string" for field in FIELDS)
    ),
    "uploads": (
        "upload_id bigint, clinic_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
        "file_name string, file_bytes binary"
    ),
    "past_scores": (
        "score_id bigint, scorer string, split_name string, record_id bigint, "
        "scored_at timestamp_ntz, true_label int, probability double"
    ),
    "saved_models": "model_name string, model_family string, intercept double, saved_at timestamp_ntz",
    "model_inputs": (
        "model_name string, slot int, field_name string, category string, "
        "fill_value double, center double, spread double, weight double"
    ),
    "model_columns": "model_name string, fields array<string>, target string",
    "model_trees": (
        "model_name string, tree_no int, node_no int, slot int, threshold double, "
        "left_node int, right_node int, leaf_value double"
    ),
    "int8_artifacts": "artifact_name string, model_name string, artifact_json string",
}
