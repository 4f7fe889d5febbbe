"""Map predicted probabilities to patient-facing labels, risk tiers and notes."""

from riskloom.functions.sql import literal, lookup
from riskloom.schema import CLASS_NAMES

DECISION_THRESHOLD = 0.5

# Minimum probability for each risk tier.
TIER_THRESHOLDS = {"high": 0.7, "watch": DECISION_THRESHOLD, "low": 0.0}

TIER_NOTES = {
    "high": "The risk looks high; confirm it with a blood glucose test and see a doctor.",
    "watch": "The result is near the decision boundary and deserves attention, but it is not a diagnosis.",
    "low": "The risk looks low, but this result does not replace a medical examination.",
}


def is_probability(value: str) -> str:
    """Check whether a value is in [0, 1]; false for NaN."""
    return f"({value} >= 0 AND {value} <= 1)"


def predicted_label(probability: str) -> str:
    """Return 1 if the probability is at or above the decision threshold, otherwise 0."""
    return f"CAST({probability} >= {literal(DECISION_THRESHOLD)} AS int)"


def class_name(label: str) -> str:
    """Map label 1 to ``positive`` and 0 to ``negative``."""
    return lookup(label, dict(enumerate(CLASS_NAMES)))


def risk_tier(probability: str) -> str:
    """Map a probability to ``high``, ``watch`` or ``low``. The probability must be unrounded."""
    return _case_by_tier(probability, {tier: tier for tier in TIER_THRESHOLDS})


def risk_note(probability: str) -> str:
    """Return the explanatory note for the probability's risk tier."""
    return _case_by_tier(probability, TIER_NOTES)


def display_probability(probability: str) -> str:
    """Round the probability to four decimal places, half to even."""
    return f"rint({probability} * 1e4D) / 1e4D"


def risk_columns(probability: str = "probability", *, note: bool = True) -> list[str]:
    """Return expressions for ``risk_label``, ``positive_probability`` and, if `note` is true, ``risk_note``."""
    columns = [
        f"{risk_tier(probability)} AS risk_label",
        f"{display_probability(probability)} AS positive_probability",
    ]
    return [*columns, f"{risk_note(probability)} AS risk_note"] if note else columns


def _case_by_tier(probability: str, text_by_tier: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {probability} >= {literal(threshold)} THEN {literal(text_by_tier[tier])}"
        for tier, threshold in TIER_THRESHOLDS.items()
    )
    return f"CASE {cases} END"
