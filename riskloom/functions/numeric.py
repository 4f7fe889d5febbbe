"""Mathematical functions that Spark SQL lacks."""

from collections.abc import Sequence


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability, saturating at 0 or 1 for extreme values."""
    return f"1D / (1D + exp(-({log_odds})))"


def codegen_safe_sum(terms: Sequence[str]) -> str:
    """Sum hundreds of expressions in a form that the JVM can JIT-compile.

    Whole-stage code generation puts a projection into one method, and methods over 8 KB are always
    interpreted, which is several times slower. A lambda function, here one that adds 0, excludes the
    projection from whole-stage codegen, so Spark splits the generated code into small methods.
    """

    def pairwise_sum(exprs: Sequence[str]) -> str:
        mid = len(exprs) // 2
        return (
            f"({pairwise_sum(exprs[:mid])} + {pairwise_sum(exprs[mid:])})"
            if mid
            else exprs[0]
        )

    return f"{pairwise_sum(terms)} + aggregate(array(0D), 0D, (total, zero) -> total + zero)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def digamma(x: str) -> str:
    """Approximate digamma for x >= 1 to within 1e-7, using three recurrence steps and Stirling's series."""
    y = f"({x} + 3D)"
    series = f"ln({y}) - 0.5D / {y} - pow({y}, -2) / 12 + pow({y}, -4) / 120 - pow({y}, -6) / 252"
    return f"({series} - 1D / ({x}) - 1D / ({x} + 1D) - 1D / ({x} + 2D))"


def mutual_information_term(
    bin_count: str, bin_positives: str, total_count: str, total_positives: str
) -> str:
    """Return one bin's contribution, in nats, to the mutual information between a feature and a binary label."""

    def class_term(joint_count: str, class_count: str) -> str:
        lift = f"double({joint_count}) * {total_count} / (double({bin_count}) * ({class_count}))"
        return (
            f"IF({joint_count} > 0, ({joint_count}) / {total_count} * ln({lift}), 0D)"
        )

    negative_term = class_term(
        f"({bin_count}) - ({bin_positives})", f"{total_count} - {total_positives}"
    )
    return f"({class_term(bin_positives, total_positives)} + {negative_term})"
