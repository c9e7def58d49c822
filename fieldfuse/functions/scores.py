"""Expressions over an array column that holds one logit or probability per class. Columns are passed by name.

The number of classes is known when a query is built, so sums over classes are unrolled.
Unlike higher-order array functions, the unrolled expressions support whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr

LABEL_SMOOTHING = 0.1
RISK_LOSS_WEIGHT = 0.1


def repeat_sql_per_class(template: str, n_classes: int, separator: str = ", ") -> str:
    """Build SQL that repeats `template` with `{code}` set to each class code."""
    return separator.join(template.format(code=code) for code in range(n_classes))


def are_valid_logits(logits: str, n_classes: int) -> Column:
    """Check that the array holds exactly one finite number per class."""
    # array_contains returns null instead of false if the array has a null element, and NaN is larger than infinity.
    return expr(f"""
        size({logits}) = {n_classes}
        AND array_contains({logits}, float('-inf')) <=> false
        AND array_max({logits}) < float('inf')""")


def predicted_class(scores: str) -> Column:
    """Return the zero-based argmax of the scores, breaking ties by lowest index."""
    return expr(f"int(array_position({scores}, array_max({scores})) - 1)")


def ranked_classes(logits: str, n_classes: int) -> Column:
    """Return the class codes sorted by descending logit, breaking ties by highest code."""
    entries = repeat_sql_per_class(
        f"struct(get({logits}, {{code}}) AS logit, {{code}} AS code)", n_classes
    )
    return expr(f"sort_array(array({entries}), false).code")


def is_in_top_k(logits: str, code: str, n_classes: int, k: int) -> Column:
    return array_position(ranked_classes(logits, n_classes), col(code)) <= k


def softmax_weights(logits: str, n_classes: int) -> Column:
    """Return an array of unnormalised softmax weights, scaled so that the maximum is 1."""
    return expr(
        f"array({repeat_sql_per_class(f'exp({_shifted_logit_sql(logits)})', n_classes)})"
    )


def class_loss(logits: str, y_true: str, n_classes: int) -> Column:
    """Compute the cross-entropy loss with a label smoothing factor of `LABEL_SMOOTHING`."""
    exp_sum = repeat_sql_per_class(
        f"exp({_shifted_logit_sql(logits)})", n_classes, " + "
    )
    logit_sum = repeat_sql_per_class(_shifted_logit_sql(logits), n_classes, " + ")
    return expr(f"""
        ln({exp_sum})
        - {1 - LABEL_SMOOTHING}D * {_shifted_logit_sql(logits, y_true)}
        - {LABEL_SMOOTHING}D * ({logit_sum}) / {n_classes}""")


def _shifted_logit_sql(logits: str, code: str = "{code}") -> str:
    """Build SQL for a logit minus the maximum logit, which prevents overflow in `exp`."""
    return f"(get({logits}, {code}) - double(array_max({logits})))"
