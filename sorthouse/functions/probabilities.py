"""Column expressions over arrays of class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clip probabilities this far from 0 and 1 so a confident misclassification has a finite loss.
PROBABILITY_MARGIN = 1e-7


def is_valid(probabilities: Column) -> Column:
    """Return true if the array is non-empty with all values in [0, 1]; otherwise false or null."""
    # For an absent value, array_contains is null iff the array contains a null. NaN sorts last.
    has_no_nulls = ~F.array_contains(probabilities, -1.0)
    return (
        has_no_nulls
        & (F.array_min(probabilities) >= 0)
        & (F.array_max(probabilities) <= 1)
    )


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def log_loss(probability: Column) -> Column:
    """Compute log loss from the clipped true-class probability, treating null as zero."""
    lower_clipped = F.greatest(probability.cast("double"), F.lit(PROBABILITY_MARGIN))
    return -F.log(F.least(lower_clipped, F.lit(1 - PROBABILITY_MARGIN)))


def argsort_descending(probabilities: Column) -> Column:
    """Return class indices by descending probability, breaking ties by lower index."""
    entries = F.transform(
        probabilities, lambda p, i: F.struct((-p).alias("key"), i.alias("index"))
    )
    return F.sort_array(entries)["index"]


def class_name(class_names: Column, index: Column) -> Column:
    """Look up a class name by index, falling back to the index as a string."""
    return F.coalesce(F.get(class_names, index), index.cast("string"))


def format_percent(probability: Column) -> Column:
    """Format as a percentage rounded half up to one decimal place: 0.0625 gives ``6.3%``."""
    tenths = F.floor(probability.cast("double") * 1000 + 0.5)
    return F.concat((tenths / 10).cast("string"), F.lit("%"))
