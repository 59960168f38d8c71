"""Column expressions that derive predictions from per-class scores and label votes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from desktriage.functions.vectors import literal_array


def array_argmax(scores: Column) -> Column:
    """Return the zero-based index of the array's maximum. Ties resolve to the lowest index."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def class_at(classes: Sequence[str], index: Column) -> Column:
    """Return the class at the given zero-based index."""
    return F.get(literal_array(classes, "string"), index)


def class_index(classes: Sequence[str], label: Column) -> Column:
    """Return the zero-based index of ``label`` in ``classes``, or null if it is not found."""
    return (
        F.nullifzero(F.array_position(literal_array(classes, "string"), label)) - 1
    ).cast("int")


def predict_class(classes: Sequence[str], scores: Column) -> Column:
    """Return the class with the highest score. Ties resolve to the first class."""
    return class_at(classes, array_argmax(scores))


def compute_vote_shares(classes: Sequence[str], labels: Column) -> Column:
    """Return each class's fraction of the votes in ``labels``, or all zeros if the array is empty."""
    n_voters = F.greatest(F.size(labels), F.lit(1))
    return F.array(
        *[
            (F.size(labels) - F.size(F.array_remove(labels, name))) / n_voters
            for name in classes
        ]
    )


def count_votes(labels: Column) -> Column:
    """Count the votes in a small array of labels, returning ``(label, votes)`` structs in descending vote order.

    Ties are broken by first occurrence. Null labels are treated as abstentions.
    """
    sorted_counts = F.array_sort(
        F.transform(
            F.array_distinct(F.array_compact(labels)),
            lambda label, index: F.struct(
                (-F.size(F.filter(labels, lambda other: other == label))).alias("lack"),
                index.alias("seen"),
                label.alias("label"),
            ),
        )
    )
    return F.transform(
        sorted_counts,
        lambda x: F.struct(x["label"].alias("label"), (-x["lack"]).alias("votes")),
    )


def compute_agreement_metrics(vote_counts: Column) -> list[Column]:
    """Return the distinct label count, unanimity flag, majority label and its votes from :func:`count_votes` output."""
    return [
        F.size(vote_counts).alias("n_labels"),
        (F.size(vote_counts) == 1).alias("unanimous"),
        F.get(vote_counts, 0)["label"].alias("majority"),
        F.get(vote_counts, 0)["votes"].alias("majority_votes"),
    ]
