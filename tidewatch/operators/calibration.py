"""Which weights of the risk components would have foretold disengagement best.

Students with equal components score alike under any weights, so they are counted
together once, and many weightings are then tried in one pass over these few groups. A
weighting is rated by its AUC: how often, of an inactive and an active student, the inactive
one scores higher.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import permutations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.config import ScoringParams
from tidewatch.operators.scoring import weighted_score
from tidewatch.workspace import stash

COMPONENTS = ("attendance_component", "practice_component", "trend_component", "notes_component")
WEIGHTS = ("attendance_weight", "practice_weight", "trend_weight", "notes_weight")
Weighting = tuple[float, float, float, float]


def default_weights(p: ScoringParams = ScoringParams()) -> Weighting:
    return p.w_attendance, p.w_practice, p.w_trend, p.w_notes


def component_groups(components: DataFrame) -> DataFrame:
    """Counts of inactive and active students per combination of components.

    `components` has a row per student with the four components and a boolean `inactive`.
    """
    return components.groupBy(*COMPONENTS).agg(
        F.count_if("inactive").alias("inactive"), F.count_if(~F.col("inactive")).alias("active")
    )


def auc_by_weighting(groups: DataFrame, weightings: Iterable[Weighting]) -> list[float | None]:
    """The AUC of each weighting; ties count half, and without any pair it is None.

    Exact: it is summed over the different scores, 10,001 at most for each weighting.
    """
    weightings = list(weightings)
    tried = F.array(*[F.struct(F.lit(i).alias("i"), *[F.lit(float(w)).alias(n) for w, n in zip(ws, WEIGHTS)]) for i, ws in enumerate(weightings)])
    below = Window.partitionBy("i").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    scores = (
        groups.select("*", F.inline(tried))
        .groupBy("i", weighted_score(*map(F.col, WEIGHTS)).alias("score"))
        .agg(F.sum("inactive").cast("double").alias("inactive"), F.sum("active").cast("double").alias("active"))
        .withColumn("won", F.col("inactive") * (F.coalesce(F.sum("active").over(below), F.lit(0.0)) + F.col("active") / 2))
    )
    pairs = F.nullif(F.sum("inactive") * F.sum("active"), F.lit(0.0))
    found = {r.i: r.auc for r in scores.groupBy("i").agg((F.sum("won") / pairs).alias("auc")).collect()}
    return [found.get(i) for i in range(len(weightings))]


def grid(steps: int) -> list[Weighting]:
    """All weightings in whole `steps`-ths that sum to 1."""
    return [(a / steps, b / steps, c / steps, (steps - a - b - c) / steps) for a, b, c in product(range(steps + 1), repeat=3) if a + b + c <= steps]


def neighbours(weights: Weighting, step: float) -> list[Weighting]:
    """Weightings that move `step`, or what is left, from one component to another."""
    moved = []
    for giver, taker in permutations(range(4), 2):
        w, given = list(weights), min(step, weights[giver])
        w[giver], w[taker] = w[giver] - given, w[taker] + given
        moved.append(tuple(w))
    return [w for w in moved if w != weights]


def learn_weights(groups: DataFrame, p: ScoringParams = ScoringParams(), steps: int = 10, finest: float = 0.01) -> Weighting:
    """The best weighting found: the best of a grid and the default, then ever smaller moves
    from there. Never worse on `groups` than the default, which stays where nothing beats it."""
    groups = stash(groups, "component-groups")
    best, step = default_weights(p), 1 / steps
    tried = [best, *grid(steps)]
    auc = auc_by_weighting(groups, tried)
    if auc[0] is None:
        return best
    while True:
        top = max(range(len(tried)), key=lambda i: (auc[i], -i))
        best, best_auc = tried[top], auc[top]
        if top == 0:  # no move of this size helps
            step /= 2
            if step < finest:
                return best
        moves = neighbours(best, step)
        tried, auc = [best, *moves], [best_auc, *auc_by_weighting(groups, moves)]


def recalibrate(train: DataFrame, test: DataFrame, p: ScoringParams = ScoringParams()) -> DataFrame:
    """One row: weights learned from `train`, and how they and the default do on `test`.

    Both have a row per student with the four components and a boolean `inactive`.
    """
    fitted, held_out = learn_weights(component_groups(train), p), stash(component_groups(test), "component-groups")
    default_auc, fitted_auc = auc_by_weighting(held_out, [default_weights(p), fitted])
    counts = F.coalesce(F.sum(F.col("inactive") + F.col("active")), F.lit(0)), F.coalesce(F.sum("inactive"), F.lit(0))
    return held_out.agg(counts[0].alias("students"), counts[1].alias("inactive")).select(
        *[F.lit(w).alias(n) for w, n in zip(fitted, WEIGHTS)],
        "students",
        "inactive",
        F.lit(default_auc).cast("double").alias("default_auc"),
        F.lit(fitted_auc).cast("double").alias("fitted_auc"),
    )
