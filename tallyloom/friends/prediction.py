"""Link prediction: estimating which friend recommendations become friendships."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.friends.lists import PAIR_COLUMNS
from tallyloom.friends.recommendations import direct_pairs
from tallyloom.functions.dates import midnight
from tallyloom.operators.aggregates import count_by_key
from tallyloom.operators.joins import with_group_size
from tallyloom.operators.pairs import canonical_pairs, list_pairs
from tallyloom.workspace import checkpoint, scratch_table, scratch_table_and_measure

# Log-scaled features of a pair's shared lists: their count, sum of inverse lengths and shortest length.
_FEATURES = ("ln(shared_lists)", "ln(attention)", "-ln(shortest_list)")
# Pseudo-observations (features, label, weight) encoding a prior that higher attention makes a link likelier.
# They let the regression fit however few positive examples exist, and real data soon outweighs them.
_PRIOR_EXAMPLES = """
    VALUES (array(0D, -2D, -2D), 0D, 1D), (array(0D, -2D, -2D), 1D, 0.01D),
           (array(0D, 0D, -2D), 0D, 1D), (array(0D, 0D, -2D), 1D, 0.05D)
"""


def friend_link_prediction(
    adjacency: DataFrame, updates: DataFrame, cutoff_date: str
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for every pair that shares a list and has not become friends yet.

    Trains a logistic regression whose positive examples are pairs where one person listed the other in an
    update before ``cutoff_date``. Later updates are ignored, so they can serve as a holdout set.
    """
    training_updates = updates.filter(F.col("changed_at") < midnight(cutoff_date))
    candidates = scratch_table(_build_candidate_features(adjacency, training_updates))
    score = _fit_score_expression(candidates)
    return candidates.filter("NOT formed").select(
        *PAIR_COLUMNS, "shared_lists", score.alias("score")
    )


def _build_candidate_features(adjacency: DataFrame, updates: DataFrame) -> DataFrame:
    pairs = direct_pairs(adjacency).withColumn("listed", F.lit(True))
    for source in (
        _pairs_per_owner(adjacency),
        direct_pairs(updates).withColumn("formed", F.lit(True)),
    ):
        pairs = pairs.unionByName(source, allowMissingColumns=True)
    pair_features = pairs.groupBy(*PAIR_COLUMNS).agg(
        F.expr("count(length) AS shared_lists"),
        F.expr("sum(1 / length) AS attention"),
        F.expr("min(length) AS shortest_list"),
        F.expr("count(formed) > 0 AS formed"),
        F.expr("count(listed) > 0 AS listed"),
    )
    return pair_features.filter("shared_lists > 0 AND NOT listed").drop("listed")


def _pairs_per_owner(adjacency: DataFrame) -> DataFrame:
    """Return each pair once per owner who lists both on a line, with the shortest such line's ``length``."""
    lines = adjacency.select(
        "person", F.sort_array(F.array_distinct("friends")).alias("friends")
    ).distinct()
    sized_lines = with_group_size(
        checkpoint(lines.withColumn("length", F.size("friends"))), {"person": "n_lines"}
    )
    pairs = canonical_pairs(
        list_pairs(sized_lines, "friends"), "left", "right", PAIR_COLUMNS
    )
    # Only owners with multiple lines can produce duplicate pairs, so all other pairs skip this shuffle.
    deduped = (
        pairs.filter("n_lines > 1")
        .groupBy(*PAIR_COLUMNS, "person")
        .agg(F.min("length").alias("length"))
    )
    return pairs.filter("n_lines = 1").drop("n_lines").unionByName(deduped)


def _fit_score_expression(candidates: DataFrame) -> Column:
    # Quantize features so that similar pairs collapse into one weighted example. The optimiser then
    # iterates over a small table while every pair still contributes.
    features = F.array(
        *(F.floor(F.expr(feature) * 50 + 0.5) / 50 for feature in _FEATURES)
    )
    rows = candidates.select(
        features.alias("features"), F.col("formed").cast("double").alias("label")
    )
    weighted = count_by_key(rows, ["features", "label"], "weight").union(
        rows.sparkSession.sql(_PRIOR_EXAMPLES)
    )
    examples, total_weight = scratch_table_and_measure(weighted, F.sum("weight"))

    regression = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, maxIter=50
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    weights = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return 1 / (
        1
        + F.exp(
            -model.intercept
            - sum(F.expr(feature) * weight for feature, weight in weights)
        )
    )
