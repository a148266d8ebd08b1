"""Queries over the friend lists and their updates."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.friends import (
    backtest,
    distances,
    embeddings,
    groups,
    jobs,
    lists,
    prediction,
    recommendations,
    similarity,
    stores,
    triangles,
    updates,
    walks,
)
from tallyloom.friends.graph import FriendGraph
from tallyloom.plans import inputs
from tallyloom.sources import replay
from tallyloom.sources.results import write_result
from tallyloom.sources.tables import read_table
from tallyloom.workspace import scratch_path


def friend_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Run the recommendation job on the friend lists as text files and return the published pairs."""
    input_path = replay.as_text_files(read_table(spark, tables, "friend_lines"))
    return jobs.publish_recommendations(
        spark, input_path, scratch_path(spark, "recommendations")
    )


def hub_limited_recommendations(
    spark: SparkSession, tables: str, max_list_length: int = 50
) -> DataFrame:
    """Recommend friends, ignoring candidate pairs from lists longer than ``max_list_length``."""
    return recommendations.friend_recommendations(
        inputs.adjacency(spark, tables), max_list_length
    )


def top_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five recommendations per person, each with a mutual friend as the explanation."""
    return recommendations.top_recommendations(inputs.adjacency(spark, tables))


def weighted_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Score recommendations by Adamic-Adar and Jaccard to down-weight long lists and popular people."""
    return recommendations.weighted_recommendations(inputs.adjacency(spark, tables))


def friendship_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the friendship edges, flagging those that are reciprocal."""
    edges = lists.friendship_edges(inputs.adjacency(spark, tables))
    return write_result(edges, scratch_path(spark, "friendships"))


def adjacency_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report data quality issues in each person's adjacency lists that distort mutual-friend counts."""
    return lists.adjacency_audit(inputs.adjacency(spark, tables))


def repair_adjacency(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return symmetric, deduplicated adjacency lists."""
    return jobs.publish_repaired_lists(
        inputs.adjacency(spark, tables), scratch_path(spark, "repaired")
    )


def pair_expansion_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distribution of list lengths and the number of candidate pairs each length generates."""
    return lists.pair_expansion_profile(inputs.adjacency(spark, tables))


def friend_lists_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Load the initial snapshot, upsert the updates and return the current friend lists."""
    store = stores.FriendListStore(spark, scratch_path(spark, "friend-lists"))
    store.load(inputs.adjacency(spark, tables))
    store.merge(inputs.updates(spark, tables))
    return store.read()


def recommendations_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Store the initial recommendations, apply the updates and return the pairs that changed."""
    store = stores.RecommendationStore(spark, scratch_path(spark, "recommendations"))
    store.load(inputs.adjacency(spark, tables))
    return store.merge(inputs.updates(spark, tables))


def friendship_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the validity intervals of each directed friendship edge (SCD Type 2)."""
    return updates.friendship_history(
        inputs.adjacency(spark, tables), inputs.updates(spark, tables)
    )


def friendship_churn(spark: SparkSession, tables: str) -> DataFrame:
    """Count the directed edges added and removed each week, with a running total of active edges."""
    return updates.friendship_churn(friendship_history(spark, tables))


def recommendation_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the fraction of recommended pairs that later became friends, grouped by score."""
    return backtest.recommendation_backtest(
        inputs.adjacency(spark, tables), inputs.updates(spark, tables)
    )


def friend_link_prediction(
    spark: SparkSession, tables: str, train_cutoff: str = "2025-03-01"
) -> DataFrame:
    """Predict each open recommendation's friendship probability, training on updates before the cutoff."""
    adjacency_df = inputs.adjacency(spark, tables)
    updates_df = inputs.updates(spark, tables)
    return prediction.friend_link_prediction(adjacency_df, updates_df, train_cutoff)


def similar_friend_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Find friend lists with high Jaccard similarity, which suggests close contacts or duplicate accounts."""
    return similarity.similar_friend_lists(inputs.adjacency(spark, tables))


def tie_strength(spark: SparkSession, tables: str) -> DataFrame:
    """Count mutual friends for each existing friendship to distinguish strong ties from bridges."""
    return triangles.tie_strength(inputs.adjacency(spark, tables))


def clustering_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's local clustering coefficient."""
    return triangles.clustering_coefficients(inputs.adjacency(spark, tables))


def friend_components(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components of the friend graph."""
    return groups.components(_load_undirected_graph(spark, tables))


def friend_communities(spark: SparkSession, tables: str) -> DataFrame:
    """Detect communities in the friend graph using label propagation."""
    return groups.communities(_load_undirected_graph(spark, tables))


def friend_core_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each person's k-core number."""
    return groups.core_numbers(_load_undirected_graph(spark, tables))


def degrees_of_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Find the shortest path from each person to the person with the highest degree."""
    return distances.degrees_of_separation(_load_undirected_graph(spark, tables))


def approx_friend_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of people within two and three hops of each person."""
    return distances.approx_friend_reach(_load_undirected_graph(spark, tables))


def friend_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a node embedding per person, for finding similar people with no mutual friends."""
    return embeddings.friend_embeddings(_load_undirected_graph(spark, tables))


def friend_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Rank people by influence, giving more weight to incoming edges from influential people."""
    return walks.influence(FriendGraph.directed(inputs.adjacency(spark, tables)))


def random_walk_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend new friends by random-walk proximity over paths of any length."""
    return walks.random_walk_recommendations(
        FriendGraph.directed(inputs.adjacency(spark, tables))
    )


def _load_undirected_graph(spark: SparkSession, tables: str) -> FriendGraph:
    return FriendGraph.undirected(inputs.adjacency(spark, tables))
