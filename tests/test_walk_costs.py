"""Random walks shuffle their probability contributions in compressed batches."""

from tallyloom.friends.graph import FriendGraph
from tallyloom.friends.walks import random_walk_recommendations
from tests.costs import make_clustered_friend_lists, collect_stage_metrics
from tests.support import create_adjacency_df


def test_random_walks_do_not_shuffle_one_row_per_contribution(spark):
    graph = FriendGraph.directed(
        create_adjacency_df(spark, make_clustered_friend_lists(40))
    )
    stages = collect_stage_metrics(
        spark, lambda: random_walk_recommendations(graph).collect()
    )
    assert sum(stage.rows_fetched for stage in stages) < 15 * graph.links.count()
