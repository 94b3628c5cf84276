"""Tests comparing the graph jobs with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from palaver.graph import communities
from palaver.graph.communities import find_communities, sender_communities
from palaver.graph.influence import sender_influence
from palaver.graph.networks import linked_chats
from palaver.graph.threads import reply_threads
from palaver.plans.definitions import build_reference_query
from palaver.sources.tables import read_table
from tests.builders import make_df, make_post, collect_sorted, make_table
from tests.compare import assert_same_rows, fetch_sql_rows


def load_members(data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir,
        f"SELECT DISTINCT chat_id, sender_id FROM ({build_reference_query('posts')})",
    )


def load_reply_pairs(data_dir: str) -> list[tuple]:
    return [
        row[:4]
        for row in fetch_sql_rows(data_dir, build_reference_query("reply_pairs"))
    ]


def components(edges: list[tuple]) -> list[set]:
    groups: list[set] = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return groups


def reference_networks(members: list[tuple]) -> list[tuple]:
    rows = []
    for network in components(
        [(("chat", chat), ("sender", sender)) for chat, sender in members]
    ):
        chats = [node for kind, node in network if kind == "chat"]
        rows += [
            (chat, min(chats), len(chats), len(network) - len(chats)) for chat in chats
        ]
    return rows


def reference_page_rank(
    members: list[tuple], replies: list[tuple], iterations: int
) -> list[tuple]:
    rows = []
    for chat_id in {chat for chat, _ in members}:
        senders = [sender for chat, sender in members if chat == chat_id]
        out_edges = {
            s: {dst: n for chat, src, dst, n in replies if (chat, src) == (chat_id, s)}
            for s in senders
        }
        ranks = dict.fromkeys(senders, 1 / len(senders))
        for _ in range(iterations):
            next_ranks = dict.fromkeys(senders, 0.15 / len(senders))
            for sender in senders:
                weights = out_edges[sender] or dict.fromkeys(senders, 1)
                for target, weight in weights.items():
                    next_ranks[target] += (
                        0.85 * ranks[sender] * weight / sum(weights.values())
                    )
            ranks = next_ranks
        rows += [(chat_id, *item) for item in ranks.items()]
    return rows


def modularity(edges: list[tuple], community_by_node: dict) -> float:
    volume = 2 * sum(weight for *_, weight in edges)
    degrees = Counter()
    for a, b, weight in edges:
        degrees[community_by_node[a]] += weight
        degrees[community_by_node[b]] += weight
    internal_weight = sum(
        2 * weight
        for a, b, weight in edges
        if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / volume - sum(
        (degree / volume) ** 2 for degree in degrees.values()
    )


def louvain(edges: list[tuple]) -> dict:
    """Compute baseline communities with the sequential Louvain method (Blondel et al., 2008)."""
    adjacency = defaultdict(Counter)
    for a, b, weight in edges:
        adjacency[a][b] += weight
        adjacency[b][a] += weight
    degree = {node: sum(weights.values()) for node, weights in adjacency.items()}
    volume = sum(degree.values())
    community_degree = dict(degree)
    labels = {n: n for n in adjacency}
    moved = True
    while moved:
        moved = False
        for node, weights in adjacency.items():
            weight_to_community = Counter({labels[node]: 0})
            for neighbor, weight in weights.items():
                weight_to_community[labels[neighbor]] += weight * (neighbor != node)
            community_degree[labels[node]] -= degree[node]
            best = max(
                weight_to_community,
                key=lambda c: weight_to_community[c] * volume
                - community_degree[c] * degree[node],
            )
            moved, labels[node] = moved or best != labels[node], best
            community_degree[best] += degree[node]
    if len(set(labels.values())) == len(labels):
        return labels
    coarse_labels = louvain([(labels[a], labels[b], weight) for a, b, weight in edges])
    return {node: coarse_labels[community] for node, community in labels.items()}


def assert_good_communities(edges: list[tuple], actual: list[tuple]) -> None:
    community_by_node = {node: community_id for node, community_id, _ in actual}
    assert len(actual) == len({node for edge in edges for node in edge[:2]})
    internal_edges = [
        (a, b) for a, b, _ in edges if community_by_node[a] == community_by_node[b]
    ]
    connected_components = components(
        internal_edges + [(node,) for node in community_by_node]
    )
    assert actual == sorted(
        (node, min(group), len(group))
        for group in connected_components
        for node in group
    )
    assert (
        modularity(edges, community_by_node) >= modularity(edges, louvain(edges)) - 0.1
    )


def test_resolves_deep_reply_chain_to_root(spark):
    ids = random.Random(1).sample(range(10_000), 700)
    chain = [
        make_post(message_id, 1, n, reply_to=ids[n - 1])
        for n, message_id in enumerate(ids)
    ]
    threads_df = reply_threads(make_table(spark, "app_messages", chain))
    assert collect_sorted(threads_df) == sorted(
        (message_id, 1, ids[0], n, 700) for n, message_id in enumerate(ids)
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_linked_chats_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual_df = linked_chats(read_table(spark, data_dir, "app_messages"))
    assert_same_rows(
        collect_sorted(actual_df), reference_networks(load_members(data_dir))
    )


def test_long_chain_of_chats_forms_one_connected_component(spark):
    chats = random.Random(2).sample(range(-500, 500), 200)
    members = [
        (chat, n + offset) for n, chat in enumerate(chats) for offset in (0, 1)
    ] + [(900, 900)]
    rows = [
        make_post(n, sender, chat_id=chat) for n, (chat, sender) in enumerate(members)
    ]
    assert_same_rows(
        collect_sorted(linked_chats(make_table(spark, "app_messages", rows))),
        reference_networks(members),
    )


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_influence_matches_reference_page_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual_df = sender_influence(read_table(spark, data_dir, "app_messages"))
    assert_same_rows(
        collect_sorted(actual_df),
        reference_page_rank(load_members(data_dir), load_reply_pairs(data_dir), 20),
    )


def test_influence_matches_reference_for_chats_above_max_task_edges(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, "app_messages")
    actual_df = sender_influence(feed_df, iterations=3, max_task_edges=3)
    assert_same_rows(
        collect_sorted(actual_df),
        reference_page_rank(
            load_members(awkward_dir), load_reply_pairs(awkward_dir), 3
        ),
    )


@pytest.mark.parametrize("max_task_edges", [0, 100])
def test_dangling_node_distributes_influence_uniformly(spark, max_task_edges):
    feed_df = make_table(
        spark,
        "app_messages",
        [make_post(1, 7), make_post(2, 8), make_post(3, 9, chat_id=2)],
    )
    actual_df = sender_influence(feed_df, iterations=1, max_task_edges=max_task_edges)
    assert_same_rows(
        collect_sorted(actual_df), [(1, 7, 0.7125), (1, 8, 0.2875), (2, 9, 1.0)]
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_communities_are_connected_and_near_louvain_modularity(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = collect_sorted(
        sender_communities(read_table(spark, data_dir, "app_messages"))
    )
    assert_good_communities([row[1:] for row in load_reply_pairs(data_dir)], actual)


def test_hub_node_does_not_merge_cliques_regardless_of_partitioning(spark, settings):
    cliques = [range(start, start + 5) for start in range(0, 60, 5)]
    edges = [(a, b, 3) for clique in cliques for a in clique for b in clique if a < b]
    edges += [(-1, member, 2) for member in range(60)]
    edges_df = make_df(spark, "a bigint, b bigint, weight bigint", edges)
    actual = collect_sorted(find_communities(edges_df))
    assert_good_communities(edges, actual)
    settings("spark.sql.shuffle.partitions", 3)
    assert collect_sorted(find_communities(edges_df.repartition(5))) == actual


def test_uniform_weight_cliques_converge_in_few_iterations(spark, monkeypatch):
    propose_calls = []
    original_propose = communities._propose
    monkeypatch.setattr(
        communities,
        "_propose",
        lambda *args: propose_calls.append(1) or original_propose(*args),
    )
    nodes_df = spark.range(4 * 241).selectExpr("id AS a", "id div 241 * 241 AS first")
    edges_df = nodes_df.selectExpr(
        "a", "explode(sequence(first, a)) AS b", "1L AS weight"
    )
    actual = collect_sorted(find_communities(edges_df.filter("a != b")))
    assert actual == [(node, node // 241 * 241, 241) for node in range(4 * 241)]
    assert len(propose_calls) <= 16
