"""Tests for graph algorithms against Python references, on synthetic graphs and input tables."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

from postflow.operators.graphs import connected_components, detect_communities
from postflow.plans import reports
from tests.comparison import assert_same_rows, query_rows, collect_rows
from tests.samples import make_dataframe

TAG_LINKS_SQL = """
    SELECT a.tag, b.tag, count(*)
    FROM post_tags a JOIN post_tags b ON a.unique_id = b.unique_id AND a.tag < b.tag
    GROUP BY ALL HAVING count(*) >= 3
"""


def test_influence_matches_pagerank_on_repost_graph(strained_spark, odd_dir):
    events = query_rows(
        odd_dir,
        """SELECT ingested_at, src_partition, src_offset, poster_name, image_src
           FROM archived_events WHERE poster_name IS NOT NULL""",
    )
    image_owners = {}
    adjacency = {poster: set() for *_, poster, _ in events}
    for *_, poster, image in events:
        if image and image_owners.setdefault(image, poster) != poster:
            adjacency[poster].add(image_owners[image])
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        contributions = Counter()
        for poster, neighbors in adjacency.items():
            for target in neighbors or adjacency:
                contributions[target] += scores[poster] / len(neighbors or adjacency)
        scores = {
            poster: 0.15 / len(adjacency) + 0.85 * contributions[poster]
            for poster in adjacency
        }

    in_degrees = Counter(
        target for neighbors in adjacency.values() for target in neighbors
    )
    expected = [(poster, score, in_degrees[poster]) for poster, score in scores.items()]
    assert_same_rows(
        collect_rows(reports.profile_influence_rank(strained_spark, odd_dir)), expected
    )


def test_connected_components_span_long_chains_and_large_stars(spark):
    chain = Random(1).sample(range(100, 400), 300)
    star = range(500, 900)
    edges = [
        *pairwise(chain),
        *((700, leaf) for leaf in star),
        (2, 3),
        (3, 2),
        (2, 3),
        (1, 1),
    ]
    components = [chain, star, [0], [1], [2, 3]]
    nodes = make_dataframe(
        spark, [(node,) for component in components for node in component], "node int"
    )
    result = connected_components(
        nodes, make_dataframe(spark, edges, "source int, target int")
    )
    assert_same_rows(
        collect_rows(result), [(n, min(c), len(c)) for c in components for n in c]
    )


def test_communities_match_cliques_regardless_of_partitioning(spark, strained_spark):
    cliques = [range(0, 25), range(30, 50), range(60, 66), range(70, 72)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(0, 30, 1), (31, 60, 1)]
    expected = [(node, clique[0], len(clique)) for clique in cliques for node in clique]
    for session in (spark, strained_spark):
        result = detect_communities(
            make_dataframe(session, edges, "a int, b int, weight bigint")
        )
        assert collect_rows(result.select("node", "community", "size")) == expected


def test_community_detection_continues_after_most_nodes_converge(spark):
    isolated_pairs = [(node, node + 1, 1) for node in range(100, 1100, 2)]
    edges = [*isolated_pairs, (0, 1, 50), (1, 2, 20), (2, 3, 8), (3, 4, 3), (4, 5, 1)]
    result = detect_communities(
        make_dataframe(spark, edges, "a int, b int, weight bigint")
    )
    assert collect_rows(result.where("node < 100").select("community")) == [(0,)] * 6


def test_tag_communities_have_high_modularity(spark, sample_dir):
    edges = query_rows(sample_dir, TAG_LINKS_SQL)
    rows = collect_rows(reports.tag_communities(spark, sample_dir))
    community_by_tag = {tag: label for tag, _, label, _ in rows}
    weighted_degrees = Counter()
    members = defaultdict(list)
    for a, b, weight in edges:
        weighted_degrees.update({a: weight, b: weight})
    for tag, label in community_by_tag.items():
        members[label].append(tag)
    communities = members.values()
    assert community_by_tag.keys() == weighted_degrees.keys()
    assert_same_rows(
        rows,
        [
            (tag, weighted_degrees[tag], min(c), len(c))
            for c in communities
            for tag in c
        ],
    )

    total_degree = weighted_degrees.total()
    internal_fraction = (
        sum(
            2 * weight
            for a, b, weight in edges
            if community_by_tag[a] == community_by_tag[b]
        )
        / total_degree
    )
    expected_fraction = sum(
        (sum(map(weighted_degrees.get, community)) / total_degree) ** 2
        for community in communities
    )
    assert internal_fraction - expected_fraction >= 0.3
