"""Graph jobs against straightforward single-process computations on the same edges."""

from __future__ import annotations

import re
from collections import defaultdict

from golden import posts_df

from qamerge.operators.graph import label_propagation, pagerank
from qamerge.plans.graphs import _link_edges, duplicate_clusters, post_link_rank, user_interaction_components
from qamerge.sources.raw import child_rows, current_posts


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_duplicate_clusters_match_union_find(spark, sf001):
    links, posts = child_rows(spark, sf001, "qa_post_links"), current_posts(spark, sf001)
    edges = _link_edges(links, posts, [3]).collect()
    expected = {}
    for av in {e.archiveversion for e in edges}:
        for node, (root, size) in _components([(e.src, e.dst) for e in edges if e.archiveversion == av]).items():
            expected[(av, node)] = (root, size)
    got = {(r.archiveversion, r.post_id): (r.cluster_id, r.cluster_size)
           for r in duplicate_clusters(links, posts).collect()}
    assert got == expected


def test_user_components_join_askers_and_answerers(spark):
    # In archive 2, user 1 asks most questions; users 2, 5 and 99 answer them.
    got = {(r.archiveversion, r.user_id): (r.component_id, r.component_size)
           for r in user_interaction_components(posts_df(spark)).collect()}
    assert got == {(1, -1): (-1, 2), (1, 1): (-1, 2), (2, 1): (1, 4), (2, 2): (1, 4), (2, 5): (1, 4), (2, 99): (1, 4)}


def test_communities_settle_on_dense_groups(spark):
    # Two triangles joined by a weak edge, and a lone pair, which would swap labels for ever if both moved at once.
    edges = [("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0), ("x", "y", 1.0), ("x", "z", 1.0), ("y", "z", 1.0),
             ("c", "x", 0.1), ("p", "q", 1.0)]
    labels = label_propagation(spark.createDataFrame(edges, "src string, dst string, weight double")).collect()
    groups = defaultdict(set)
    for r in labels:
        groups[r.label].add(r.node)
    assert sorted(map(sorted, groups.values())) == [["a", "b", "c"], ["p", "q"], ["x", "y", "z"]]


def test_pagerank_matches_power_iteration(spark, sf001):
    links, posts = child_rows(spark, sf001, "qa_post_links"), current_posts(spark, sf001)
    edges = _link_edges(links, posts, None).collect()
    got = {(r.archiveversion, r.post_id): r.rank for r in post_link_rank(links, posts).collect()}
    for av in {e.archiveversion for e in edges}:
        es = [(e.src, e.dst) for e in edges if e.archiveversion == av]
        nodes = sorted({x for e in es for x in e})
        out = defaultdict(list)
        for s, d in es:
            out[s].append(d)
        n = len(nodes)
        rank = {v: 1 / n for v in nodes}
        for _ in range(300):
            dangling = sum(rank[v] for v in nodes if not out[v])
            new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
            for s in nodes:
                for d in out[s]:
                    new[d] += 0.85 * rank[s] / len(out[s])
            rank = new
        assert abs(sum(got[(av, v)] for v in nodes) - 1) < 1e-6
        for v in nodes:
            assert abs(got[(av, v)] - rank[v]) <= 1e-4 * rank[v]


def test_pagerank_does_not_broadcast_its_nodes(spark, monkeypatch):
    edges = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (1, 3, 1), (1, 3, 4)], "g int, src long, dst long")
    plans, frame = [], type(edges)
    checkpoint = frame.checkpoint

    def recorded(self, *args, **kwargs):
        out = checkpoint(self, *args, **kwargs)
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return out

    monkeypatch.setattr(frame, "checkpoint", recorded)
    pagerank(edges).collect()
    rounds = [p for p in plans if "inflow" in p]
    assert rounds and not any(re.search(r"BroadcastHashJoin \[g#\w+, ", p) for p in rounds)
