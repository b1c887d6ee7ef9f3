"""Iterative and approximate jobs against brute-force answers."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatframes.operators import graph as G
from chatframes.operators import influence as I
from chatframes.operators import team as T
from chatframes.plans import queries as Q


def components_by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ws, a, b in edges:
        ra, rb = find((ws, a)), find((ws, b))
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    out = {}
    for members in groups.values():
        label = min(m[1].encode() for m in members).decode()
        for m in members:
            out[m] = (label, len(members))
    return out


def test_components_on_mention_graph(spark, sf001):
    edges = Q.mention_edges(spark, sf001).filter("author <> mentioned") \
        .select("workspace", "author", "mentioned").collect()
    want = components_by_union_find([tuple(r) for r in edges])
    got = {(r.workspace, r.user_id): (r.component, r.component_size)
           for r in Q.mention_graph_components(spark, sf001).collect()}
    assert got == want


def test_components_on_long_chain_and_stars(spark):
    # A path of 40 nodes needs many rounds of naive label propagation.
    chain = [("w", f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    star = [("w", "hub", f"s{i}") for i in range(10)]
    other = [("v", "b", "a"), ("v", "c", "b"), ("v", "x", "y")]
    rows = chain + star + other
    df = spark.createDataFrame(rows, "workspace string, u string, v string")
    got = {(r.workspace, r.node): r.component
           for r in G.connected_components(df, ("workspace",)).collect()}
    assert got == {node: component for node, (component, _) in components_by_union_find(rows).items()}


def resolve_by_walking(entries):
    table = {(ws, n): img for ws, n, img in entries}
    out = {}
    for (ws, name), value in table.items():
        if not value.startswith("alias:"):
            out[(ws, name)] = ("image", 0, name, value)
            continue
        seen, cur, hops = {name}, value, 0
        while True:
            target = cur[len("alias:"):]
            hops += 1
            if (ws, target) not in table:
                out[(ws, name)] = ("external", hops, target, None)
                break
            if target in seen:
                out[(ws, name)] = ("cycle", hops, target, None)
                break
            seen.add(target)
            cur = table[(ws, target)]
            if not cur.startswith("alias:"):
                out[(ws, name)] = ("alias", hops, target, cur)
                break
    return out


def test_alias_resolution_on_landed_emoji(spark, sf001):
    emoji = Q.workspace_emoji(spark, sf001)
    want = resolve_by_walking([tuple(r) for r in emoji.collect()])
    got = {(r.workspace, r.name): (r.status, r.hops, r.target_name, r.image)
           for r in T.emoji_alias_resolution(emoji).collect()}
    assert got == want


def test_alias_resolution_corner_cases(spark):
    # Made-up emoji: a self alias, a two-cycle, a chain into a cycle, an
    # external target and a long chain (more rounds than the checkpoint period).
    rows = [("w", "self", "alias:self"), ("w", "a", "alias:b"), ("w", "b", "alias:a"),
            ("w", "c", "alias:a"), ("w", "ext", "alias:nowhere"), ("w", "img", "https://x/img.png")]
    rows += [("w", f"l{i}", f"alias:l{i + 1}") for i in range(9)] + [("w", "l9", "https://x/l.png")]
    emoji = spark.createDataFrame(rows, "workspace string, name string, image string")
    got = {(r.workspace, r.name): (r.status, r.hops, r.target_name, r.image)
           for r in T.emoji_alias_resolution(emoji).collect()}
    assert got == resolve_by_walking(rows)


def test_a_thousand_aliases_take_few_rounds(spark, monkeypatch):
    rounds = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *a: rounds.append(1) or checkpoint(df, *a))
    names = spark.range(1001).select(F.lit("w").alias("workspace"), F.concat(F.lit("e"), "id").alias("name"), F.when(
        F.col("id") < 1000, F.concat(F.lit("alias:e"), F.col("id") + 1)).otherwise("https://x/e.png").alias("image"))
    got = {r.name: tuple(r)[2:] for r in T.emoji_alias_resolution(names).collect()}
    assert got["e0"] == ("alias", 1000, "e1000", "https://x/e.png") and got["e999"][1] == 1 and len(got) == 1001
    assert len(rounds) <= 13


def exact_influence(edges: list[tuple[str, str, int]]) -> dict[str, float]:
    nodes = sorted({x for u, v, _ in edges for x in (u, v)})
    passed = np.zeros((len(nodes), len(nodes)))
    for u, v, weight in edges:
        passed[nodes.index(v), nodes.index(u)] += weight
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.where(out > 0, out, 1), 1 / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * passed, np.full(len(nodes), 0.15 / len(nodes)))))


def test_influence_is_within_a_thousandth_of_the_solution(spark, sf0001):
    rings = [("ring", f"r{i}", f"r{(i + 1) % 7}", 1 + i) for i in range(7)]
    star = [("star", f"s{i}", "hub", 3) for i in range(40)] + [("star", "hub", "s0", 1), ("star", "s0", "s0", 99)]
    chain = [("chain", f"c{i}", f"c{i + 1}", 2) for i in range(12)]
    landed = [(r.workspace, r.author, r.mentioned, r.mentions) for r in Q.mention_edges(spark, sf0001).collect()]
    edges = rings + star + chain + landed
    got = I.mention_influence(spark.createDataFrame(edges, "workspace string, author string, mentioned string, mentions long"))
    scores: dict[str, dict[str, float]] = {}
    for r in got.collect():
        scores.setdefault(r.workspace, {})[r.user_id] = r.score
    for workspace in {e[0] for e in edges}:
        exact = exact_influence([e[1:] for e in edges if e[0] == workspace and e[1] != e[2]])
        assert scores[workspace] == pytest.approx(exact, rel=1e-3)
        assert sum(scores[workspace].values()) == pytest.approx(1)


def test_approx_channel_authors_bounds(spark, sf001):
    from pyspark.sql import functions as F
    from chatframes.operators import activity as A
    msgs = Q.history(spark, sf001)
    got = {(r.workspace, r.channel_id): (r.authors_estimate, r.messages)
           for r in A.approx_channel_authors(msgs).collect()}
    facts = A.message_facts(msgs).filter(F.col("user").isNotNull())
    exact = {(r.workspace, r.channel_id): (r.a, r.m) for r in facts.groupBy("workspace", "channel_id")
             .agg(F.countDistinct("user").alias("a"), F.count(F.lit(1)).alias("m")).collect()}
    assert got.keys() == exact.keys()
    for key, (a, m) in exact.items():
        est, n = got[key]
        assert n == m
        if a <= 100:
            assert est == a
        assert abs(est - a) <= 0.05 * a


def test_approx_channel_authors_large_channel(spark):
    from chatframes.operators.activity import approx_channel_authors
    from pyspark.sql import functions as F
    # Made-up messages: one channel with 50,000 distinct authors, one with 37.
    ids = spark.range(0, 200_000).select(
        F.when(F.col("id") < 199_963, F.lit("big")).otherwise(F.lit("small")).alias("channel_id"),
        F.when(F.col("id") < 199_963, (F.col("id") % 50_000)).otherwise(F.col("id")).alias("u"))
    msgs = ids.select(F.lit("w").alias("workspace"), "channel_id", F.lit(0).alias("page_no"),
                      F.col("u").cast("int").alias("pos"), F.lit(1).cast("bigint").alias("page_id"),
                      F.parse_json(F.concat(F.lit('{"type":"message","user":"U'),
                                            F.col("u").cast("string"), F.lit('"}'))).alias("msg"))
    from chatframes.operators.messages import with_message_fields
    got = {r.channel_id: r.authors_estimate
           for r in approx_channel_authors(with_message_fields(msgs)).collect()}
    assert got["small"] == 37
    assert abs(got["big"] - 50_000) <= 0.05 * 50_000


def test_text_length_quantiles_rank_error(spark, sf001):
    from pyspark.sql import functions as F
    from chatframes.operators import activity as A
    from chatframes.operators import messages as M
    msgs = Q.history(spark, sf001)
    lengths = (msgs.filter(M.is_message() & M.text_str().isNotNull())
               .select("workspace", F.length(M.text_str()).alias("n")).collect())
    by_ws = defaultdict(list)
    for r in lengths:
        by_ws[r.workspace].append(r.n)
    for r in A.approx_text_length_quantiles(msgs).collect():
        values = by_ws[r.workspace]
        assert r.messages == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * len(values)
            assert at_most >= (q - 0.01) * len(values)


def test_user_sessions_with_hot_user_across_buckets(spark):
    from pyspark.sql import functions as F
    from chatframes.operators.activity import user_sessions
    # Made-up posts: one user posting every 20 minutes for two days (one
    # session across many hour buckets), plus a user with a 31-minute gap
    # and a user with two posts at the same instant.
    base = 1_500_000_000
    posts = [("hot", "C1", base + i * 1200) for i in range(144)]
    posts += [("gap", "C1", base), ("gap", "C2", base + 1860), ("same", "C1", base), ("same", "C2", base)]
    rows = [("w", ch, 0, i, 1, f'{{"type":"message","user":"{u}","ts":"{t}.000100"}}')
            for i, (u, ch, t) in enumerate(posts)]
    df = spark.createDataFrame(rows, "workspace string, channel_id string, page_no int, pos int, "
                                     "page_id bigint, msg string").withColumn("msg", F.parse_json("msg"))
    from chatframes.operators.messages import with_message_fields
    got = sorted((r.user, r.messages, r.channels)
                 for r in user_sessions(with_message_fields(df)).collect())
    assert got == [("gap", 1, 1), ("gap", 1, 1), ("hot", 144, 1), ("same", 2, 2)]
