"""Graph components, near-duplicate articles and article suggestions, checked
against brute force (union-find, all-pairs Jaccard) and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from itertools import combinations

import numpy as np
import pytest

from gazette.operators import recommend
from gazette.operators.graph import voter_graph_components
from gazette.operators.recommend import recommend_articles
from gazette.operators.similarity import near_copy_groups, pairs_between_components
from gazette.schemas import ACCOUNTS, ARTICLES, REACTIONS
from gazette.sources import tables as tb

T0 = dt.datetime(2024, 1, 1)


def union_find_components(article_ids, edges):
    parent = {("a", a): ("a", a) for a in article_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, user in edges:
        parent.setdefault(("u", user), ("u", user))
        ra, ru = find(("a", a)), find(("u", user))
        if ra != ru:
            parent[ru] = ra
    members = {}
    for a in article_ids:
        members.setdefault(find(("a", a)), []).append(a)
    return {a: (min(m), len(m)) for m in members.values() for a in m}


def vote_edges(articles, reactions):
    ids = {r["article_id"] for r in articles}
    return {(r["article_id"], r["username"]) for r in reactions
            if r["vote"] in (1, -1) and r["article_id"] in ids}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    articles, reactions = tb.read_articles(spark, tables), tb.read_reactions(spark, tables)
    arts = [r.asDict() for r in articles.collect()]
    want = union_find_components({r["article_id"] for r in arts},
                                 vote_edges(arts, [r.asDict() for r in reactions.collect()]))
    got = {r["article_id"]: (r["component"], r["component_size"])
           for r in voter_graph_components(articles, reactions).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # A path article 0 - u0 - article 1 - u1 - ... needs many label steps;
    # plus isolated articles, a NULL voter name, a zero vote and a vote on a missing article.
    n = 60
    arts = [(i, T0, f"text {i}", "writer") for i in range(n + 5)]
    reacts = [(i, f"u{i}", 1) for i in range(n)] + [(i + 1, f"u{i}", -1) for i in range(n - 1)]
    reacts += [(n + 1, None, 1), (n + 2, "u0", 0), (10_000, "u3", 1)]
    articles = spark.createDataFrame(arts, ARTICLES)
    reactions = spark.createDataFrame(reacts, REACTIONS)
    got = {r["article_id"]: (r["component"], r["component_size"])
           for r in voter_graph_components(articles, reactions).collect()}
    edges = vote_edges([{"article_id": a[0]} for a in arts],
                       [{"article_id": a, "username": u, "vote": v} for a, u, v in reacts])
    assert got == union_find_components({a[0] for a in arts}, edges)
    assert got[n - 1] == (0, n)


def shingle_set(text):
    words = [w for w in unicodedata.normalize("NFC", text).lower().split() if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else None


def test_components_on_a_descending_chain(spark):
    # The smallest id lies at the far end of a path of 300 articles.
    n = 300
    arts = [(i, T0, f"text {i}", "writer") for i in range(n)]
    reacts = [(i, f"u{i}", 1) for i in range(n)] + [(i, f"u{i - 1}", 1) for i in range(1, n)]
    got = voter_graph_components(spark.createDataFrame(arts, ARTICLES), spark.createDataFrame(reacts, REACTIONS)).collect()
    assert sorted((r["article_id"], r["component"], r["component_size"]) for r in got) == [(i, 0, n) for i in range(n)]


def made_up_articles():
    """Made up for the test: base texts, edited copies at several distances, exact copies."""
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    rows, next_id = [], 1
    for _ in range(25):
        base = [rng.choice(vocab) for _ in range(rng.randint(40, 120))]
        rows.append((next_id, " ".join(base)))
        next_id += 1
        for edits in (0, 1, 2, 4, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocab)
            text = " ".join(copy)
            if edits == 2:
                text = "  " + text.upper() + "\n"
            rows.append((next_id, text))
            next_id += 1
    rows += [(next_id, "too short to shingle"), (next_id + 1, None), (next_id + 2, "Café one two three four"),
             (next_id + 3, "café one two three four")]
    return [(i, T0, text, "writer") for i, text in rows]


@pytest.mark.parametrize("source", ["made_up", "sf0.001", "odd"])
def test_near_copy_groups_against_all_pairs(spark, data_root, source):
    if source == "made_up":
        articles = spark.createDataFrame(made_up_articles(), ARTICLES)
    else:
        articles = tb.read_articles(spark, f"{data_root}/{source}")
    sets = {r["article_id"]: shingle_set(r["content"] or "") for r in articles.collect()}
    got = {r["article_id"]: (r["group_id"], r["group_size"]) for r in near_copy_groups(articles).collect()}
    assert set(got) == set(sets)
    members = {}
    for a, (group, _) in got.items():
        members.setdefault(group, []).append(a)
    for group, inside in members.items():
        assert group == min(inside) and all(got[a][1] == len(inside) for a in inside)

    with_words = [a for a in sorted(sets) if sets[a]]
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in combinations(with_words, 2)}
    links = [(a, b) for (a, b), j in alike.items() if j >= 0.7]
    largest = union_find_components(set(sets), [(b, f"link-{n}") for n, pair in enumerate(links) for b in pair])
    largest = {a: component[0] if isinstance(component, tuple) else component for a, component in largest.items()}
    assert all(largest[a] == largest[group] for a, (group, _) in got.items())
    assert all(got[a][0] == got[b][0] for (a, b), j in alike.items() if j == 1)
    strong = [pair for pair, j in alike.items() if 0.85 <= j < 1]
    assert sum(got[a][0] == got[b][0] for a, b in strong) >= 0.95 * len(strong)
    assert source != "made_up" or sum(j >= 0.85 for j in alike.values()) >= 50


def test_near_copies_among_articles_of_one_template(spark):
    # Made up for the test: any two articles share 300 of 430 shingles, just too few for a link;
    # ten pairs in the middle also share the first word after the template, and with it the one that is missing.
    template = [f"t{i}" for i in range(304)]
    group = {a: a if a < 40 or a >= 60 else a - a % 2 for a in range(100)}
    rows = [(a, T0, " ".join([*template, f"first{group[a]}", *(f"a{a}x{i}" for i in range(64))]), "writer") for a in group]
    got = near_copy_groups(spark.createDataFrame(rows, ARTICLES)).collect()
    assert {r["article_id"]: r["group_id"] for r in got} == group


def test_recommendations_recover_held_out_likes(spark):
    # Made up for the test: four taste groups of 20 articles; each voter likes 14 of
    # their group's articles and dislikes a few of other groups'. Publishers' likes
    # are partly held out of the training votes.
    rng = random.Random(5)
    groups = {g: list(range(g * 100 + 1, g * 100 + 21)) for g in range(4)}
    others = {g: [a for h in groups if h != g for a in groups[h]] for g in groups}
    arts = [(a, T0, f"article {a}", "writer") for g in groups for a in groups[g]]
    accounts, reacts, held_out = [], [], {}
    for g in groups:
        for u in range(15):
            name = f"g{g}-user{u}"
            publisher = u % 3 == 0
            accounts.append((name, "publisher" if publisher else "user", None))
            liked = rng.sample(groups[g], 14)
            hidden = set(liked[:4]) if publisher else set()
            held_out[name] = hidden
            reacts += [(a, name, 1) for a in liked if a not in hidden]
            reacts += [(a, name, -1) for a in rng.sample(others[g], 4)]
    # Odd rows: a vote on a missing article and a repeated vote.
    reacts += [(999_999, "g0-user0", 1), (groups[0][0], "g0-user0", 1)]
    k = 5
    got = recommend_articles(spark.createDataFrame(reacts, REACTIONS), spark.createDataFrame(arts, ARTICLES),
                             spark.createDataFrame(accounts, ACCOUNTS), k).collect()
    publishers = {name for name, role, _ in accounts if role == "publisher"}
    group_of = {a: g for g in groups for a in groups[g]}
    voted = {}
    for a, name, _ in reacts:
        voted.setdefault(name, set()).add(a)
    by_user = {}
    for r in got:
        by_user.setdefault(r["username"], []).append(r)
    assert set(by_user) == publishers
    in_group = hits = total = 0
    for name, recs in by_user.items():
        assert sorted(r["rank"] for r in recs) == list(range(1, k + 1))
        assert all(r["article_id"] not in voted[name] and r["article_id"] in group_of for r in recs)
        own = int(name[1])
        in_group += sum(group_of[r["article_id"]] == own for r in recs)
        hits += sum(r["article_id"] in held_out[name] for r in recs)
        total += len(recs)
    assert in_group / total >= 0.8
    # Random picks among a publisher's ~66 unseen articles would hit a held-out like ~6% of the time.
    assert hits / total >= 0.25


def test_heavy_publisher_gets_every_remaining_article(spark):
    # Made up for the test: one publisher has voted on all but three of 200 articles,
    # another on all but twelve; each still gets min(k, unseen) suggestions.
    rng = random.Random(3)
    ids = list(range(1, 201))
    arts = [(a, T0, f"article {a}", "writer") for a in ids]
    accounts = [("heavy", "publisher", None), ("wide", "publisher", None)] + [(f"v{i}", "user", None) for i in range(40)]
    reacts = [(a, "heavy", 1 if a % 2 else -1) for a in ids[3:]]
    reacts += [(a, "wide", 1) for a in ids[:-12]]
    for i in range(40):
        reacts += [(a, f"v{i}", rng.choice((1, -1))) for a in rng.sample(ids, 30)]
    got = recommend_articles(spark.createDataFrame(reacts, REACTIONS), spark.createDataFrame(arts, ARTICLES),
                             spark.createDataFrame(accounts, ACCOUNTS), 5).collect()
    heavy = sorted(r["article_id"] for r in got if r["username"] == "heavy")
    wide = [r for r in got if r["username"] == "wide"]
    assert heavy == [1, 2, 3]
    assert len(wide) == 5 and all(r["article_id"] > 188 for r in wide)


def test_best_items_match_all_products(spark, monkeypatch):
    # Made up for the test: several blocks of users and items, lists of two lengths, one longer than there are good items.
    monkeypatch.setattr(recommend, "USERS", 20)
    monkeypatch.setattr(recommend, "ITEMS", 5000)
    monkeypatch.setattr(recommend, "ITEM_BLOCKS", 1)
    rng = np.random.default_rng(4)
    users, items = rng.normal(size=(50, 4)).astype("f"), rng.normal(size=(11_000, 4)).astype("f")
    lengths = [5 if u % 3 else 40 for u in range(50)]
    rows = [(u, x.tolist(), n) for u, (x, n) in enumerate(zip(users, lengths, strict=True))]
    got = recommend.best_items(spark.createDataFrame(rows, "id int, features array<float>, length int"),
                               spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(items)], "id int, features array<float>")).toPandas()
    assert len(got) <= 3 * sum(lengths) + 3  # no more than a list for each task
    for u, n in enumerate(lengths):
        found = got[got.uid == u].nlargest(n, "score")
        assert found.iid.tolist() == np.argsort(-(items @ users[u]))[:n].tolist()


def test_pairs_between_components_miss_no_link(spark):
    rng = random.Random(9)
    sets = {}
    for node in range(0, 120, 2):  # made up for the test: sets of all sizes with a partner that differs in a few members
        sets[node] = set(rng.sample(range(400), rng.randint(1, 90)))
        sets[node + 1] = set(list(sets[node])[rng.randint(0, 6):]) | set(rng.sample(range(400), rng.randint(0, 6))) or {1}
    rows = [(n, n // 3, len(x), s) for n, x in sets.items() for s in x]
    got = {tuple(r) for r in pairs_between_components(spark.createDataFrame(rows, "node long, component long, size int, shingle long"), 0.8).collect()}
    links = {(a, b) for a in sets for b in sets if a < b and a // 3 != b // 3 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(links) > 10 and links <= got


def test_texts_around_one_template_do_not_meet(spark):
    rows = [(n, n, 350, s) for n in range(40) for s in [*range(300), *range(1000 * n + 1000, 1000 * n + 1050)]]
    assert pairs_between_components(spark.createDataFrame(rows, "node long, component long, size int, shingle long"), 0.8).isEmpty()
