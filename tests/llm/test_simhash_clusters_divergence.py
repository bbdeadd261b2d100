"""Fingerprint groups, exact clusters and source divergence against plain Python, on small tables with odd rows."""

import collections
import hashlib
import math
import re

import pytest
import xxhash

from tidemark.llm import pivot_clusters, simhash, source_divergence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, print long, fingerprint string, n long, key long"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def passage(seed: int, n: int) -> str:
    """Made-up words that no other seed gives."""
    return " ".join(f"w{seed}x{k}" for k in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = passage(1, 400)
    texts = [base, base, base + " end", base.replace("w1x7 ", "Other "), base.upper(), passage(2, 50), None, "", " \n\t ",
             "one two", "One  two", "one", "É é ß 中文 naïve naïve", "x" * 30_000, "x" * 30_000, "a1a a2a\x00b" + "x" * 30_000,
             "apple apple pear", "Apple pear fig", "apple fig pear plum", "apple plum", passage(3, 6_000)]
    rows = [(k, t, ("en", "de", None)[k % 7 // 3], None if k % 5 == 4 else f"s{k % 3}", 1, "clash", 2, 3) for k, t in enumerate(texts)]
    rows += [rows[0], (None, base, "en", "s1", 1, "clash", 2, 3), (None, "alone here now", "only", "none", 1, "", 2, 3)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [512, 1])
def test_fingerprint_groups_equal_all_pairs(docs, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    monkeypatch.setattr(simhash, "TILES_AT_ONCE", tile)
    data = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(data)))
    for a in range(len(data)):
        for b in range(a):
            if (data[a][1] ^ data[b][1]).bit_count() <= 3:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(data, group) if h == g and i is not None), default=None) for g in group}
    wanted = collections.Counter((i, f"{p:016x}", least[g]) for (i, p), g in zip(data, group))
    assert collections.Counter(map(tuple, simhash.near_copies(docs).collect())) == wanted


def test_fingerprints_of_near_values_link_across_tiles(spark):
    """Values that differ from others in one to four bits, many of them in each neighbourhood."""
    centre = 0x0F0F_3C3C_55AA_1234
    values = {centre} | {centre ^ (1 << a) ^ (1 << b) for a in range(0, 60, 7) for b in range(60)}
    far = centre ^ (2 ** 62 - 2 ** 40)
    values |= {far, far ^ 0b1111, far ^ 0b111 << 20}
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "print long")).collect()
    links = [tuple(link) for link in links]
    assert all((a in values) and (b in values) for a, b in links)
    reached, before = {centre}, 0
    while len(reached) > before:
        before = len(reached)
        reached |= {x for link in links if set(link) & reached for x in link}
    assert reached == values - {far, far ^ 0b1111, far ^ 0b111 << 20}
    assert {frozenset(link) for link in links if far in link} == {frozenset((far, far ^ 0b111 << 20))}


def test_small_tables_give_small_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert simhash.near_copies(docs).count() == 0
    assert source_divergence.source_divergence(docs).count() == 0
    vectors = "vec_id long, embedding array<float>, cluster int"
    assert pivot_clusters.cluster_vectors(spark.createDataFrame([], vectors)).count() == 0
    one = pivot_clusters.cluster_vectors(spark.createDataFrame([(7, [1.0] * 64, 3)], vectors)).collect()
    assert [(r.vec_id, r.cluster, r.distance, r.inertia) for r in one] == [(7, 0, 0, 0)]


def test_clusters_equal_plain_python(spark):
    vectors = [[math.sin(k * (j + 3) * 0.7) + k % 4 for j in range(5)] for k in range(300)]
    rows = list(enumerate(vectors)) + [(900, None), (901, []), (902, [1.0] * 4), (903, [1.0] * 4 + [None]),
                                       (904, [math.nan] * 5), (905, [math.inf] * 5), (906, [1e30] * 5), (None, [9.0] * 5),
                                       (4, vectors[4]), (4, vectors[5]), (910, [0.0] * 5), (911, [0.0] * 5)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 5 and None not in v and max(v) < 1e9]
    first = sorted((hashlib.sha256(f"5:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    centroids = [v for _, v in first[:6]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(4):
        groups = collections.defaultdict(list)
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        for k, members in groups.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    placed = [(i, *nearest(v)) for i, v in kept]
    own = collections.Counter()
    for _, distance, k in placed:
        own[k] += distance
    wanted = collections.Counter((i, k, d, own[k], sum(own.values()), tuple(centroids[k])) for i, d, k in placed)
    found = pivot_clusters.cluster_vectors(table, clusters=6, rounds=4, size=5, seed=5).collect()
    assert collections.Counter((*r[:5], tuple(r[5])) for r in found) == wanted


@pytest.mark.parametrize("limit", [1 << 18, 3, 0])
def test_source_divergence_equals_plain_python(docs, monkeypatch, limit):
    monkeypatch.setattr(source_divergence, "TRANSDUCER_TERMS", limit)
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 4)
    count, having = collections.defaultdict(collections.Counter), collections.Counter()
    for r in docs.collect():
        terms = TERM.findall(lower(r.text))
        count[r.lang or "", r.source or ""].update(terms)
        having.update((r.lang or "", t) for t in set(terms))
    wanted = []
    for lang in {lang for lang, _ in count}:
        kept = [t for (own, t), n in having.items() if own == lang and n >= 3]

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own = {source: counts for (of, source), counts in count.items() if of == lang}
        p, q = {s: share(c) for s, c in own.items()}, share(sum(own.values(), collections.Counter()))
        value = lambda one, other, t: (one[t] - other[t]) ** 2 // other[t]
        for s in own:
            pairs = sorted((-sum(value(p[s], p[o], t) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((-value(p[s], q, t), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:2]
            for part, ranked in (("pair", pairs), ("term", terms)):
                wanted += [(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(ranked)]
    found = source_divergence.source_divergence(docs, top=2)
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(wanted)
    assert any(w[2] == "term" for w in wanted)
