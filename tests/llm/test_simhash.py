"""Near-duplicate groups against brute force over all pairs."""

import random

import pytest
import xxhash

from rowmill.llm import simhash
from rowmill.llm.components import connected_components


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = [w for w in "".join(c if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64 if bits >> 63 else 0)


@pytest.mark.parametrize("text", [None, "", " \n", "One", "É x", "a b c", "A b C d\te\nf", "x " * 5000, "a\x1cb   c d e"])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    rng.shuffle(links)
    links = [(a, b) for a, b in links if a != b]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == roots({n for pair in links for n in pair}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowded", [2, 256])
def test_links_match_all_pairs(spark, crowded):
    rng = random.Random(5)
    found = {0, -1, 7}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(25):
            fp = centre
            for _ in range(rng.randrange(5)):
                fp ^= 1 << rng.randrange(64)
            found.add(fp - (1 << 64 if fp >> 63 else 0))
    fps = sorted(found)
    near = {(a, b) for a in fps for b in fps if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = simhash.linked_fingerprints(spark.createDataFrame([(f,) for f in fps], "fp long"), crowded=crowded).collect()
    assert len(got) == len(near)
    assert {tuple(r) for r in got} == near


def test_groups_with_odd_rows(spark):
    # Texts made up for the test.
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base.upper()), (9, base + " w"), (4, "quite another text here"), (8, None), (2, " \n"), (7, ""), (4, "quite another text here"), (None, base)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert {(8, 2), (2, 2), (7, 2), (4, 4), (3, 3), (5, 3), (None, 3)} <= got
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None and i != 9) == [2, 3, 4] and ids.count(None) == 1
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0
