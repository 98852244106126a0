"""Near-duplicate groups against a comparison of all pairs, on made-up texts."""

import random
from math import comb

from uriage.llm import near_dedup


def shingles(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def made_up_rows(seed, size):
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(900)]
    sources = [rng.choices(words, k=k) for k in (3, 5, 9, 60, 150, 300)]
    rows = []
    for i in range(size):
        picked = list(rng.choice(sources)) if rng.random() < 0.7 else rng.choices(words, k=rng.randint(1, 80))
        for _ in range(rng.choice([0, 0, 1, 2, 4])):
            picked[rng.randrange(len(picked))] = rng.choice(words)
        rows.append((i, " ".join(picked)))
    return rows


def test_equals_comparison_of_all_pairs(spark):
    rows = made_up_rows(4, 400) + [(900, None), (901, ""), (902, " \n"), (903, ""), (904, "One two"), (905, "one\tTWO"), (906, "w " * 50_000)]
    documents = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, kept long").repartition(6)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(documents, 85).collect()}
    assert got == brute_force(rows, 85)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (5, "a b c d e f"), (7, "other")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["doc_id"] or -1), r["component_id"] or -1, r["kept"]) for r in near_dedup.near_duplicates(documents).collect())
    assert got == [(-1, -1, True), (2, 2, True), (2, 2, True), (5, 2, False), (7, 7, True)]
    assert near_dedup.near_duplicates(documents.limit(0)).collect() == []


def test_similarity_of_signatures_is_close_to_that_of_sets():
    rng = random.Random(8)
    words = [f"w{n}" for n in range(5000)]
    for share in (0.5, 0.8, 0.95):
        text = rng.choices(words, k=2000)
        other = text[: int(2000 * share)] + rng.choices(words, k=2000 - int(2000 * share))
        texts = [" ".join(text), " ".join(other)]
        a, b = map(shingles, texts)
        packed = near_dedup.signatures(near_dedup.T.shingle_sets(near_dedup.pa.array(texts)))
        assert abs(near_dedup.similarity(packed[0], packed[1]) - len(a & b) / len(a | b)) < 0.12


def test_estimate_loses_no_more_links_than_the_bands():
    lanes, chance = near_dedup.LANES, 1 / 256
    equal = 0.85 + 0.15 * chance  # of a lane, for two sets of similarity 0.85
    low = [k for k in range(lanes + 1) if (k / lanes - chance) / (1 - chance) < near_dedup.lowest_estimate(85)]
    by_estimate = sum(comb(lanes, k) * equal**k * (1 - equal) ** (lanes - k) for k in low)
    assert by_estimate <= (1 - equal**near_dedup.ROWS) ** near_dedup.BANDS


def test_a_block_of_near_copies_returns_fewer_links_than_members():
    rng = random.Random(2)
    base = rng.choices([f"w{n}" for n in range(5000)], k=400)
    texts = []
    for _ in range(150):  # each differs from most others by just too much or just little enough
        words = list(base)
        for k in rng.sample(range(400), rng.choice([2, 4, 6])):
            words[k] = rng.choice(base)
        texts.append(" ".join(words))
    pa = near_dedup.pa
    sets = near_dedup.T.shingle_sets(pa.array(texts))
    n = len(sets)
    rows = pa.record_batch({
        "cell": pa.array([1] * n), "side": pa.array([2] * n), "band_no": pa.array([0] * n), "rep": pa.array(range(n)),
        "component": pa.array(range(n)), "signature": pa.array([s.tobytes() for s in near_dedup.signatures(sets)]),
        "shingles": pa.array([s.view("int64") for s in sets]),
    })
    links = [r for batch in near_dedup._apart(near_dedup.lowest_estimate(85), 85)([rows]) for r in batch.to_pylist()]
    expected = brute_force(list(enumerate(texts)), 85)
    assert 0 < len(links) < n == len(links) + len({c for _, c, _ in expected.values()})
