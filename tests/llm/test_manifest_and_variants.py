"""Dataset manifest, spelling variants and SimHash groups against brute-force versions.

All texts and words are made up for the tests.
"""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from ticketflow.llm import dataset_manifest, simhash, spelling_variants, tiles

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, idx string, key string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Groups of 1, 8, 9 and 150 documents, nulls in all columns, empty and long texts, copies and repeated rows."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choice("aeiouklmnrst") for _ in range(draw.randint(1, 9))) for _ in range(60)]
    out = []
    for lang, n in (("en", 150), ("de", 9), ("fr", 8), ("", 1), (None, 5)):
        for _ in range(n):
            text = " ".join(draw.choice(vocabulary) + draw.choice(["", "", "\n ", "\t"]) for _ in range(draw.choice([1, 2, 30, 200])))
            out.append((3 * len(out), draw.choice(["a", None]), lang, draw.choice([len(text), None]), text))
    long = " ".join(draw.choice(vocabulary) for _ in range(60_000))
    out += [(7, "a", "en", 1, None), (8, "a", "en", 1, ""), (10, None, "en", None, " \n"), (11, "a", "de", 5, long), (13, "a", "de", 5, long + " end"),
            (14, "b", "en", 2, out[2][4].upper()), out[4], out[4], (None, "a", "en", 1, "a row without an id"), (None, None, None, None, None)]
    return [(*r, "x", "y", "z") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def proofs(leaves, arity):
    """For each leaf the digests around it up to the top, and the top."""
    steps, nodes, of = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(of):
            first = at - at % arity
            steps[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + arity])))
        nodes, of = [sha(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)], [at // arity for at in of]
    return steps, nodes[0]


@pytest.mark.parametrize("arity", [5, 8])
def test_manifest_matches_a_tree_built_in_memory(docs, rows, arity):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[2]].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0], leaf(r))) for g in names}
    trees = {g: proofs([leaf(r) for r in ordered[g]], arity) for g in names}
    upper, root = proofs([trees[g][1] for g in names], arity)
    expected = []
    for g, above in zip(names, upper):
        for r, steps in zip(ordered[g], trees[g][0]):
            expected.append((r[0], leaf(r), trees[g][1], root, sha(*[b + a for b, a in steps + above])))
    manifest = dataset_manifest.build_manifest(docs, arity=arity)
    got = manifest.verify(docs).collect()
    assert manifest.root() == root
    assert sorted(repr(tuple(r)[:5]) for r in got) == sorted(map(repr, expected))
    # Two different rows have no id; only the one with the lesser digest is found.
    assert [r.doc_id for r in got if not r.verified] == [None]
    assert all((r.folded_root == root) == r.verified for r in got)


def test_changed_and_missing_documents_do_not_verify(docs):
    known = docs.where("doc_id is not null")
    manifest = dataset_manifest.build_manifest(known)
    found = known.where("doc_id != 30").selectExpr("doc_id", "source", "lang", "n_chars", "if(doc_id = 33, concat(text, '.'), text) as text")
    bad = {r.doc_id: r.folded_root for r in manifest.verify(found).where("not verified").collect()}
    assert set(bad) == {30, 33} and bad[30] is None and bad[33] not in (None, manifest.root())


def variants(counts, times=2):
    names, near = list(counts), collections.defaultdict(set)
    cuts = {w: {w[:i] + w[i + 1:] for i in range(len(w))} for w in names}
    for a in names:
        for b in names:
            if a != b and (a in cuts[b] or b in cuts[a] or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1):
                near[a].add(b)
    form = {}
    for w in names:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= times * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return [(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()]


@pytest.mark.parametrize("block", [3, 256])
def test_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block)
    monkeypatch.setattr(tiles, "PACK_ROWS", 2 * block)
    draw = random.Random(1)
    counts = {"".join(draw.choice("aböŸ𝒳") for _ in range(draw.randint(1, 6))): draw.choice([1, 1, 2, 3, 9, 40]) for _ in range(700)}
    counts |= {"b" * 300: 5, "b" * 301: 20, "b" * 299 + "c": 1, "": 4}
    got = spelling_variants.group_variants(spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, variants(counts)))


def test_document_words(docs, rows):
    counts = collections.Counter(w.translate(LOWER) for r in rows for w in re.findall("[A-Za-zÀ-ÿ]+", r[4] or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    got = spelling_variants.document_variants(docs).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, variants(counts)))


def fingerprint(text, k):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(len(words) - k + 1, 1))] if words else []
    bits = [sum(h >> b & 1 for h in hashes) for b in range(64)]
    return sum(1 << b for b, n in enumerate(bits) if 2 * n > len(hashes))


def least_ids(ids, prints, distance=3):
    """The least id that each row reaches over pairs of close fingerprints."""
    code, group = np.array(prints, np.uint64), np.arange(len(prints))
    close = np.bitwise_count(code[:, None] ^ code) <= distance
    for _ in prints:
        group = np.where(close, group, len(prints)).min(1)
    return [min((i for i, other in zip(ids, group) if other == g and i is not None), default=None) for g in group]


@pytest.mark.parametrize("k", [3, 5])
def test_fingerprint_groups_match_all_pairs(docs, rows, k):
    prints = [fingerprint(r[4], k) for r in rows]
    expected = [(r[0], f"{p:016x}", c) for r, p, c in zip(rows, prints, least_ids([r[0] for r in rows], prints))]
    got = simhash.fingerprint_groups(docs, k).drop("key").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_close_fingerprints_share_a_key(spark):
    """Fingerprints around a few centres, dense enough to fill several blocks of one key."""
    draw = random.Random(2)
    centres = [draw.getrandbits(64) for _ in range(3)]
    flipped = lambda c, n: c ^ sum(1 << b for b in draw.sample(range(64), n))
    prints = sorted({flipped(c, draw.choice([0, 1, 2, 3, 5, 9])) for c in centres for _ in range(250)})
    keyed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    keyed = keyed.select("fingerprint", simhash.F.explode(simhash._block_keys(3, 6)).alias("key"))
    links = tiles.compare_in_tiles(keyed, "fingerprint", 20, simhash._linker(3), "a long, b long").distinct()
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    group = [roots.get(p - (1 << 64) if p >> 63 else p, p - (1 << 64) if p >> 63 else p) for p in prints]
    expected = least_ids(list(range(len(prints))), prints)
    assert len(set(zip(group, expected))) == len(set(group)) == len(set(expected))


def test_empty_tables(docs):
    none = docs.where("false")
    manifest = dataset_manifest.build_manifest(none)
    assert manifest.root() is None and manifest.verify(docs).count() == 0
    assert spelling_variants.document_variants(none).count() == 0
    assert simhash.fingerprint_groups(none).count() == 0
