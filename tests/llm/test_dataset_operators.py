"""The dataset manifest, phrase mining and document fingerprints."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableload.llm import fingerprints, manifest, phrases
from tableload.llm.word_hashes import RangeHashes

TEXTS = "doc_id long, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root over the nodes, and each node's siblings level by level."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, proof in zip(at, proofs):
            run = nodes[i - i % 8 : i - i % 8 + 8]
            proof.append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
        at = [i // 8 for i in at]
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def test_manifest_equals_a_plain_tree(spark):
    rng = random.Random(3)
    groups = {None: 1, "": 2, "a": 9, "b": 700, "z": 65, "é": 64}
    ids = iter([rng.randrange(-(2**62), 2**62) for _ in range(400)] + rng.sample(range(-500, 500), 500))
    rows = [(next(ids), group, sha(f"{group}{i}"), "x", i) for group, count in groups.items() for i in range(count)]
    leaves = spark.createDataFrame(rows, "id long, lang string, leaf string, root string, total int").repartition(5)
    found = manifest.with_proofs(leaves, "id", "lang", "leaf", block=8)
    found = found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("places"), F.col("siblings")))
    members = {group: sorted(r for r in rows if r[1] == group) for group in groups}
    subroots = {group: tree([r[2] for r in own]) for group, own in members.items()}
    root, upper = tree([subroots[group][0] for group in groups])
    expected = {}
    for group, above in zip(groups, upper):
        for row, proof in zip(members[group], subroots[group][1]):
            expected[row[0]] = (row[2], row[4], subroots[group][0], root, ["".join(run) for run in proof + above], root)
    assert {r.id: (r.leaf, r.total, r.subroot, r.root, r.siblings, r.folded) for r in found.collect()} == expected


def test_rows_that_share_an_id_have_one_leaf(spark):
    rows = [(1, "a", "same"), (1, "a", "same"), (2, "a", "one"), (2, "a", "other"), (None, "a", None), (3, None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaves = documents.withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("text")))
    found = manifest.with_proofs(leaves, "doc_id", "lang", "leaf")
    folded = manifest.folded_root(F.col("leaf"), F.col("places"), F.col("siblings"))
    verified = collections.Counter((r.doc_id, r.ok) for r in found.select("doc_id", (folded == F.col("root")).alias("ok")).collect())
    assert verified == {(1, True): 2, (2, True): 1, (2, False): 1, (None, True): 1, (3, True): 1}
    assert documents.select(manifest.leaf_digest(F.col("doc_id"), F.col("text"))).first()[0] == sha("1:14:same")
    assert manifest.with_proofs(leaves.limit(0), "doc_id", "lang", "leaf").count() == 0


def plain_collocations(rows, least, per_language):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang][tuple(words[i : i + k])] += 1
    found = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {(p[s : s + m], a) for p, a in frequent.items() for m in range(2, len(p)) for s in range(len(p) - m + 1)}
        best = []
        for p, a in frequent.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:per_language], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("least", [3, 40])
def test_phrases_equal_plain_counting(spark, least):
    rng = random.Random(7)
    words = ["New", "york", "é", "É", "of", "the", "a", "\x00", "x" * 50, "don't", " "]
    gaps = [" "] * 8 + ["\t", "  ", ", ", ".", "\r\n", "\x0b"]
    rows = []
    for i in range(300):
        length = 200000 if i == 7 else rng.randint(0, 40)
        rows.append((rng.choice(["en", "de", None, "und", ""]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(length))))
    rows += [("en", None), ("en", ""), (None, " " * 50000), *[("en", "one and the same text, again and again")] * 40]
    documents = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "lang string, text string, phrase string, n int").repartition(3)
    found = phrases.collocations(documents, least, 150)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, least, 150)


def test_a_full_filter_loses_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(phrases, "filter_of", lambda *_: phrases.HashFilter([(i, b"\xff" * 4096) for i in range(2048)]))
    rows = [("en", "the cat sat on the mat")] * 5 + [("en", "on the mat the cat sat"), ("fr", "le chat")]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"), 5)
    assert {tuple(r) for r in found.collect()} == plain_collocations(rows, 5, 2000)
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_tallies_add_up_whatever_stays(monkeypatch):
    monkeypatch.setattr(phrases, "HELD", 50)
    rng = random.Random(8)
    values = [min(rng.randrange(1, 2000), rng.randrange(1, 2000)) for _ in range(5000)] + [7] * 500
    tally, sent = phrases.Tally(), []
    for i in range(0, len(values), 11):
        sent += tally.add(np.array(values[i : i + 11], np.uint64))
        assert len(tally.hashes) <= 50
    sent.append(tally.settled(last=True))
    total = collections.Counter()
    for rows in sent:
        for value, n in rows.itertuples(index=False):
            total[value] += n
    assert total == collections.Counter(values)
    assert sum((rows["hash"] == 7).sum() for rows in sent[-40:]) == 1


def test_range_hashes_depend_only_on_the_values():
    values = np.random.default_rng(1).integers(0, 3, 3000).astype(np.uint64)
    hashes, seen = RangeHashes(seed=1), {}
    for length in (1, 2, 5, 9):
        starts = np.arange(len(values) - length)
        for start, found in zip(starts, hashes.of(values + np.uint64(7), starts, starts + length).tolist()):
            assert seen.setdefault(values[start : start + length].tobytes(), found) == found
    assert len(set(seen.values())) == len(seen)


def test_fingerprints_tell_how_alike_texts_are(spark):
    rng = random.Random(5)
    draw = lambda count: [f"w{rng.randrange(3000)}" for _ in range(count)]
    rows, shares = [], [0.0, 0.5, 0.9, 1.0]
    for _ in range(25):
        base = draw(400)
        rows += [(" ".join(base), " ".join(base[: int(400 * share)] + draw(400 - int(400 * share))), share) for share in shares]
    pairs = spark.createDataFrame(rows, "one string, other string, share double")
    prints = pairs.select("share", *[fingerprints.fingerprint(F.col(c)).alias(c) for c in ("one", "other")])
    alike = {r[0]: r[1] for r in prints.groupBy("share").agg(F.avg(fingerprints.likeness(F.col("one"), F.col("other")))).collect()}
    assert alike[1] == 1 and all(abs(alike[share] - share) < 0.08 for share in shares)


def test_odd_texts_have_fingerprints(spark):
    texts = [None, "", " \n\t", "Word", "word", "two words", "a b " * 300000, " " * 3000000 + "word", "é"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], TEXTS).select(
        "doc_id", fingerprints.as_text(fingerprints.fingerprint(F.col("text"))).alias("print")
    )
    prints = {r.doc_id: r.print for r in found.collect()}
    assert prints[0] == prints[1] == prints[2] == "0" * 64 and all(re.fullmatch("[0-9a-f]{64}", p) for p in prints.values())
    assert prints[3] == prints[4] == prints[7] and len(set(prints.values())) == 5


def test_block_tables_find_every_close_fingerprint(spark):
    rng = random.Random(9)
    flip = lambda value, count: value ^ sum(1 << bit for bit in rng.sample(range(256), count))
    base = [rng.getrandbits(256) for _ in range(4)]
    values = [flip(value, rng.randint(0, 9)) for value in base for _ in range(40)] + base * 3
    lanes = lambda value: [int.from_bytes((value >> shift & (2**64 - 1)).to_bytes(8, "big"), "big", signed=True) for shift in (192, 128, 64, 0)]
    table = spark.createDataFrame([(i, lanes(v)) for i, v in enumerate(values)] + [(-1, None)], "doc_id long, fingerprint array<long>")
    for radius in (0, 3, 10):
        found = fingerprints.within_radius(table.where("doc_id % 5 = 0"), table, radius).collect()
        apart = {(i, j): (values[i] ^ values[j]).bit_count() for i in range(0, len(values), 5) for j in range(len(values)) if i != j}
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == {(*pair, d) for pair, d in apart.items() if d <= radius}
