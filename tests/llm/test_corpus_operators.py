"""Line and document deduplication, decontamination, packing, search, archives."""

import base64
import collections
import hashlib
import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableload.llm import archives, decontamination, line_dedup, near_duplicates, packing, vector_search
from tableload.llm.components import components

TEXTS = "doc_id long, text string"


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (300, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 50)} | {300: 200}


def test_close_lines_share_a_segment_and_are_confirmed():
    rng = random.Random(3)
    for _ in range(1500):
        a, b = sorted(("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(2)), key=len)
        distance = edit_distance(a, b)
        for edits in (1, 2, 3):
            assert line_dedup.within_edits(a, b, edits) == line_dedup.within_edits(b, a, edits) == (distance <= edits)
            if distance <= edits < len(a) - 1:
                own = {(len(a), i, a[s:e]) for i, (s, e) in enumerate(line_dedup.segment_bounds(len(a), edits))}
                assert own & {(n, i, b[s:e]) for n, i, s, e in line_dedup.probe_bounds(len(b), edits)}


def test_line_keys_are_those_of_spark(spark):
    lines = ["", "a line", "é😀 " * 30]
    table = spark.createDataFrame(list(enumerate(lines)), TEXTS)
    assert {r[0]: r[1] for r in table.selectExpr("doc_id", "xxhash64(text)").collect()} == dict(enumerate(map(line_dedup.line_key, lines)))


def test_close_lines_equal_all_pairs(spark):
    rng = random.Random(5)
    lines = ["".join(rng.choice("abcdef ") for _ in range(n)) for n in (20, 21, 22, 60, 85, 150, 300, 2000)]
    for base in list(lines):
        for edits in (1, 2, 2, 3, 4):
            line = base
            for k in range(edits):
                at = rng.randrange(len(line)) if edits != 2 else len(line) * k // edits
                line = line[:at] + rng.choice(["", "X", line[at : at + 1] + "Y"]) + line[at + 1 :]
            lines.append(line)
    lines = sorted({line for line in lines if len(line) >= line_dedup.SHORTEST})
    documents = spark.createDataFrame([(i % 7, line) for i, line in enumerate(lines)], TEXTS)
    keys = {line_dedup.line_key(line): i for i, line in enumerate(lines)}
    found = {tuple(sorted((keys[r.a], keys[r.b]))) for r in line_dedup.near_lines(documents).collect()}
    near = lambda a, b: abs(len(a) - len(b)) <= 2 and (len(a) < 500 or a[:9] == b[:9] or a[-9:] == b[-9:])
    pairs = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines)) if near(lines[i], lines[j])]
    assert found == {(i, j) for i, j in pairs if edit_distance(lines[i], lines[j]) <= line_dedup.MAX_EDITS}
    assert len(found) > 10


def test_long_lines_are_compared_fast():
    line = "ab" * 80000
    assert line_dedup.within_edits("X" + line + "Y", line, 2) and not line_dedup.within_edits("XY" + line[2:] + "Z", line[:-1] + "VW", 2)


def test_repeated_lines_go_but_copies_stay_whole(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        lines = ["".join(rng.choice("abcdef ") for _ in range(60)) for _ in range(6)]
        lines.insert(2, f"All rights reserved by nobody {i % 4}.")
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, rows[0][1]), (104, "short\n\nshort\n")]
    documents = spark.createDataFrame([(i, t, 5) for i, t in rows], TEXTS + ", repeated int")
    cleaned = line_dedup.without_repeated_lines(documents)
    assert cleaned.columns == documents.columns
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    for i, text in rows:
        expected = text
        if 0 < i < 40:
            expected = "\n".join(line for line in text.split("\n") if "rights" not in line)
        elif i == 104:
            expected = "short\n\n"
        assert kept[i] == expected, i
    assert line_dedup.without_repeated_lines(documents.limit(0)).count() == 0


def test_pages_of_boilerplate_from_several_sources_lose_it(spark):
    rng = random.Random(8)
    sources = [["".join(rng.choice("abcdef ") for _ in range(70)) for _ in range(5)] for _ in range(3)]
    mixed = [sources[0][1], "a line of its own, found nowhere else", sources[1][2], sources[2][3]]
    rows = [*enumerate("\n".join(lines) for lines in sources), (3, "\n".join(mixed)), (4, "\n".join(sources[0]))]
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, TEXTS)).collect()}
    assert cleaned == dict(rows) | {3: mixed[1]}


def word_sets(rows):
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        yield i, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(150)]
    rows = []
    for i in range(70):
        text = list(base)
        for _ in range(rng.randint(0, 5)):
            text[rng.randrange(150)] = rng.choice(words)
        rows.append((i * 3, " ".join(text)))
    rows += [(1000, None), (1001, ""), (1002, "  "), (1003, "a b"), (1004, "A\tB"), (1005, "é É"), (1006, "é é")]
    sets = dict(word_sets(rows))
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    documents = spark.createDataFrame([(*r, 1) for r in rows], TEXTS + ", component int")
    found = near_duplicates.near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), root(i), i == root(i)) for i, s in sets.items()}
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns and {r.doc_id for r in kept.collect()} == {i for i in sets if root(i) == i}


def test_parities_never_exceed_the_difference_of_two_sets(spark):
    rng = np.random.default_rng(4)
    pairs, differences = [], []
    for size in (1, 5, 100, 3000):
        for changed in (0, 1, size // 2, size):
            members = rng.integers(0, 2**63, size + changed).astype(np.uint64)
            one, other = np.unique(members[:size]), np.unique(members[changed:])
            pairs.append((near_duplicates.parities(one).tolist(), near_duplicates.parities(other).tolist()))
            differences.append(len(np.setxor1d(one, other)))
    table = spark.createDataFrame(pairs, "a array<long>, b array<long>").coalesce(1)
    bounds = [r[0] for r in table.select(near_duplicates.differing(table.a, table.b)).collect()]
    assert all(bound <= difference for bound, difference in zip(bounds, differences, strict=True))
    assert bounds[0] == 0 and bounds[10] > 60


def test_circulant_signature_estimates_similarity():
    rng = np.random.default_rng(1)
    agreeing = []
    for _ in range(100):
        members = rng.integers(0, 2**63, 350).astype(np.uint64)
        one, other = near_duplicates.signature(members[:300]), near_duplicates.signature(members[50:])
        agreeing.append((one == other).mean())
    assert abs(np.mean(agreeing) - 250 / 350) < 0.02


def test_reordered_benchmark_passages_are_found(spark):
    rng = random.Random(8)
    words = [f"term{i}" for i in range(5000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(30))) for i in range(5)] + [(5, None), (6, ""), (7, "too short")]
    filler = lambda: " ".join(rng.choice(words) for _ in range(200))
    passage = items[2][1].split()
    reordered = " ".join(passage[20:] + passage[10:20] + passage[:10]).upper()
    rows = [(0, filler()), (1, f"{filler()} {items[1][1]}, {filler()}"), (2, f"{filler()} {reordered} {filler()}")]
    rows += [(3, filler() + " " + " ".join(passage[:10])), (4, None), (5, ""), (6, "too short")]
    documents = spark.createDataFrame([(*r, 0.5) for r in rows], TEXTS + ", coverage double")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents, benchmark).collect()} == {(1, 1), (2, 2)}
    assert {r.doc_id for r in decontamination.without_benchmark(documents, benchmark).collect()} == {0, 3, 4, 5, 6}
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("longest", [1024, 300])
def test_plan_packs_every_piece_near_the_bound(longest):
    lengths = np.random.default_rng(1).integers(1, longest + 1, 20000)
    plan = packing.plan_sequences(collections.Counter(lengths.tolist()))
    used = collections.Counter()
    for times, content in plan:
        assert sum(content) <= 1024
        for length in content:
            used[length] += times
    assert used == collections.Counter(lengths.tolist())
    assert sum(times for times, _ in plan) <= 1.01 * lengths.sum() / 1024 + 1


def test_packed_ids_are_those_of_the_tokenizer(spark):
    texts = [None, "", "a<|endoftext|>b", "word " * 1023, "word " * 1024, " b" * 5000, "same", "same", "a <|endoftext|>" + " " * 1_000_000 + "b  <|endoftext|> c"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], TEXTS + ", length string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.packed_sequences(documents, path).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 1024 for r in own[1:])
    assert packing.packed_sequences(documents.limit(0), path).count() == 0


def test_documents_are_encoded_and_ranked_by_the_same_workers(spark, monkeypatch):
    monkeypatch.setattr(packing, "ranked_in_task", None)
    documents = spark.range(600, numPartitions=2).selectExpr("id AS doc_id", "repeat('word ', int(id % 7)) AS text")
    rows = packing.packed_sequences(documents).collect()
    assert len(rows) == len({(r.sequence_id, r.offset) for r in rows}) == 600


def test_packing_leaves_pieces_where_they_are(spark, capsys):
    lengths = np.random.default_rng(2).integers(1, 1025, 3000).tolist() + [7] * 3000
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "piece long, length long").repartition(5)
    packed = packing.pack(pieces)
    sequences = collections.defaultdict(list)
    for r in packed.collect():
        assert r.length == lengths[r.piece]
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == len(lengths)
    for places in sequences.values():
        starts, sizes = zip(*sorted(places))
        assert [*starts] == [sum(sizes[:i]) for i in range(len(sizes))] and sum(sizes) <= 1024
    packed.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_placed_pieces_carry_one_count_each(spark, capsys):
    packing.pack(spark.createDataFrame([(0, 5), (1, 9)], "piece long, length long")).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "map_from_entries" not in plan


def test_nearest_vectors_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 120)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = random.Random(1)
    rows = [(i, [rng.randint(-2, 2) / 256 for _ in range(3)]) for i in range(300)]
    rows += [(300, None), (350, [float("nan"), 0.0, 0.0]), (400, [None, 1.0, 1.0]), (450, [1.0])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")
    matrix = np.floor(np.array([v for _, v in rows[:300]]) * 256)
    expected = set()
    for query in range(0, 300, 50):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    found = vector_search.search(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert len(found) == 30 and {tuple(r) for r in found} == expected
    assert vector_search.search(vectors.limit(0), vectors).count() == 0


def test_large_components_are_scored_exactly(spark):
    rng = random.Random(2)
    sizes = [1.0, 20_000.0, 2.0**30, 1e20]
    rows = [(i, [float(np.float32(rng.uniform(-1, 1) * rng.choice(sizes))) for _ in range(3)]) for i in range(200)]
    rows += [(i, rows[i % 7][1]) for i in range(200, 230)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(Fraction(x) * 256) for x in v] for i, v in rows}
    expected = set()
    for query in range(0, 230, 50):
        scores = {i: sum(a * b for a, b in zip(v, whole[query], strict=True)) for i, v in whole.items() if i != query}
        scores = {i: min(max(s, -(2**63)), 2**63 - 1) for i, s in scores.items()}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        expected |= {(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.search(vectors, vectors.where("vec_id % 50 = 0")).collect()} == expected


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for k in range(9):
        row = lambda i: (str(rng.randint(0, 9)), "", rng.randint(0, 99), 0, "", "", None, "a", i)
        runs = [sorted((row(i) for i in range(rng.randint(0, 6))), key=archives.capture_order) for _ in range(k)]
        assert list(archives.merge_runs(runs)) == sorted(sum(runs, []), key=archives.capture_order)


def test_archives_round_trip(spark, tmp_path):
    rows = [
        (5, None, None), (3, "http://a.b/x\r\n y", ""), (9, "http://B.a?q", "é\r\n\r\nWARC/1.1\r\n"),
        (2, "http://b.a?q", "é\r\n\r\nWARC/1.1\r\n"), (7, "x", "z" * 100000), (8, "http://b.a/", "one page"),
    ]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")
    archives.write_archives(pages, f"{tmp_path}/some", archive_bytes=50_000)
    found = archives.read_captures(spark, f"{tmp_path}/some").collect()
    first = {}
    for i, _, html in rows:
        first[html or ""] = min(i, first.get(html or "", i))
    expected = {}
    for i, _, html in rows:
        payload, source = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[i] = (len(payload), digest, *(("response", None) if source == i else ("revisit", source)))
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected
    order = [(r.url_key, r.captured_at, r.page_id) for r in found]
    assert order == sorted(order)
    archives.write_archives(pages.limit(0), f"{tmp_path}/none")
    assert archives.read_captures(spark, f"{tmp_path}/none").count() == 0
