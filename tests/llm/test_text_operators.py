"""Quality scores, token counts, personal data and URL rules."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableload.llm import personal_data, quality, token_counts, url_rules

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: good ones are prose, bad ones shout."""
    rng = random.Random(4)
    words = ["river", "stone", "bridge", "light", "garden", "winter", "paper", "glass"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words) for _ in range(60)) + "."
        rows.append((i, text if i % 3 else text.upper().replace(" ", "!! "), int(i % 3 > 0), f"x{i}"))
    rows += [(400, None, None, None), (401, "", None, None)]
    documents = spark.createDataFrame([(i, t, s) for i, t, _, s in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q, _ in rows], "doc_id long, quality int, toxic int")
    return documents, labels, {i: q for i, _, q, _ in rows}


def test_preference_model_separates_held_out_labels(labelled):
    documents, labels, truth = labelled
    model = quality.train(documents, labels)
    scored = quality.with_score(documents, model, "result").withColumn("held_out", quality.held_out(documents["doc_id"])).collect()
    assert len(scored) == 402 and all(0 <= r.result <= 1 for r in scored)
    tested = [r for r in scored if r.held_out and truth[r.doc_id] is not None]
    assert len(tested) > 50
    assert all((r.result >= quality.CUT) == bool(truth[r.doc_id]) for r in tested)


def test_quality_filter_keeps_columns_and_good_documents(labelled):
    documents, labels, truth = labelled
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.collect()} - {400, 401}
    assert ids == {i for i, q in truth.items() if q == 1}


def test_without_both_labels_everything_is_kept(labelled):
    documents, labels, _ = labelled
    assert quality.keep_good(documents, labels.where("quality = 1")).count() == documents.count()
    assert quality.keep_good(documents.limit(0), labels).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    rng = random.Random(5)
    pool = [chr(c) for c in [*range(32, 127)] * 3 + [*range(0, 0x500), *range(0x2000, 0x2100), *range(0x3000, 0x3100), *range(0x1F600, 0x1F640)]]
    texts = ["".join(rng.choice(pool) for _ in range(60)) for _ in range(2000)]
    texts += ["", "<|endoftext|>", "a<|endoftext|> b <|endoftext|>  ", "  \n\n x \t", "don't I'll 's", "a" * 5000, " " * 1_000_000 + "x", "a\x1c\x1fb_ __", "½²٣四"]
    expected = [len(e) for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    documents = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_count(documents, TOKENIZER).collect()}
    assert got == dict(enumerate(expected)) | {-1: 0}


def luhn(digits):
    return sum(d if i % 2 == 0 else (d * 2 - 9 if d > 4 else d * 2) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_search(text):
    """The four certain kinds, with Python's patterns."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_personal_data_equals_plain_patterns(spark):
    # All addresses and numbers here are made up for the test.
    texts = [
        "", "a@b.c_x@d.e.f z@y", "x@y.z 1.2.3.4.5.6.7.8 é😀 4111 1111 1111 1111 and +1 (555) 010-9999.",
        "1" * 20000, "a" * 100000, "a@b.co " * 2000, "001.002.003.255 256.1.1.1", "4111-1111-1111-1111 5", "+12345678 (", "ü@ü.de a.b+c@x-y.z-.q..",
    ]
    rng = random.Random(6)
    texts += ["".join(rng.choice("a@. 1234+-(") for _ in range(300)) for _ in range(200)]
    documents = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    certain = {kind.name for kind in personal_data.BASE_KINDS}
    for row in personal_data.with_personal_data(documents).collect():
        spans = [(s.kind, s.start, s.end) for s in row.personal_data if s.kind in certain]
        assert spans == plain_search(row.text or ""), row.doc_id


def test_checks_and_context_decide_on_other_kinds(spark):
    # Made-up account and phone numbers; the first account passes the mod-97 check.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "call phone 555-123-4567", "serial 555-123-4567"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.personal_data] for r in personal_data.with_personal_data(documents).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["local_phone"], 3: []}


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, in sentences made up for the test.
    numbers = ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"{before}{number}{after}" for number in numbers for before in ("", "to ") for after in ("", " The account", " BIC COBADEFFXXX", " 12 EUR")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.with_personal_data(documents).collect():
        assert [s.text for s in row.personal_data if s.kind == "iban"] == [numbers[row.doc_id // 8]], row.text


def test_no_spans_have_the_digest_of_nothing(spark, tmp_path):
    spark.createDataFrame([(1, None, "x")], "doc_id long, text string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    row = personal_data.find_personal_data(spark, str(tmp_path)).first()
    assert row.base_sha256 == hashlib.sha256(b"").hexdigest() and row.spans == "" and row.n_email == 0


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in url_rules.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_url_rules_equal_a_plain_loop(spark):
    urls = [
        None, "", "x", "http://", "http://NET/", "a://b.net", "a://b.net/", "a://b.net?x/", "http://é.Example.net/en/x://y", "http://q.example.net/de/",
        "http://example.com/de/", "http://xexample.com/de/", "h://a.org/fr/\nx?", "h://..net/", "h://net:80/", "h:///x", "http://NET/",
        "h://" + "a." * 20_000 + "net/",
    ]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    rules = spark.createDataFrame([*url_rules.RULES, (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, rules, "page_id").collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {i: judged(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), "page_id").collect()} == {"allow"}


def test_features_of_nothing_are_zero():
    assert not quality.text_features(None).any() and not quality.text_features("").any()
    assert np.isfinite(quality.feature_matrix(["x", "\n", "😀" * 10000])).all()
