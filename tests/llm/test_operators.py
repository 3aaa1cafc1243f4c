"""Every corpus operator against a plain version of its rule, over small tables with odd rows.

All texts, pages, addresses and personal data here are made up for the tests.
"""

import os
import random
import re

import pytest

from ratewise.llm import bpe, fingerprints, host_rules, html_text, near_copies, packing, personal_data, quality, url_filter, warc

ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b c d e f g", "A B C D E F G", "x " * 5000, "<|endoftext|> it's  \n 12é 日本", "mail me@x.org +1 (017) 555-7713"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    base = [f"word{rng.randrange(400)}" for _ in range(60)]
    copies = []
    for _ in range(40):  # near copies on both sides of the threshold
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(60)] = f"new{rng.randrange(10**6)}"
        copies.append(" ".join(words))
    texts = ODD_TEXTS + copies
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 2}", k, "extra") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long, node string")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(docs, texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    first = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both) and first[a] < first[b]:
                    first[b], changed = first[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert got == {k: (len(sets[k]), first[k]) for k in sets}


def test_tokens_equal_the_library_and_decode_to_the_text(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    for row in bpe.encode(docs, path, decoded=True).collect():
        ids = [int.from_bytes(row.token_ids[k:k + 4], "little") for k in range(0, len(row.token_ids), 4)]
        assert ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded == texts[row.doc_id]


def test_packing_places_every_piece_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    cut = packing.pieces(bpe.encode(docs, path), capacity=64)
    rows = packing.pack(cut, capacity=64).toPandas()
    assert len(rows) == cut.count()
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) * 1.1 + 1


def test_personal_data_is_found_and_redacted(spark):
    rows = [(0, None), (1, ""), (2, "a@b.c@d.e é 1.2.3.4.5.6.7.8 300.1.1.1"), (3, "4111 1111 1111 1111, 4111 1111 1111 1112"),
            (4, "+1 (017) 555-7713 call (555) 123-4567"), (5, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"')]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal_data.find(made).select("row.doc_id", personal_data.listed("spans").alias("s")).collect()}
    assert found == {0: "", 1: "", 2: "email:0:5,ip:12:19,ip:20:27", 3: "card:0:19", 4: "phone:0:17,phone:23:37", 5: "secret:9:49"}
    hidden = {r.doc_id: r.text for r in personal_data.redact(made).collect()}
    assert hidden[0] is None and hidden[3] == "[CARD], 4111 1111 1111 1112" and hidden[5] == 'token = "[SECRET]"'


def test_a_key_that_holds_a_card_number_is_redacted_whole(spark):
    made = spark.createDataFrame([(0, 'token = "04dbebab4111111111111111ab85687d33eeaaf9"')], "doc_id long, text string")  # made up for the test
    assert personal_data.find(made).select(personal_data.listed("spans")).first()[0] == "card:17:33,secret:9:49"
    assert personal_data.redact(made).first().text == 'token = "[SECRET]"'


def test_places_of_many_matches_and_columns_of_any_name(spark):
    text = "é, " + ", ".join(f"{k} a{k}@b.org {k % 300}.1.2.3" for k in range(1000))
    made = spark.createDataFrame([(0, text, "x", "y", "z")], "doc_id long, text string, spans string, merged string, row string")
    listed = personal_data.find(made).select(personal_data.listed("base_spans")).first()[0].split(",")
    want = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[a-z0-9]+@b\.org", text)]
    want += [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"([0-9]+)\.1\.2\.3", text) if int(m[1]) < 256]
    assert sorted(listed) == sorted(want)
    hidden = personal_data.redact(made)
    assert hidden.columns == made.columns and hidden.first()[2:] == ("x", "y", "z") and "[EMAIL]" in hidden.first().text


def test_archives_return_what_was_written(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://b c\r\n", "é" * 200_000), (4, "x", None), (5, "x", "")]
    made = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read(warc.write(made, f"file://{tmp_path}/archive")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}
    assert bytes(got[3].payload) == pages[2][2].encode() and got[1].payload_bytes == 4 and got[1].payload_digest == got[2].payload_digest


def test_the_host_tells_where_the_article_is(spark):
    page = lambda text: (f"<body><div class=top-7><p>{'Unmarked offer of the day. ' * 3}</div><nav>Menu</nav>"
                         f"<div class='post-1 text'><p>{text}<p>R&amp;D  end</div><footer>c</footer></body>")
    rows = [(k, "http://h.org/", page("Long article text. " * 30)) for k in range(9)] + [(9, "http://h.org/", page("Short.")), (10, None, None)]
    got = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == "Short.\nR&D end" and got[10] == "" and got[0].startswith("Long article")


def test_the_host_tells_it_for_any_number_of_templates(spark):
    page = lambda name, text: (f"<body><nav>{'Menu ' * 100}</nav><div class=offer><p>{'Unmarked offer of the day. ' * 3}</div>"
                               f"<div class='{name}'><p>{text}</div></body>")
    names = [chr(97 + k // 26) + chr(97 + k % 26) + "x" for k in range(70)]
    rows = [(k, "http://h.org/", page(name, text)) for k, (name, text) in enumerate(
        (name, text) for name in names for text in ["Short.", *(f"Long article text {n}. " * 30 for n in range(8))])]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).filter("page_id % 9 = 0").collect()
    assert [r.text for r in got] == ["Short."] * 70


def test_rules_for_addresses(spark):
    urls = ["http://A.example.net/en/1", "http://example.net/de/", "http://org/fr", "http://x.org/fr/2", "http://listed.io/a?b", "http://listed.io/ab", None, "none"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "rule string, verdict string")
    listed = spark.createDataFrame([("https://LISTED.io/a#c",), (None,)], "url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, rules, listed).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: (None, "allow"), 3: ("org/fr/", "allow"),
                   4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_host_rules_and_empty_tables(spark, docs, texts):
    got = {r.doc_id: r for r in host_rules.judge(docs).collect()}
    assert len(got) == len(texts) and got[7].n_repeat_words == 5000 and got[7].base_failed and not got[0].kept
    for empty in (host_rules.judge(docs.limit(0)), near_copies.near_copies(docs.limit(0))):
        assert empty.count() == 0


def test_quality_scores_on_held_out_documents(spark, data_root):
    scored = quality.quality_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = scored.join(labels, "doc_id").selectExpr("avg(int(predicted = quality)) as share").first().share
    assert right > 0.97


def test_fingerprints_stay_alike_after_an_edit():
    rng = random.Random(1)
    text, other = ("".join(rng.choice("abcdefgh ") for _ in range(3000)) for _ in range(2))
    a, same, edited, far, empty = fingerprints.fingerprints([text, text, text[:2000] + other[:1000], other, None])
    apart = lambda x, y: (int.from_bytes(x) ^ int.from_bytes(y)).bit_count()
    assert a == same and apart(a, edited) < apart(a, far) and not any(empty)


def flipped(mark, places):
    """A fingerprint with the bits at some places changed."""
    number = int.from_bytes(mark)
    for k in places:
        number ^= 1 << (fingerprints.BITS - 1 - k)
    return number.to_bytes(fingerprints.BITS // 8)


def test_all_alike_members_of_a_band_are_found(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_FINGERPRINTS", 2)
    rng = random.Random(4)
    a = bytes(8) + rng.randbytes(56)
    unrelated = bytes(8) + rng.randbytes(56)  # shares bands with the others and has the smallest id
    marks = [unrelated, a, flipped(a, range(100, 140)), flipped(a, range(100, 180)), a, rng.randbytes(64)]
    made = spark.createDataFrame(list(enumerate(marks)), "doc_id long, fingerprint binary")
    assert {r.doc_id: r.alike_id for r in fingerprints.alike(made).collect()} == {1: 1, 2: 1, 3: 1, 4: 1}


def test_pairs_at_the_threshold_are_found(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BAND_FINGERPRINTS", 30)
    rng = random.Random(6)
    ones = [rng.randbytes(64) for _ in range(400)]
    twos = [flipped(a, rng.sample(range(fingerprints.BITS), 73 + k % 2)) for k, a in enumerate(ones)]  # 73 bits apart are alike, 74 are not
    made = spark.createDataFrame(list(enumerate(ones + twos)), "doc_id long, fingerprint binary")
    found = {r.doc_id: r.alike_id for r in fingerprints.alike(made).collect()}
    exact = {k: k % 400 for k in range(800) if k % 2 == 0}
    assert found.items() <= exact.items() and len(found) >= 0.99 * len(exact)
