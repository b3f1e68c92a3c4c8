"""Corpus operations on small made-up texts, against plain Python versions of the same definitions."""

import gzip
import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadstats.llm import (
    benchmark_overlap,
    host_templates,
    language_mixture,
    passage_dedup,
    private_terms,
    quality_rules,
    shards,
    similar_documents,
    web_archives,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def words(count, seed, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, personal data, and odd rows."""
    passage, base = " ".join(words(90, 1)), words(200, 2)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper(), " ".join(base)]
    texts += [" ".join(words(60 + seed, seed)) + "\n" + passage + "\n" + " ".join(words(80, 100 + seed)) for seed in range(10, 22)]
    texts += ["é😀 a..b@c-d.e.f. and 4111 1111 1111 1111, 1.2.3.4.5.6.7.8 or +1 (555) 123-4567-", "x" * 3000, "ab " * 700, "one two", "", None]
    found = [(number, text, "xx", f"s{number % 3}", None, "extra") for number, text in enumerate(texts)]
    return found + [found[5], found[5], (None, texts[0], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


def same(found, expected):
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_quality_measures(docs, rows):
    def measures(text):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(found, found[1:], found[2:]))
        counts = Counter(windows)
        repeated = {at + step for at, window in enumerate(windows) if counts[window] > 1 for step in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed

    report = quality_rules.quality_report(docs)
    same(report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect(), [(row[0], *measures(row[1])) for row in rows])
    assert report.where("kept and base_failed").count() == 0
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == report.where("kept").count() > 0


def test_personal_data_in_awkward_places(docs):
    found = private_terms.span_report(docs).where("n_email + n_ip + n_card + n_phone > 0").collect()
    assert [(row.n_email, row.n_ip, row.n_card, row.n_phone) for row in found] == [(1, 2, 1, 1)]
    assert found[0].spans == "email:3:15,ip:42:49,ip:50:57,card:21:40,phone:61:78"
    masked = private_terms.sanitised(docs).where("text like '%[EMAIL]%'").first().text
    assert masked == "é😀 [EMAIL]. and [CARD], [IP].[IP] or [PHONE]-"


def test_words_that_stand_only_beside_a_value_are_masked(spark):
    rng = random.Random(3)
    plain = [(number, " ".join(words(40, number))) for number in range(60)]
    # Made-up person and address.
    telling = [(100 + n, " ".join(words(20, 200 + n)) + " write Marlowe x@example.com today " + " ".join(words(20, 300 + n))) for n in range(4)]
    rng.shuffle(plain)
    texts = private_terms.sanitised(spark.createDataFrame(plain + telling, "doc_id long, text string")).collect()
    assert not any("Marlowe" in row.text or "@" in row.text for row in texts)
    assert {(row.doc_id, row.text) for row in texts if row.doc_id < 100} == set(plain)


def test_copies_do_not_hide_a_disclosing_word(spark):
    plain = [(number, " ".join(words(40, number))) for number in range(200)]
    # Made-up person and address.
    telling = [(1000 + n, " ".join(words(20, 200 + n)) + " write Marlowe x@example.com today " + " ".join(words(20, 300 + n))) for n in range(4)]
    copies = [(2000 + n, telling[0][1]) for n in range(100)]
    docs = spark.createDataFrame(plain + telling + copies, "doc_id long, text string")
    assert private_terms.sanitised(docs).where("text like '%Marlowe%'").count() == 0


def test_a_disclosing_word_is_masked_in_the_whole_text(spark):
    plain = [(number, " ".join(words(40, number))) for number in range(60)]
    # Made-up person and address; the name comes back far from the address.
    telling = [(100 + n, " ".join(words(20, 200 + n)) + " write Marlowe x@example.com today " + " ".join(words(40, 300 + n)) + " MARLOWE, Marlowes") for n in range(4)]
    docs = spark.createDataFrame(plain + telling, "doc_id long, text string")
    texts = [row.text for row in private_terms.sanitised(docs).where("doc_id >= 100").collect()]
    assert len(texts) == 4 and all("marlowe" not in text.lower().removesuffix(", marlowes") and text.endswith(", Marlowes") for text in texts)
    spans = private_terms.span_report(docs).where("doc_id >= 100").collect()
    for row, (_, text) in zip(sorted(spans), telling):
        places = [span.split(":")[1:] for span in row.spans.split(",") if "term" in span]
        assert [text[int(start) : int(end)] for start, end in places].count("MARLOWE") == 1


def test_shards_are_even_and_gapless(docs, rows):
    found = shards.assign_shards(docs, 4).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for row in found:
        sizes[row.shard] += row["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(row["size"] for row in found)
    for shard in sizes:
        assert sorted(row.slot for row in found if row.shard == shard) == list(range(sum(row.shard == shard for row in found)))


def test_similar_documents_equal_all_pairs(docs, rows):
    def shingle_set(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[at : at + 5]) for at in range(max(len(found) - 4, 1))} if found else set()

    sets = [shingle_set(row[1]) for row in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    smallest = {r: min((row[0] for row, other in zip(rows, root) if other == r and row[0] is not None), default=None) for r in root}
    found = similar_documents.similarity_classes(docs).drop("text_hash").collect()
    same(found, [(row[0], len(s), smallest[r]) for row, s, r in zip(rows, sets, root)])


def test_repeated_bytes_equal_all_strings(docs, rows):
    length = passage_dedup.LENGTH
    data = [(row[1] or "").encode() for row in rows]
    counts = Counter(text[at : at + length] for text in data for at in range(len(text) - length + 1))
    expected = []
    for row, text in zip(rows, data):
        gone = {at + step for at in range(len(text) - length + 1) if counts[text[at : at + length]] > 1 for step in range(length)}
        kept = bytes(byte for at, byte in enumerate(text) if at not in gone)
        expected.append((row[0], len(text), len(gone), sum(at - 1 not in gone for at in gone), hashlib.sha256(kept).hexdigest()))
    same(passage_dedup.without_repeats(docs).collect(), expected)


def test_benchmark_windows(spark, docs, rows):
    passage = rows[5][1].split("\n")[1].split()
    items = spark.createDataFrame([("a", " ".join(passage[10:25]).upper()), ("b", "one, TWO"), ("c", "never seen words"), ("d", None)], "item_id string, text string")
    found = benchmark_overlap.overlap_report(docs, items).where("contaminated")
    hits = {row.doc_id: (row.n_hit, row.n_items) for row in found.collect()}
    assert hits == {**{number: (15, 1) for number in range(4, 16)}, 19: (2, 1)}
    kept = benchmark_overlap.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(rows) - found.count()


def test_filters_take_columns_of_any_name(spark, rows):
    extra = {name: F.lit(1) for name in ("_id", "_hash", "_bad", "key", "word", "set_id")}
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumns(extra)
    items = spark.createDataFrame([("a", rows[0][1])], "item_id string, text string")
    for kept in (similar_documents.keep_one_of_each(docs), benchmark_overlap.drop_contaminated(docs, items)):
        assert kept.columns == docs.columns and 0 < kept.count() < len(rows)


def test_near_benchmark_passages_without_their_rarest_words(spark):
    passage = words(10, 5)
    common = [(number, " ".join(passage[2:])) for number in range(3)]
    replaced = [(10, " ".join(["other", *passage[1:]])), (11, " ".join(["other", "words", *passage[2:]])), (12, " ".join(["three", "other", "words", *passage[3:]]))]
    unseen = spark.createDataFrame([("a", " ".join(passage))], "item_id string, text string")
    for rows in (replaced, replaced + common + [(20, passage[0]), (21, passage[1])]):
        found = benchmark_overlap.overlap_report(spark.createDataFrame(rows, "doc_id long, text string"), unseen).collect()
        near = {row.doc_id for row in found if row.n_near_items}
        assert near == {10, 11} | {row[0] for row in rows if row in common} and not any(row.contaminated for row in found)


def test_languages_on_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "ijklmnop"}
    rows = [(number, " ".join(words(30, number, letters[lang])), lang) for number, lang in enumerate(list(letters) * 40)]
    rows += [(900, " ".join(words(60, 900, "abcdefgh") + words(40, 901, "ijklmnop")), None), (901, "12 34 !", "aa"), (902, None, "bb")]
    found = {row.doc_id: row for row in language_mixture.predicted_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[number].lang_pred == lang for number, _, lang in rows[:80])
    assert {share.lang for share in found[900].languages} == {"aa", "bb"} and 0.5 < found[900].score < 0.7
    assert found[901].lang_pred == found[902].lang_pred == "und"


def test_main_text_without_what_surrounds_it(spark):
    # A made-up page template with every part that is to go.
    page = (
        "<html><head><title>T</title></head><body class='has-sidebar'><header>Top</header><nav><ul><li>Home</ul></nav><div class='cookie-notice'>We use</div>"
        "<article><h1>Title {0}</h1><p>Fish &amp; <b>ch</b>ips\n {0}<p>Second {1}<div>Subscribe now</div><script>var a='</p>';</script><section id='comments'><p>Nice</p></section></article>"
        "<aside>More</aside><form>Mail <input></form><footer>&copy;</footer></body></html>"
    )
    rows = [(n, "https://a.example/x", page.format(f"n{n}", f"m{n}")) for n in range(12)] + [(50, None, None), (51, "no address", "plain <i>te</i>xt")]
    found = {row.page_id: row.text for row in host_templates.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title n3 Fish & chips n3 Second m3"  # "Subscribe now" stands on every page of the host
    assert (found[50], found[51]) == ("", "plain text")


def test_repeated_articles_keep_their_text(spark):
    page = "<nav>Menu {0}</nav><article><h1>Title {1}</h1><p>By {2}</p><p>Text {1}</p><div>More {1}</div><div>Subscribe now</div></article>"
    pages = [page.format(n, f"n{n}", "Ann" if n % 3 else f"guest {n}") for n in range(12)] + [page.format(n, "copied", "Ann") for n in range(12, 40)]
    rows = [(n, "https://a.example/x", html) for n, html in enumerate(pages)]
    found = {row.page_id: row.text for row in host_templates.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title n1 By Ann Text n1 More n1"
    assert {found[n] for n in range(12, 40)} == {"Title copied By Ann Text copied More copied"}


def test_archives_round_trip_and_salvage(spark, tmp_path):
    long = "<p>ü</p>" * 200
    pages = [(1, "http://a/", long), (2, "http://b/", long), (3, None, "short"), (4, "x\r\ny", "short"), (None, "u", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    digest = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    expected = [(p, len((h or "").encode()), digest(h), "revisit" if p == 1 else "response", 2 if p == 1 else None) for p, _, h in pages]
    same(web_archives.round_trip(frame).collect(), expected)

    web_archives.write_archives(frame.coalesce(1), str(tmp_path / "w"))
    plain = b"".join(path.read_bytes() for path in sorted((tmp_path / "w").glob("part-*")))
    records = [plain[start:end] for start, end, problem, _ in web_archives.salvage(plain) if not problem]
    assert b"".join(records) == plain and len(records) == 5
    # Deliberately damaged archives: one byte of the second record is changed, the last one is cut off.
    broken = bytearray(records[1])
    broken[-10] ^= 1
    for pack in (bytes, gzip.compress):
        parts = [pack(records[0]), pack(bytes(broken)), pack(records[2]), pack(records[3])[:-20]]
        found = list(web_archives.salvage(b"".join(parts)))
        assert [bool(problem) for _, _, problem, _ in found] == [False, True, False, True]
        assert found[1][:2] == (len(parts[0]), len(parts[0]) + len(parts[1]))
