import base64
import gzip
import hashlib
import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.llm import bpe, fingerprints, language, mixing, near_duplicates, quality_rules, repeats, toxicity, urls, warc
from vidlake.llm.common import new_folder


def test_statistics_match_a_count_by_hand(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "a b", "a a a a", "x y z\nx y z\n\nx y z"] + [
        " ".join(rng.choices("ab#c|", k=rng.randint(1, 40))).replace("c ", "c\n") for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r for r in quality_rules.text_statistics(docs).collect()}
    for k, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        assert (got[k]["n_words"], got[k]["n_repeat_words"]) == (len(words), len(covered))
        assert got[k]["n_dup_lines"] == len(lines) - len(set(lines))
        assert got[k]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_rules_learn_a_threshold_and_keep_good_rows(spark):
    rows = [(k, " ".join([("w#" if k % 3 == 0 else "w") + str(j) for j in range(60)])) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    kept = {r["doc_id"] for r in quality_rules.without_rejected(docs, labels).collect()}
    assert kept == {k for k in range(300) if k % 3}


def test_no_labels_means_no_rules(odd_docs):
    labels = odd_docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert quality_rules.judge(odd_docs, labels).where("rule is not null").count() == 0


def test_shared_words_share_a_fingerprint(spark):
    shared = " ".join(f"s{k}" for k in range(fingerprints.GRAM + fingerprints.WINDOW - 1))
    rows = [(1, f"a b c d {shared} e f"), (2, f"g {shared} h i j"), (3, None), (4, "")]
    got = {r["doc_id"]: r for r in fingerprints.with_fingerprint(
        spark.createDataFrame(rows, "doc_id int, text string"), F.col("text"), "hashes", "positions").collect()}
    common = set(got[1]["hashes"]) & set(got[2]["hashes"])
    assert common
    places = [dict(zip(got[k]["hashes"], got[k]["positions"])) for k in (1, 2)]
    assert all(places[0][h] - places[1][h] == 3 for h in common)
    assert got[3]["hashes"] == got[4]["hashes"] == []


def test_successor_goes_round_and_crosses_ranges(spark):
    ids = [3, 10, 11, 500, 501, 9000]
    rows = spark.createDataFrame([(k, f"t{k}") for k in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_successor(rows, ["text"], rows_per_range=2).collect()}
    assert got == {k: f"t{n}" for k, n in zip(ids, ids[1:] + ids[:1])}


def test_ranges_stay_even_with_an_outlying_key(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") == 0, 10 ** 12).when(F.col("id") % 1000 == 7, None)
                                      .otherwise(F.col("id") * F.col("id")).alias("doc_id"))
    sizes = [r["count"] for r in fingerprints._with_ranges(rows, "doc_id", 5).groupBy("_range").count().collect()]
    assert len(sizes) == 26 and max(sizes) < 1000
    ids = sorted(r[0] for r in rows.where("doc_id is not null").collect())
    got = {r[0]: r[1] for r in fingerprints.with_successor(rows.where("doc_id is not null").withColumn("at", F.col("doc_id")), ["at"]).select(
        "doc_id", "next_at").collect()}
    assert got == dict(zip(ids, ids[1:] + ids[:1]))


def test_near_copies_are_one_component(odd_docs):
    got = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.components(odd_docs).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 6, False),
            (8, 8, True), (None, None, True)} == got


def test_repeated_passages_are_found_whole_and_cut_once(odd_docs):
    found = {(r["doc_id"], r["first_word"], r["end_word"]) for r in repeats.repeated_passages(odd_docs).collect()
             if not r["is_first"]}
    assert found == {(2, 8, 400), (8, 60, 120)}
    texts = {r["doc_id"]: r["text"] for r in repeats.without_repeats(odd_docs.where("doc_id in (1, 8)")).collect()}
    assert len(texts[1].split()) == 400 and texts[8].split() == [f"z{k}" for k in range(60)]


def test_flow_prefers_single_use_and_serves_overlaps():
    flow = mixing.cheapest_flow({("a",): 10, ("a", "b"): 10, ("b",): 10}, {"a": 15, "b": 15}, 2)
    assert flow == {("a",): 10, ("a", "b"): 10, ("b",): 10}
    assert mixing.target_words({"a": 10, "b": 100}, [5, 2], 1.5, 2) == {"a": 20.0, "b": 145.0}


def test_mix_meets_its_targets(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 + 1).alias("size"),
                                    F.array(F.when(F.col("id") % 3 == 0, "a")).alias("sources"))
    got = mixing.mix(docs, {"a": 1000.0, None: 8000.0})
    taken = {r["s"]: r["n"] for r in got.groupBy(F.col("sources")[0].alias("s")).agg(F.sum(F.col("times") * F.col("size")).alias("n")).collect()}
    assert abs(taken["a"] - 1000) <= 7 and abs(taken[None] - 8000) <= 7
    assert got.where("times not between 0 and 2").isEmpty()


def test_wordless_documents_are_not_used_more_often(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.array(F.lit("a")).alias("sources"),
                                   F.when(F.col("id") % 4 == 0, 0).otherwise(10).cast("long").alias("size"))
    got = mixing.mix(docs, {"a": 6000.0})
    assert got.where("times != 2").isEmpty()


def test_tokens_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.FILE)
    rng = random.Random(5)
    bits = ["a", "the", "ing", "'s", "é", "1", " ", "\n", "!?", "ß", "Σ", "日本", "<|endoftext|>", "\x1c", "²", "abab", "😀"]
    texts = ["", "ab" * 5000] + ["".join(rng.choices(bits, k=rng.randint(1, 25))) for _ in range(3000)]
    with open(path, encoding="utf-8") as file:
        mine = bpe.Vocabulary(file.read()).encode(texts)
    theirs = tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [array("i", x).tolist() for x in mine] == [x.ids for x in theirs]


def test_language_model_tells_letters_apart(spark, odd_docs):
    rng = random.Random(6)
    rows = [(k, " ".join("".join(rng.choices("abcd" if k % 2 else "wxyz", k=5)) for _ in range(20)), "ab" if k % 2 else "wz")
            for k in range(200)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    right = [model.languages[int(model.probabilities(t).argmax())] == lang for _, t, lang in rows]
    assert sum(right) >= 195
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify(odd_docs.select("doc_id", "text"), model).collect()}
    assert got[3] == got[4] == got[5] == "und" and got[1] in ("ab", "wz")


def test_toxic_words_are_learned_and_seen_through_disguise(spark):
    # The insult is made up for the test.
    rng = random.Random(7)
    rows = [(k, " ".join(["".join(rng.choices("abcdefgh", k=6)) for _ in range(30)] + ["snorfel"] * (k % 4 == 0)), int(k % 4 == 0))
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    matcher = lexicon.matcher()
    assert lexicon.score("you Sn0rf3l abcdef", matcher) > 0.5 > lexicon.score("quite harmless words", matcher)
    assert lexicon.score(None, matcher) == lexicon.score("", matcher) < 0.5


def test_url_rules_and_odd_urls(spark):
    rows = [(1, "HTTP://A.Example.NET/en/x?q"), (2, "http://b.net?x"), (3, None), (4, "no scheme"), (5, "x://org/fr/"), (6, "x://c.net/\n")]
    rules = [urls.Rule("net", "/", "block"), urls.Rule("example.net", "/en/", "allow"), urls.Rule("org", "/fr/", "allow")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
           urls.judge(spark.createDataFrame(rows, "page_id int, url string"), rules).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2][:3] == ("b.net", "", None) and got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2:] == ("org/fr/", "allow") and got[6][:3] == ("c.net", "/\n", "net/")


def test_archives_come_back_whole(spark):
    warc.register(spark)
    same = b"\r\n\r\nWARC/1.1 " * 200
    rows = [("<r:1>", "http://a/%\n", 1, same), ("<r:2>", None, 2, same), ("<r:3>", "http://b", 3, None), ("<r:4>", "http://c", 4, b"x")]
    records = warc.with_revisits(spark.createDataFrame(rows, "record_id string, target_uri string, key long, payload binary"))
    folder = new_folder(spark, "test-archive")
    records.write.format("warc").mode("append").save(folder)
    back = spark.read.format("warc").load(folder)
    got = {r["record_id"]: r for r in back.collect()}
    assert bytes(got["<r:2>"]["payload"]) == same and got["<r:1>"]["refers_to"] == "<r:2>"
    assert got["<r:1>"]["target_uri"] == "http://a/%\n" and bytes(got["<r:3>"]["payload"]) == b""
    assert [r["record_id"] for r in back.where("record_type = 'revisit'").collect()] == ["<r:1>"]


# A made-up archive as another tool might write it: version 1.0, a folded header line, and several record types.
FOREIGN = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:0>\r\nContent-Type: application/warc-fields\r\n"
    b"Content-Length: 22\r\n\r\nsoftware: x\r\n\r\nmore: y\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: <http://a.example/%20b>\r\n"
    b"WARC-Payload-Digest: sha1:VFFI7ZOMWGN2MHCMBBZ5HEPJQ6MC7O6T\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    b"Content-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Type: text/plain\r\n"
    b"Content-Length: 8\r\n\r\na\r\n\r\nbcd\r\n\r\n"]


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools_are_read(spark, tmp_path, packed):
    warc.register(spark)
    name = "foreign.warc.gz" if packed else "foreign.warc"
    (tmp_path / name).write_bytes(b"".join(map(gzip.compress, FOREIGN) if packed else FOREIGN))
    got = {r["record_type"]: r for r in spark.read.format("warc").load(str(tmp_path)).collect()}
    assert bytes(got["warcinfo"]["payload"]) == b"software: x\r\n\r\nmore: y"
    assert bytes(got["response"]["payload"]) == b"hello" and got["response"]["target_uri"] == "http://a.example/%20b"
    assert got["response"]["payload_digest"] == hashlib.sha1(b"test").hexdigest()
    assert bytes(got["resource"]["payload"]) == b"a\r\n\r\nbcd"
    one = spark.read.format("warc").load(str(tmp_path / name)).where("record_type = 'resource'").collect()
    assert [r["record_id"] for r in one] == ["<urn:uuid:2>"]


def test_archives_follow_the_standard_on_disk(spark, tmp_path):
    warc.register(spark)
    body = b"x" * 1000
    pages = spark.createDataFrame([(f"<r:{k}>", "http://a/%20b", k, body) for k in range(3000)] + [("<r:x>", "http://c", 1, b"y" * 1000)],
                                  "record_id string, target_uri string, key long, payload binary")
    warc.with_revisits(pages).repartition(1).write.format("warc").mode("append").save(str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.warc")
    text = file.read_bytes()
    assert text.count(b"WARC-Target-URI: http://a/%20b\r\n") == 3000 and text.count(body) == 1
    assert text.count(b"WARC-Profile: " + warc.REVISIT.encode()) == text.count(b"WARC-Refers-To: <r:2999>") == 2999
    digest = base64.b32encode(hashlib.sha1(body).digest())
    assert text.count(b"WARC-Payload-Digest: sha1:" + digest) == 3000


def test_results_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x", "y", "z")], "doc_id long, text string, score string, lang_pred string, accepted string")
    got = language.identify(docs, language.LanguageModel([], np.zeros((1, 0)), np.zeros(0))).collect()
    assert [tuple(r) for r in got] == [(1, "und", 0.0, False)]
    assert toxicity.score(docs, toxicity.Lexicon()).columns == ["doc_id", "lang_pred", "accepted", "score"]


def test_each_family_of_word_beginnings_gives_its_longest_common_entry():
    rng = random.Random(8)
    found = {" " + "".join(rng.choices("ab", k=rng.randint(toxicity.LEAST_LETTERS, 9))) + rng.choice(["", " "]): (rng.randint(3, 12), 1.0)
             for _ in range(400)}
    entries, covered = {}, set()
    for entry in sorted(found, key=lambda e: (len(e.strip()), e)):
        if not any(entry[:k] in covered for k in range(toxicity.LEAST_LETTERS + 1, len(entry))):
            covered.add(entry.rstrip())
            family = [e for e in found if e.startswith(entry) and found[e][0] >= 0.9 * found[entry][0]]
            entries[max(family, key=lambda e: (len(e), e))] = 1.0
    assert toxicity._stems(found, len(found)) == entries
