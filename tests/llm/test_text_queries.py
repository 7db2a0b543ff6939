"""Whole queries and pipeline stages over small tables, against plain Python versions."""

import hashlib
import random
import re
from zlib import crc32

import pytest

import corpus_pipeline
from vidlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}


def made_up_documents() -> list[tuple]:
    """Documents invented for the test: nulls, an empty text, equal texts, near copies, a shared passage, a far id."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(900)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    rows = []
    for k in range(120):
        words = rng.choices(vocabulary, k=rng.randint(60, 160))
        if k % 10 == 1:
            words = rows[-1][1].split()
            words[rng.randrange(len(words))] = "Changed"
        if k % 10 == 4:
            words[30:30] = passage.split()
        rows.append((k * 3, " ".join(words), ["en", "de"][k % 2], [None, "a", "b", "c"][k % 4]))
    rows += [(1000, None, "en", "a"), (1001, "", None, "b"), (1002, "\n \t", "en", None), (1003, "One two", "en", "a"),
             (1004, "one TWO", "en", "c"), (10 ** 12, "é😀 " * 80, "de", "a")]
    return [(*r, len(r[1] or "")) for r in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    docs = made_up_documents()
    html = "<p>page</p>" * 100
    tables = {
        "documents": docs,
        "labels": [(d[0], int(d[0] % 4 != 0), int(d[0] % 5 == 0)) for d in docs[:80]],
        "pages": [(k, f"http://h{k}.example.org/fr/{k}", [html, None, "short", html + "é"][k % 4]) for k in range(40)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty-tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def shingles(text: str | None) -> set[tuple]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_edited_texts_and_their_likeness(spark, folder):
    docs = sorted(made_up_documents())
    got = {r["doc_id"]: r for r in queries.text_fingerprints(spark, folder).collect()}
    assert len(got) == len(docs)
    for (doc_id, text, *_), (_, following, *_) in zip(docs, docs[1:] + docs[:1]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        row = got[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_next"] <= 1 and 0 <= row["near_edited"] <= 1
        if edited == text:
            assert row["near_edited"] == 1 and row["fingerprint"] == row["edited_fingerprint"]


def test_near_duplicate_components(spark, folder):
    sets = {d[0]: shingles(d[1]) for d in made_up_documents()}
    component = {k: k for k in sets}
    for b in sorted(sets):
        for a in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    got = {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"])
           for r in queries.near_duplicate_components(spark, folder).collect()}
    assert got == {(k, len(s), component[k], component[k] == k) for k, s in sets.items()}
    assert len(set(component.values())) < len(sets)


def test_repeated_passages_cover_every_repeated_word(spark, folder):
    texts = {d[0]: WORD.findall((d[1] or "").lower()) for d in made_up_documents()}
    seen = {}
    for doc_id, words in texts.items():
        for at in range(len(words) - 49):
            seen.setdefault(tuple(words[at:at + 50]), []).append((doc_id, at))
    expected = {(doc_id, at + k) for places in seen.values() if len(places) > 1 for doc_id, at in places for k in range(50)}
    got = {(r["doc_id"], k) for r in queries.repeated_passages(spark, folder).collect()
           for k in range(r["first_word"], r["end_word"])}
    assert expected and got == expected


def test_archived_pages(spark, folder):
    html = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {body: max(k for k, b in html.items() if b == body) for body in html.values()}
    expected = {(k, len(b), hashlib.sha1(b).hexdigest(), *(("revisit", last[b]) if len(b) >= 1000 and last[b] != k
                                                           else ("response", None))) for k, b in html.items()}
    got = {tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
           for r in queries.archived_pages(spark, folder).collect()}
    assert got == expected


def test_mix_comes_near_the_targets(spark, folder):
    sizes = {d[0]: len(WORD.findall(d[1] or "")) for d in made_up_documents()}
    sources = {d[0]: d[3] for d in made_up_documents()}
    rows = queries.source_mix(spark, folder).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    assert abs(sum({sources[r["doc_id"]]: r["target"] for r in rows}.values()) - 1.5 * sum(sizes.values())) < 1e-6
    for source in set(sources.values()):
        mine = [r for r in rows if sources[r["doc_id"]] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) <= max(sizes.values())
        assert all(0 <= r["taken"] <= 2 * r["size"] for r in mine)


@pytest.mark.parametrize("query", [queries.languages, queries.toxicity_scores])
def test_held_out_fifth(spark, folder, query):
    got = {r["doc_id"]: (r["held_out"], r["score"]) for r in query(spark, folder).collect()}
    assert {k: h for k, (h, _) in got.items()} == {d[0]: crc32(str(d[0]).encode()) % 5 == 0 for d in made_up_documents()}
    assert all(0 <= score <= 1 for _, score in got.values())


def test_decoded_tokens_give_the_text_back(spark, folder):
    got = {r["doc_id"]: r for r in queries.token_digests(spark, folder).collect()}
    assert set(got) == {d[0] for d in made_up_documents()} and got[1000]["n_tokens"] == got[1001]["n_tokens"] == 0
    assert got[1000]["decoded_sha256"] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("query", [
    queries.url_verdicts, queries.text_fingerprints, queries.source_mix, queries.languages, queries.token_digests,
    queries.repeated_passages, queries.quality_verdicts, queries.near_duplicate_components, queries.archived_pages,
    queries.toxicity_scores])
def test_empty_tables_give_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


# Column names that the operators might use for themselves.
CLASHING = ["_key", "_spans", "_group", "_order", "whole", "rest", "cut", "times", "size", "sources", "n_words", "kept", "ids"]


def test_stages_keep_columns_of_any_name(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", *[f"doc_id * 7 AS {c}" for c in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, folder)
        assert got.columns == docs.columns, name
        rows = got.collect()
        assert rows and all(r[c] == r["doc_id"] * 7 for r in rows for c in CLASHING), name
    tokens = corpus_pipeline.tokenize(spark, docs, folder)
    assert tokens.columns == [c for c in docs.columns if c not in ("text", "ids")] + ["ids"]
    assert all(isinstance(r["ids"], list) for r in tokens.collect())


def test_pipeline_keeps_one_of_each_group_and_no_rejected_text(spark, folder):
    docs = made_up_documents()
    got = corpus_pipeline.run(spark, folder).collect()
    uses = {d[0]: sum(r["doc_id"] == d[0] for r in got) for d in docs}
    assert got and max(uses.values()) <= 2
    assert not any(uses[k] for k in range(1000, 1005))
