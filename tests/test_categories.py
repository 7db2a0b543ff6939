"""Category documents: conversion, JSON Lines round trip, named reads and flattening."""

import json
import os

import pytest

from vidlake.operators.transforms import flatten_structs
from vidlake.plans import categories, events


def item(i, title, extra=None, snippet=True):
    it = {"kind": "k", "etag": f"e{i}", "id": str(i)}
    if snippet:
        it["snippet"] = {"channelId": f"c{i}", "title": title, "assignable": i % 2 == 0}
        if extra:
            it["snippet"]["localized"] = extra
    return it


def docs(root):
    os.makedirs(f"{root}/sub", exist_ok=True)
    files = {
        "A_category_id.json": json.dumps({"kind": "list", "etag": "x", "items": [item(1, "One"), item(2, "Two")]},
                                         indent=2),
        "B_category_id.json": json.dumps({"kind": "list", "etag": "y", "items": [
            item(1, "Uno", extra={"title": "U", "language": "it"}), item(3, "", snippet=False)]}),
        "sub/C_category_id.json": json.dumps({"kind": "list", "etag": "z", "items": []}),
        "D_category_id.json": json.dumps({"kind": "list", "etag": "w"}),
        "E_category_id.json": '{"kind": "list", "items": [{"id": "9"',
        "README.txt": "not a document",
    }
    for name, text in files.items():
        with open(f"{root}/{name}", "w") as f:
            f.write(text)
    return root


def test_categories_to_parquet(spark, tmp_path):
    root = docs(str(tmp_path / "docs"))
    out = categories.categories_to_parquet(spark, root, str(tmp_path / "out"))
    rows = sorted((r["id"], r["title"], r["channelid"]) for r in out.collect())
    assert rows == [("1", "One", "c1"), ("1", "Uno", "c1"), ("2", "Two", "c2"), ("3", None, None)]
    assert out.columns == ["etag", "id", "kind", "assignable", "channelid", "title"]
    assert len([f for f in os.listdir(tmp_path / "out") if f.endswith(".parquet")]) == 1


def test_jsonl_round_trip_keeps_extra_fields(spark, tmp_path):
    root = docs(str(tmp_path / "docs"))
    target = str(tmp_path / "jsonl")
    written = categories.categories_to_jsonl(spark, root, target)
    assert "localized" in written.schema["snippet"].dataType.names
    back = categories.categories_from_jsonl(spark, target)
    assert sorted((r["id"], r["title"]) for r in back.collect()) == [
        ("1", "One"), ("1", "Uno"), ("2", "Two"), ("3", None)]
    with open(next(p for p in (tmp_path / "jsonl").iterdir() if p.suffix == ".json" and p.stat().st_size)) as f:
        first = json.loads(f.readline())
    assert "snippet" in first


def test_named_documents_fail_fast(spark, tmp_path):
    root = docs(str(tmp_path / "docs"))
    ok = categories.read_named_documents(spark, root, ["A_category_id.json", "D_category_id.json",
                                                       "A_category_id.json"])
    assert sorted((r["object_key"], r["item_count"]) for r in ok.collect()) == [
        ("A_category_id.json", 2), ("D_category_id.json", None)]
    with pytest.raises(Exception):
        categories.read_named_documents(spark, root, ["A_category_id.json", "E_category_id.json"]).collect()
    with pytest.raises(FileNotFoundError):
        categories.read_named_documents(spark, root, ["missing.json"])


def test_flatten_structs_keeps_unforeseen_leaves(spark, tmp_path):
    path = tmp_path / "items.json"
    path.write_text(json.dumps(item(1, "Uno", extra={"title": "U", "language": "it"})) + "\n"
                    + json.dumps(item(2, "Two")) + "\n")
    flat = flatten_structs(spark.read.json(str(path)))
    assert {"snippet.localized.title", "snippet.localized.language", "snippet.channelId", "id"} <= set(flat.columns)
    rows = {r["id"]: r["snippet.localized.title"] for r in flat.collect()}
    assert rows == {"1": "U", "2": None}


def test_event_runs_overwrite_append_and_failures(spark, tmp_path):
    import datetime as dt
    from vidlake.plans.events import categories_on_event
    root = str(tmp_path / "objects")
    prefix = "dev/trending/raw_statistics_reference_data"
    docs(f"{root}/{prefix}")

    def note(message_id, minute, keys):
        # Made-up notifications for the test.
        records = [{"eventName": "ObjectCreated:Put", "s3": {"bucket": {"name": "b"},
                    "object": {"key": f"{prefix}/{k}".replace("=", "%3D")}}} for k in keys]
        return (message_id, dt.datetime(2021, 1, 1, 0, minute), json.dumps({"Records": records}))

    events = spark.createDataFrame([note("m1", 1, ["A_category_id.json"]),
                                    note("m2", 2, ["B_category_id.json", "E_category_id.json"]),
                                    note("m3", 3, ["missing.json"])],
                                   "message_id string, received_at timestamp, payload string")
    target = str(tmp_path / "table")
    result = categories_on_event(spark, events, root, target)
    assert result.message_id == "m1" and result.files
    assert sorted(r["message_id"] for r in result.failed.collect()) == ["m2", "m3"]
    assert sorted(r["title"] for r in spark.read.parquet(target).collect()) == ["One", "Two"]
    appended = categories_on_event(spark, events, root, str(tmp_path / "log"), mode="append")
    assert appended.message_id == "m1" and len(appended.files) >= 1


def test_event_output_always_has_its_leading_columns(spark, tmp_path):
    path = tmp_path / "A_category_id.json"
    path.write_text(json.dumps({"items": [{"id": "1", "snippet": {"title": "One"}}]}))
    out = events.flatten_named_documents(spark, [str(path)])
    assert out.columns == ["etag", "id", "kind", "channelId", "title", "assignable"]
    assert tuple(out.first()) == (None, "1", None, None, "One", None)
