"""The command-line entry runs the file jobs."""

import json

from vidlake.__main__ import main


def test_cli_converts_documents_and_registers_the_table(spark, tmp_path):
    docs = tmp_path / "docs"
    docs.mkdir()
    (docs / "A_category_id.json").write_text(json.dumps(
        {"kind": "list", "items": [{"id": "1", "kind": "k", "etag": "e", "snippet": {"title": "One"}}]}, indent=2))
    target = str(tmp_path / "categories")
    main(["categories-to-parquet", str(docs), target])
    assert [r["title"] for r in spark.read.parquet(target).collect()] == ["One"]
    main(["register-tables", f"reference_data={target}"])
    assert spark.table("reference_data").count() == 1
