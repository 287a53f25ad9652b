from collections import Counter

import corpus_pipeline
from sorthouse.session import get_shared_dir
from sorthouse.sources.storage import Storage
from tests.llm.support import documents, random_text, with_conflicting_columns
from tests.support import collect_rows


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [(n, random_text(n, 100), "en", "a") for n in range(60)]
    rare_source_rows = [
        (100, random_text(100, 100), None, None),
        (None, random_text(101, 100), "en", "b"),
    ]
    rows_to_drop = [
        (200, None, "en", "b"),
        (201, random_text(201, 100).replace(" ", "### "), "en", "b"),
        (202, random_text(1, 100).replace(" ", "\n"), "en", "b"),
        (203, f"{random_text(2, 100)} and a tail", "en", "b"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, clean_rows + rare_source_rows + rare_source_rows + rows_to_drop
        )
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    shared_dir = get_shared_dir(spark)
    existing = set(Storage(spark).child_names(shared_dir))
    copies = Counter(
        row["doc_id"] for row in collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    )
    assert copies.pop(100) == copies.pop(None) == 3
    assert (
        copies.keys() <= set(range(60))
        and set(copies.values()) == {1}
        and len(copies) >= 50
    )
    new_prefixes = {
        name.partition("-")[0]
        for name in set(Storage(spark).child_names(shared_dir)) - existing
    }
    assert new_prefixes & dict(corpus_pipeline.STAGES).keys() == {"packing"}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
