"""What the search for similar texts leaves on disk; the texts are made up."""

import pathlib
import random

from pricebook.llm import jaccard, linking


def test_keys_of_sets_are_not_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(linking, "new_work_dir", lambda _spark, name: str(tmp_path / name))
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(600)) for _ in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert jaccard.link_similar(rows).filter("doc_id = component_id").count() == len(texts)
    stored = sum(f.stat().st_size for f in pathlib.Path(tmp_path).rglob("*.parquet"))
    assert stored < sum(map(len, texts)) / 8
