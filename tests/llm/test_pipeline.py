"""The stages from raw documents to packed sequences, run one after another."""

import corpus_pipeline
from pyspark.sql import functions as F

from salesmart.session import stored


def test_stages_keep_clean_documents_and_drop_copies(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    copies = documents.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    docs = documents.unionByName(copies)
    chars, ids = [], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf0001), f"test-{name}")
        assert docs.columns == documents.columns
        assert docs.where("text IS NOT NULL AND n_chars != length(text)").isEmpty() or name == "keep_good"
        rows = docs.select("doc_id", F.length("text").alias("n")).collect()
        assert len({r.doc_id for r in rows}) == len(rows)
        chars.append(sum(r.n or 0 for r in rows))
        ids.append({r.doc_id for r in rows})
    good, lines, groups, clean = ids
    # Both copies get one verdict; then every line of the later ones goes, but no document.
    assert {n % 1_000_000 for n in good if n >= 1_000_000} == {n for n in good if n < 1_000_000}
    assert lines == good and groups <= lines and clean == groups
    assert 0 < chars[1] <= chars[0] / 2 and chars[3] <= chars[2] <= chars[1]
    assert docs.where("doc_id >= 1000000 AND text != ''").isEmpty()
    packed = corpus_pipeline.pack(spark, docs, sf0001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == clean
