import pytest
from corpus import documents, nothing
from pyspark.sql import functions as F

import corpus_pipeline


def test_all_stages_run_and_pass_documents_on(spark, data_root):
    packed = corpus_pipeline.run(spark, str(data_root / "odd"))
    assert packed.count() > 100
    assert {"input_ids", "position_ids", "cu_seqlens"} <= set(packed.columns)


@pytest.mark.parametrize("name", ["language", "near_duplicates", "benchmarks", "mixing"])
def test_stages_leave_columns_of_the_caller_alone(spark, data_root, name):
    own = ["score", "lang_pred", "first", "component_id", "n_shingles", "items", "n_hit", "target", "copies", "source_size"]
    docs = documents(spark).drop("score", "lang_pred").withColumns({c: F.lit("mine") for c in own})
    docs = docs.withColumns({"lang": F.when(F.col("doc_id") % 2 == 0, "a"), "source": F.lit(None).cast("string")})
    stage = dict(corpus_pipeline.STAGES)[name]
    kept = stage(spark, docs, str(data_root / "odd"))
    assert kept.columns == docs.columns
    assert kept.select(own).distinct().collect() == [tuple(["mine"] * len(own))]
    assert stage(spark, nothing(spark), str(data_root / "odd")).isEmpty()
