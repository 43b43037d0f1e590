import os

import corpus_pipeline
from cinelake.llm.jaccard import similar_texts
from cinelake.llm.token_ids import document_index


def test_each_stage_works_on_what_the_last_one_kept(spark, tables_mid):
    docs = spark.read.parquet(os.path.join(tables_mid, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables_mid).cache()
        assert docs.columns == before.columns, name
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0
    assert similar_texts(docs.dropDuplicates(["doc_id"])).where("class_id < doc_id").count() == 0
    blocks = corpus_pipeline.packed_tokens(spark, docs, tables_mid)
    assert document_index(blocks).count() == counts[4]
