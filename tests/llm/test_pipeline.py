import corpus_pipeline
from marketlens.sources.tables import read_table


def test_stages_keep_the_columns_and_only_drop(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.dtypes == columns and left <= ids and len(left) > len(ids) / 2
        ids = left
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
