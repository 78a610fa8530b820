import corpus_pipeline


def test_stages_hand_on_documents(spark, sf0001):
    docs = corpus_pipeline.read_documents(spark, sf0001)
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0
    assert docs.groupBy("doc_id").count().where("count > 3").count() == 0
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
