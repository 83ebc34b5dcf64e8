from glob import glob

import pyarrow.parquet as pq

import corpus_pipeline
from gatewise.llm import queries


def test_each_stage_handles_odd_rows_and_extra_columns(spark, odd_docs, crowded, no_docs, small_dir):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd_docs, crowded, no_docs):
            out = stage(spark, docs, small_dir)
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns, name
            assert (out.count() > 0) == (docs is not no_docs), name


def test_stages_follow_each_other(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        out = corpus_pipeline.run(spark, base)
        assert out.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        rows = sorted(out.collect(), key=lambda r: r.start)
        assert rows and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))


def test_token_files_keep_the_order_of_the_mix(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    path = str(tmp_path / "mix")
    corpus_pipeline.mix_sources(spark, docs, small_dir).write.option("maxRecordsPerFile", 37).parquet(path)
    want = [i for f in sorted(glob(f"{path}/*.parquet")) for i in pq.read_table(f)["doc_id"].to_pylist()]
    index = corpus_pipeline.write_token_ids(spark, spark.read.parquet(path), small_dir).collect()
    assert [r.doc_id for r in sorted(index, key=lambda r: r.start)] == want != sorted(want)


def test_queries_return_a_row_for_each_document(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    for query in (queries.mix_sources, queries.document_token_ids, queries.simhash_groups, queries.document_languages,
                  queries.benchmark_overlap):
        assert query(spark, odd_dir).count() == n, query.__name__
