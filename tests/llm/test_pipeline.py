import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.support import collect_multiset, read_input_rows


def write_tables(output_dir, source_dir, transform):
    for name in ("documents", "labels", "benchmark"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(transform(name, table), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, medium_dir, tmp_path
):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(medium_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_dir, "labels")
    }
    clean_texts = sorted(
        {
            texts[doc_id]
            for doc_id, label in labels.items()
            if label and len(texts[doc_id]) > 3000
        }
    )
    # Synthetic cases: high-quality texts in reverse word order, duplicates of one, and benchmark contamination.
    first, second = (
        " ".join(text.split()[::-1]) for text in (clean_texts[0], clean_texts[-1])
    )
    benchmark_text = read_input_rows(medium_dir, "benchmark")[0]["text"]
    injected_docs = {
        -9: first,
        -8: first,
        -7: f"{first} and more",
        -6: f"{second} {benchmark_text}",
        -5: None,
    }

    def inject_documents(name, table):
        rows = [
            {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()
        ]
        injected_table = pa.Table.from_pylist(
            rows if name == "documents" else [], table.schema
        )
        return pa.concat_tables([table, injected_table])

    data_dir = write_tables(tmp_path, medium_dir, inject_documents)
    docs_df = raw_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = {*texts, *injected_docs}
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == raw_df.schema
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        dropped_ids[name] = remaining_ids - {row.doc_id for row in docs_df.collect()}
        remaining_ids -= dropped_ids[name]

    assert [ids & injected_docs.keys() for ids in dropped_ids.values()] == [
        {-5},
        set(),
        {-8, -7},
        {-6},
        set(),
    ]
    assert dropped_ids["quality"] & labels.keys() == {
        doc_id for doc_id, label in labels.items() if not label
    }
    assert (
        len(dropped_ids["language"]) <= 0.005 * len(texts)
        and not dropped_ids["packing"]
    )
    assert collect_multiset(corpus_pipeline.run(spark, data_dir)) == collect_multiset(
        docs_df
    )


def test_empty_tables_produce_empty_layout(spark, small_dir, tmp_path):
    data_dir = write_tables(tmp_path, small_dir, lambda _, table: table[:0])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
