"""Tests for the corpus pipeline and the operators' registered queries. The injected insults are synthetic."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from showlake.llm import queries
from showlake.scratch import materialize
from showlake.sources.delivered import table_path
from tests.llm.corpora import (
    CORPUS_TABLES,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows

RESULT_COLUMNS = {
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.shard_assignments: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.secret_findings: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int,nearest_examples:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,first_position:double",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string,score:double",
    queries.duplicate_classes: "doc_id:bigint,class_id:bigint",
    queries.texts_without_repeats: "doc_id:bigint,text:string,n_removed_lines:bigint",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    corpus_pipeline.run: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,shard:int,slot:bigint",
}


def write_corpus(output_dir, reference_dir, **tables):
    """Write all corpus tables using their schemas in ``reference_dir``. Omitted tables are written empty."""
    for name in CORPUS_TABLES:
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), pq.read_schema(table_path(reference_dir, name))
        )
        pq.write_table(arrow_table, table_path(output_dir, name))
    return str(output_dir)


def test_each_stage_removes_only_its_injected_documents(spark, tiny_data, tmp_path):
    rng = random.Random(1)
    benchmark_text, texts = generate_text(rng, 30), [
        generate_text(rng, 200) for _ in range(300)
    ]
    toxic_ids = range(0, 300, 6)
    duplicate_ids = {301, 308, 309, 310}
    contaminated_ids = {7, 8}
    for doc_id in toxic_ids:
        texts[doc_id] += " zorp, you quaxwit"
    texts[7], texts[8] = f"{texts[7]} {benchmark_text.upper()}", " ".join(
        [*benchmark_text.split()[5:15], texts[8]]
    )
    texts[9] += " " + " ".join(benchmark_text.split()[:9])
    texts += [*EDGE_CASE_TEXTS, texts[1], f"{texts[2]} indeed", texts[7]]
    sources = ["a", "a", "a", "b", None]
    rows = [
        {"doc_id": doc_id, "text": text, "source": sources[doc_id % 5]}
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_ids)} for doc_id in range(200)
    ]
    data_dir = write_corpus(
        tmp_path,
        tiny_data,
        documents=rows,
        labels=labels,
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    results = [
        with_clashing_columns(queries.read_corpus_table(spark, data_dir, "documents"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    expected, *filtered, mixed, sharded = (result.collect() for result in results)
    assert all(result.columns == results[0].columns for result in results[:-1])
    for actual, injected_ids in zip(
        filtered, (toxic_ids, duplicate_ids, contaminated_ids)
    ):
        expected = [row for row in expected if row.doc_id not in injected_ids]
        assert_same_rows(actual, expected)

    assert set(mixed) < set(expected) and max(Counter(mixed).values()) == 3
    assert_same_rows([row[:5] for row in sharded], [row[:5] for row in mixed])
    ordered_ids = [
        row.doc_id
        for row in results[4]
        .orderBy("_metadata.file_path", "_metadata.row_index")
        .collect()
    ]
    first_shard_ids = [
        row.doc_id
        for row in sorted(sharded, key=lambda row: row.slot)
        if row.shard == 0
    ]
    assert first_shard_ids == [
        doc_id for doc_id in ordered_ids if doc_id in first_shard_ids
    ]


@pytest.mark.parametrize("rows", [0, 3], ids=["empty tables", "nothing but nulls"])
def test_empty_or_null_inputs_produce_expected_schemas_and_row_counts(
    spark, tiny_data, tmp_path, rows
):
    key_columns = dict(
        zip(CORPUS_TABLES, ("doc_id", "doc_id", "item_id", "page_id", "vec_id"))
    )
    data_dir = write_corpus(
        tmp_path,
        tiny_data,
        **{name: [{key: i} for i in range(rows)] for name, key in key_columns.items()},
    )

    def get_schema_and_count(query):
        result = query(spark, data_dir)
        return result.schema.simpleString(), len(result.collect())

    with ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(RESULT_COLUMNS, pool.map(get_schema_and_count, RESULT_COLUMNS))
        )
    for query, columns in RESULT_COLUMNS.items():
        needs_content = query in (queries.embedding_neighbours, corpus_pipeline.run)
        assert results[query] == (f"struct<{columns}>", 0 if needs_content else rows)
