import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmark.cli import discover_jobs
from shelfmark.llm import jobs as corpus_jobs
from shelfmark.llm.corpus import read_table
from shelfmark.llm.simhash import near_duplicates
from tests.llm.corpora import make_edge_case_documents, make_documents

JOBS = discover_jobs([corpus_jobs])


def test_each_stage_processes_previous_stage_output(spark, large_dir, tmp_path):
    result_df = corpus_pipeline.run(spark, large_dir, str(tmp_path))
    tokenized_rows = result_df.selectExpr(
        "doc_id", "round_trip AND n_tokens = size(token_ids) AS is_whole"
    ).collect()
    paths = [f"{large_dir}/documents.parquet", *sorted(tmp_path.iterdir())[:4]]
    raw, clean, exact_deduped, near_deduped, mixed = (
        [tuple(row.items()) for row in pq.read_table(path).to_pylist()]
        for path in paths
    )
    assert set(raw) > set(clean) > set(exact_deduped) > set(near_deduped) > set(mixed)

    label_rows = read_table(spark, large_dir, "labels").collect()
    clean_ids = {dict(row)["doc_id"] for row in clean}
    outcome_counts = Counter((row.toxic, row.doc_id in clean_ids) for row in label_rows)
    assert (
        outcome_counts[1, False] > 5 * outcome_counts[1, True]
        and outcome_counts[0, True] > 30 * outcome_counts[0, False]
    )

    def normalise_texts(rows) -> set[str]:
        return {re.sub(r"\s", "", dict(row)["text"]) for row in rows}

    assert normalise_texts(exact_deduped) == normalise_texts(clean) and len(
        normalise_texts(exact_deduped)
    ) == len(exact_deduped)
    component_ids = {
        row.component_id
        for row in near_duplicates(spark.read.parquet(str(paths[2]))).collect()
    }
    assert sorted(dict(row)["doc_id"] for row in near_deduped) == sorted(component_ids)

    words_before, words_after = (
        sum(len(dict(row)["text"].split()) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.02)
        and max(Counter(mixed).values()) == 2
    )
    assert Counter(row["doc_id"] for row in tokenized_rows) == Counter(
        dict(row)["doc_id"] for row in mixed
    )
    assert all(row["is_whole"] for row in tokenized_rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, medium_dir, pool, name, stage
):
    inputs = make_edge_case_documents(spark), make_documents(spark, [])
    edge_case_result, empty_result = pool.map(
        lambda docs_df: stage(spark, docs_df, medium_dir).toArrow(), inputs
    )
    assert (
        edge_case_result.num_rows >= 20
        and set(edge_case_result["a.b"].to_pylist()) == {"a.b"}
        and not empty_result.num_rows
    )
    assert name == "byte_bpe" or edge_case_result.column_names == inputs[0].columns


@pytest.fixture(scope="module")
def on_empty_tables(spark, small_dir, pool, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for table in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{table}.parquet").empty_table(),
            data_dir / f"{table}.parquet",
        )
    jobs = JOBS | {"pipeline": corpus_pipeline.run}
    return {
        name: pool.submit(lambda job=job: job(spark, str(data_dir)).collect())
        for name, job in jobs.items()
    }


@pytest.mark.parametrize("name", [*JOBS, "pipeline"])
def test_empty_tables_produce_empty_result(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize("name", ["mix_documents", "scan_documents_for_secrets"])
def test_native_jobs_use_no_python_udfs(spark, small_dir, capsys, name):
    JOBS[name](spark, small_dir).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
