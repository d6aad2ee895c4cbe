"""End-to-end pipeline tests on a corpus seeded with one case per stage. The toxic term is fictional."""

import random

from pyspark.sql.functions import expr, lit

from corpus_pipeline import STAGES, run
from rentloom.llm.corpus import read_table
from rentloom.session import scratch_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words, table
from tests.support import collect_sorted_rows


def write_corpus(spark, output_dir, rows, labels, items):
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "source": expr("string(doc_id % 2)"),
        "n_chars": expr("0L"),
    }
    documents(spark, rows).withColumns(metadata_columns).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, items, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(11)

    def make_line(n_words):
        return " ".join(random_words(rng, n_words))

    benchmark_text = make_line(20)
    essay_words = random_words(rng, 200)
    unique_line = make_line(30)
    rewrapped = "\n".join(
        " ".join(essay_words[start : start + 20]) for start in range(0, 190, 20)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, make_line(40)) for doc_id in range(10, 70)),
    ]
    rows += [
        (doc_id, f"{make_line(20)} grumbo {make_line(20)} grumbo")
        for doc_id in range(70, 80)
    ]
    rows += [
        (80, f"{make_line(30)}\nSign up now"),
        (81, f"{unique_line}\nSIGN UP NOW!"),
        (82, "sign up now"),
    ]
    rows += [
        (83, " ".join(essay_words)),
        (84, rewrapped),
        (85, f"{make_line(100)} {benchmark_text}"),
        *[(86, make_line(9))] * 2,
        (None, make_line(9)),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id >= 70)) for doc_id in range(10, 79)],
        [(1, benchmark_text)],
    )

    docs_df, removed_by_stage = read_table(spark, corpus_dir, "documents"), {}
    for name, stage in STAGES[:-1]:
        output_df = scratch_table(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        ]
        docs_df = output_df
    assert removed_by_stage == dict(
        toxicity=[*range(70, 80)],
        line_dedup=[82],
        near_dedup=[84, 86],
        decontamination=[85],
    )
    assert collect_sorted_rows(
        docs_df.where("doc_id = 81").select("text", "n_chars")
    ) == [(unique_line, len(unique_line))]
    chunks_df = STAGES[-1][1](spark, docs_df, corpus_dir)
    assert collect_sorted_rows(
        chunks_df.where("start = 0").select("doc_id")
    ) == collect_sorted_rows(docs_df.select("doc_id"))


def test_empty_tables_produce_no_chunks(spark, tmp_path):
    assert (
        collect_sorted_rows(run(spark, write_corpus(spark, tmp_path, [], [], []))) == []
    )
