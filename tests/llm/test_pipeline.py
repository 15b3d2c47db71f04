"""End-to-end tests for the corpus pipeline, where each stage processes the previous stage's output."""

import random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tallyhouse.llm.storage import store
from tallyhouse.llm.tables import DOCUMENTS, LABELS, read_corpus
from tallyhouse.sources.tables import create_control_df, table_path
from tests.llm.support import to_sorted_tuples, random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines_removed int"


def write_corpus(spark, folder, texts, labels):
    rows = [(doc_id, text, None, "web", None, 7) for doc_id, text in texts]
    create_control_df(spark, rows, SCHEMA).write.parquet(table_path(folder, DOCUMENTS))
    create_control_df(spark, labels, "doc_id long, toxic int").write.parquet(
        table_path(folder, LABELS)
    )


@pytest.fixture
def texts():
    rng = random.Random(11)

    def make_line():
        return " ".join(random_words(rng, 60, 300))

    # The toxic words and the email address are synthetic test data.
    base_texts = {
        doc_id: make_line() + " grumblewort grumblepot" * (doc_id % 20 == 0)
        for doc_id in range(300)
    }
    repeated_block = "\n".join(make_line() for _ in range(3))
    return base_texts | {
        300: repeated_block,
        301: repeated_block,
        302: f"own line\n{repeated_block}",
        303: base_texts[1] + " extra",
        304: "write to a@b.example",
        305: None,
        306: "",
    }


def test_each_stage_produces_expected_output(spark, folder, texts):
    labels = [(doc_id, int(doc_id % 20 == 0)) for doc_id in range(280)]
    write_corpus(
        spark, folder, [*texts.items(), (2, texts[2]), (None, "no id")], labels
    )
    docs_df, expected = read_corpus(spark, folder, DOCUMENTS), {**texts, None: "no id"}
    expected_changes = [
        (range(0, 300, 20), {}),
        ([301], {302: "own line"}),
        ([303], {}),
        ([], {304: "write to <EMAIL>"}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        input_df, docs_df = docs_df, store(stage(spark, docs_df, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id: row.text for row in docs_df.collect()} == expected
    assert docs_df.count() == len(expected)
    assert docs_df.filter(
        "NOT n_chars <=> length(text) OR n_lines_removed != 7"
    ).isEmpty()

    packed_df = corpus_pipeline.run(spark, folder)
    assert to_sorted_tuples(packed_df.select("doc_id").collect()) == to_sorted_tuples(
        (doc_id,) for doc_id in expected
    )


def test_task_retries_do_not_change_results(spark, folder, texts):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    write_corpus(spark, folder, texts.items(), [])
    docs_df = read_corpus(spark, folder, DOCUMENTS).coalesce(2)
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.packed):
        actual, expected = (
            stage(spark, input_df, folder).collect() for input_df in (flaky_df, docs_df)
        )
        assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_empty_tables(spark, folder):
    write_corpus(spark, folder, [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
