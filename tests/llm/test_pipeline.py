"""Test that each pipeline stage affects only the documents designed to trigger it."""

from __future__ import annotations

import corpus_pipeline
from tallyhouse.llm.jobs import read_table
from tallyhouse.llm.steps import staged
from tests.llm.corpus import TextGenerator, write_table
from tests.support import collect_sorted_rows


def write_corpus(
    spark, folder, texts: dict, labels: list[tuple], items: list[tuple]
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    write_table(spark, folder, "labels", "doc_id long, quality int, toxic int", labels)
    write_table(spark, folder, "benchmark", "item_id long, text string", items)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return write_table(spark, folder, "documents", schema, rows + rows[-1:])


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    text_gen = TextGenerator()
    question, original = text_gen(15), text_gen(80)
    # The toxic word and the password are fake.
    texts = {n: f"{text_gen(30)}{' blorfhead' * 3 * (n % 4 == 0)}" for n in range(60)}
    texts |= {
        70: original,
        71: f"{original} more",
        72: f"{text_gen(20)} {question}",
        73: None,
        74: "",
        None: text_gen(30),
    }
    texts[75] = "use password=hunter22 now"
    folder = write_corpus(
        spark,
        tmp_path,
        texts,
        [(n, 1, int(n % 4 == 0)) for n in range(48)],
        [(1, question)],
    )

    docs_df = read_table(spark, folder, "documents")
    dropped_ids, schemas = {}, [docs_df.schema]
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, staged(stage(spark, docs_df, folder))
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in set(collect_sorted_rows(input_df, "doc_id"))
            - set(collect_sorted_rows(docs_df, "doc_id"))
        }
        schemas.append(docs_df.schema)

    assert dropped_ids == {
        "toxicity": set(range(0, 60, 4)),
        "near_duplicates": {71},
        "decontamination": {72},
        "secrets": set(),
        "mixing": {73, 74},
    }
    assert len(set(schemas[:-1])) == 1
    assert collect_sorted_rows(docs_df.filter("doc_id = 75"), "text", "n_chars") == [
        ("use [REDACTED] now", 18)
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, {}, [], [])
    ).isEmpty()
