"""End-to-end tests of the pipeline from raw documents to token IDs. All documents and addresses are synthetic."""

import random

import corpus_pipeline
from tallygrid.llm import bpe
from tallygrid.llm.tables import SCHEMAS
from tests.helpers import sort_rows, rows, table
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_bpe import build_tiktoken_encoding


def write_tables(spark, directory, **records_by_table):
    for name, schema in SCHEMAS.items():
        table(spark, schema, records_by_table.get(name, [])).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(20)
    benchmark_text = generate_text(rng, 20)
    clean_texts = [generate_text(rng, n_words) for n_words in [20_000, *[150] * 200]]
    pii_template, low_quality_texts = generate_text(rng, 80) + " write to {}", [
        generate_text(rng, 100).replace(" ", "### ") for _ in range(30)
    ]
    rejected_texts = [
        clean_texts[1],
        f"{clean_texts[2]} one more",
        f"{generate_text(rng, 300)} {benchmark_text}",
        *low_quality_texts,
        *EDGE_CASE_TEXTS,
    ]
    retained_records = [*enumerate(clean_texts), (None, generate_text(rng, 70))]
    records = [
        *retained_records,
        (3, clean_texts[3]),
        (500, pii_template.format("jo@example.org")),
        *enumerate(rejected_texts, 600),
    ]
    documents = [(doc_id, text, None, "web", None) for doc_id, text in records]
    labels = [(doc_id, 1, None) for doc_id in range(0, 200, 2)]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    result = corpus_pipeline.run(spark, input_dir, str(tmp_path / "stages"))

    encode = build_tiktoken_encoding(bpe.Vocabulary.load()).encode_ordinary
    retained_records.append((500, pii_template.format("[EMAIL]")))
    expected = [
        (doc_id, text, None, "web", len(text), encode(text), len(encode(text)))
        for doc_id, text in retained_records
    ]
    assert rows(result) == sort_rows(expected)
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() - len(retained_records) for df in stage_dfs] == [4, 1, 0, 0]
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).isEmpty()
