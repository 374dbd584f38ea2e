import random

import corpus_pipeline
from skyledger.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    values,
    with_conflicting_columns,
)


def test_each_stage_handles_its_injected_records(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(["ka", "zö"] * 10)
    ]
    long_text = generate_text(rng, 50_000)
    benchmark_text = generate_text(rng, 20)
    injected_rows = [
        (20, None, "ka"),
        (21, "", None),
        (22, "12 34 !!", "ka"),
        (23, long_text, None),
        (24, f"{long_text} kata", "ka"),
        (25, clean_rows[0][1].upper(), "ka"),
        (26, f"{generate_text(rng, 50)} {benchmark_text}", "ka"),
        # The password is synthetic test data.
        (27, f"{generate_text(rng, 50)} password=abcd1234 mira", "ka"),
        clean_rows[1],
    ]
    rows = [
        (*row, [None, "a", "b"][row[0] % 3], None) for row in clean_rows + injected_rows
    ]
    benchmark = table(spark, "item_id long, text string", [(1, benchmark_text)])
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))

    stages = [stage for _, stage in corpus_pipeline.STAGES]
    remaining_ids = sorted(row[0] for row in rows)
    for stage, dropped_ids in zip(stages, [[20, 21, 22], [1, 24, 25], [26], []]):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs.dtypes == input_df.dtypes and values(docs, "doc_id") == remaining_ids
        )
    redacted = docs.filter("doc_id = 27").first()
    assert redacted.text.endswith(" [SECRET] mira") and redacted.n_chars == len(
        redacted.text
    )

    mixed_df = stages[-1](spark, docs, str(tmp_path))
    assert mixed_df.columns == [*input_df.columns, "epoch", "shard", "position"]
    assert values(mixed_df.filter("doc_id = 0"), "epoch", order="epoch") == [0, 1, 2]


def test_empty_tables_return_empty_mixture(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, "item_id long, text string", []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
