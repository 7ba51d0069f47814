import pytest

import corpus_pipeline
from alicerce.llm import queries
from alicerce.sources.scratch import materialize
from tests.llm import samples
from tests.llm.samples import documents, replace_random_words


@pytest.fixture(scope="module")
def clean_texts(spark, small_dir) -> list[str]:
    """Return the texts of long sample documents that pass every pipeline stage."""
    packed_df = corpus_pipeline.run(spark, small_dir).select("doc_id")
    docs_df = queries.read_corpus_table(spark, small_dir, "documents").join(
        packed_df, "doc_id", "semi"
    )
    return [
        doc.text for doc in docs_df.where("n_chars > 2500").orderBy("doc_id").collect()
    ]


def test_each_stage_drops_expected_rows_and_preserves_schema(
    spark, small_dir, clean_texts
):
    first, second, third, fourth, *_ = clean_texts
    benchmark_text = (
        queries.read_corpus_table(spark, small_dir, "benchmark").first().text
    )
    # The spam text is synthetic.
    rows = [
        (1, first),
        (1, first),
        (2, second),
        (None, fourth),
        (3, "BUY!! NOW!! " * 90),
    ]
    rows += [
        (4, first.replace(" ", "", 1)),
        (5, replace_random_words(second, 1, 2)),
        (6, f"{third}\n{benchmark_text}"),
    ]
    docs_df = samples.with_clashing_columns(documents(spark, rows))
    ids_by_stage = []
    schema = docs_df.schema.simpleString()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, small_dir))
        assert name == "packing" or docs_df.schema.simpleString() == schema
        per_doc_df = docs_df.where("start = 0") if name == "packing" else docs_df
        ids_by_stage.append(sorted(row.doc_id or 0 for row in per_doc_df.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 4, 5, 6],
        [0, 1, 2, 5, 6],
        [0, 1, 2, 6],
        [0, 1, 2],
        [0, 1, 2],
    ]


@pytest.mark.parametrize(
    "name, counts",
    [("quality", {0, 2}), ("exact_dedup", {1})]
    + [(name, {2}) for name in ("near_dedup", "decontamination", "packing")],
)
def test_each_stage_handles_blank_texts_and_empty_input(spark, small_dir, name, counts):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(spark, documents(spark, [(1, None), (2, "")]), small_dir).count()
        in counts
    )
    assert stage(spark, documents(spark, []), small_dir).count() == 0
