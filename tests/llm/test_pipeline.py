import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyhouse.llm.steps import settle
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

# The spam documents, footer and benchmark item are synthetic.
FOOTER = "Subscribe to our newsletter for more of the same"
ITEM = generate_text(900, 20)
STORY = generate_text(901, 300)
CLEAN_DOCUMENTS = {
    n: f"{generate_text(n, 40)}\n{generate_text(500 + n, 40)}" for n in range(40)
}
DIRTY_DOCUMENTS = {
    **{100 + n: "BUY!! NOW!! $$$ " * (n + 5) for n in range(40)},
    200: f"{generate_text(200, 60)}\n{FOOTER}",
    201: f"{generate_text(201, 60)}\n{FOOTER}.",
    202: CLEAN_DOCUMENTS[0],
    203: STORY,
    204: "\n".join(
        " ".join(STORY.split()[start : start + 30]) for start in range(0, 300, 30)
    ),
    205: f"{generate_text(205, 50)} {ITEM}",
}


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, (CLEAN_DOCUMENTS | DIRTY_DOCUMENTS).items(), clashing=False)
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = docs.filter("doc_id < 200").selectExpr(
        "doc_id", "int(doc_id < 100) AS quality"
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], ["item_id", "text"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, snapshot, token_ids
):
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, snapshot).orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    expected = CLEAN_DOCUMENTS | {
        200: DIRTY_DOCUMENTS[200],
        201: generate_text(201, 60),
        203: STORY,
    }
    assert tokens_by_doc == {
        doc_id: token_ids(text) for doc_id, text in expected.items()
    }


def test_line_dedup_recomputes_n_chars(spark, snapshot):
    docs = spark.read.parquet(f"{snapshot}/documents.parquet")
    deduplicated = corpus_pipeline.remove_repeated_lines(spark, docs, snapshot)
    assert (
        deduplicated.dtypes == docs.dtypes
        and deduplicated.filter("n_chars != length(text) OR doc_id = 202").isEmpty()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, snapshot, name, stage):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": lit(None).cast("long"),
        "removed_lines": lit(0),
    }
    docs = documents(spark, EDGE_CASE_DOCUMENTS).withColumns(extra_columns)
    result = settle(stage(spark, docs, snapshot))
    assert not result.isEmpty() and (
        name == "best_fit_packing" or result.dtypes == docs.dtypes
    )
    assert stage(spark, docs.limit(0), snapshot).isEmpty()
