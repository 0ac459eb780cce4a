import random

from pyspark.sql import functions as F

import corpus_pipeline
from deskmill.llm.frames import store
from deskmill.running import run_concurrently
from tests.llm.corpora import documents, sort_rows, generate_words, very_long_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, tmp_path):
    rng = random.Random(13)
    first, second, third, fourth, benchmark_item = (
        generate_words(rng, 120) for _ in range(5)
    )
    texts = {
        1: " ".join(first),
        2: "1234 ?!",
        3: None,
        4: " ".join(first),
        5: " ".join(second) + "\n" + " ".join(first[1:]),
        6: "\n".join(" ".join(first[i : i + 30]) for i in range(0, 120, 30)),
        7: " ".join(third + benchmark_item[:10]),
        8: " ".join(fourth + benchmark_item[:9]),
        None: " ".join(first),
    }
    rows = [
        (doc_id, text, "en", None, text and len(text)) for doc_id, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[7]], SCHEMA)
    docs = docs.withColumns(
        {
            name: F.lit(name)
            for name in ("score", "n_words", "kept", "kept_text", "others")
        }
    )
    documents([(1, " ".join(benchmark_item))]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_dtypes, remaining_ids = docs.dtypes, [*texts, 8]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{2, 3}, {4}, {6}, {7}, set()], strict=True
    ):
        docs, remaining_ids = store(stage(spark, docs, str(tmp_path))), [
            doc_id for doc_id in remaining_ids if doc_id not in removed_ids
        ]
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
        assert docs.drop("token_ids", "n_tokens", "round_trip").dtypes == input_dtypes
    for row in docs.collect():
        assert row.text == texts[row.doc_id].partition("\n")[0]
        assert (row.n_chars, row.n_tokens, row.round_trip) == (
            len(row.text),
            len(row.token_ids),
            True,
        )
        assert (row.score, row.others) == ("score", "others")


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    documents([]).toDF("item_id", "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_each_stage_handles_null_empty_and_long_texts_with_dotted_column_name(
    spark, tmp_path
):
    documents([(1, "an item")]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    texts = documents([(1, None), (2, ""), (3, very_long_text())])
    docs = store(texts.withColumns({"lang": F.lit("en"), "meta.url": F.lit("kept")}))

    def run_stage(stage) -> list[tuple]:
        return sort_rows(
            store(stage(spark, docs, str(tmp_path))).select(
                "doc_id", F.length("text"), "`meta.url`"
            )
        )

    first_result, *later_results = run_concurrently(
        spark,
        *(lambda stage=stage: run_stage(stage) for _, stage in corpus_pipeline.STAGES),
    )
    assert first_result == [(3, len(very_long_text()), "kept")]
    assert later_results == [[(1, None, "kept"), (2, 0, "kept"), *first_result]] * 4
