"""Test the five-stage corpus pipeline end to end. The email address below is synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from paystrata.llm.bpe import BytePairCodec, decode_ids
from paystrata.scratch import materialize
from tests.llm.texts import documents, generate_text


def test_tokenized_output_reflects_every_stage(
    spark, medium_data, stored_documents, stored_labels
):
    rows = decode_ids(
        corpus_pipeline.run(spark, medium_data), BytePairCodec.load()
    ).collect()
    texts = [row.decoded for row in rows]
    originals = {row["doc_id"]: row["text"] for row in stored_documents}
    quality_labels = [
        stored_labels[row.doc_id]["quality"]
        for row in rows
        if row.doc_id in stored_labels
    ]
    assert len(originals) / 3 < len(rows) == len(set(texts))
    assert sum(quality_labels) > 0.98 * len(quality_labels)
    assert any("[EMAIL]" in text for text in texts) and not any(
        "@" in text for text in texts
    )
    assert all(
        row.decoded == originals[row.doc_id] for row in rows if "[" not in row.decoded
    )
    english_share = sum(
        len(row.decoded.split()) for row in rows if row.lang == "en"
    ) / sum(len(text.split()) for text in texts)
    assert 0.45 < english_share < 0.55


def test_every_stage_handles_edge_case_rows_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 80)),
        (3, generate_text(3, 80)),
        (None, generate_text(4, 80), None),
        (5, generate_text(5, 30_000) + " a@b.cd"),
    ]
    edge_case_df = materialize(
        documents(spark, rows).withColumns(
            {name: F.lit("mine") for name in ("kept", "spans", "rate", "n_tokens")}
        )
    )
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, edge_case_df, str(tmp_path))
        assert result.dtypes == edge_case_df.dtypes or stage is corpus_pipeline.encode
        assert stage(spark, edge_case_df.limit(0), str(tmp_path)).collect() == []
        counts.append(len(result.collect()))
    assert counts == [4, 4, 6, 6, 6]
