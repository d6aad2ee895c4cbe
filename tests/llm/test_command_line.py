"""Tests for the corpus query CLI."""

from rentloom.llm.__main__ import main
from tests.llm.texts import table
from tests.support import collect_sorted_rows


def test_writes_query_result_to_parquet(spark, tmp_path):
    embeddings = table(
        spark, [(0, [0.5]), (1, [0.25])], "vec_id bigint, embedding array<float>"
    )
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    main(["nearest_vectors", str(tmp_path), str(tmp_path / "result")], spark)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (0, 1, 1, 128 * 64)
    ]
