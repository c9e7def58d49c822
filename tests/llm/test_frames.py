from pathlib import Path
from urllib.parse import urlparse

import pytest

from fieldfuse.llm import frames


@pytest.mark.parametrize(("n_words", "most_passing"), [(1, 1001), (2**20, 100)])
def test_join_prefilter_splits_rows_without_false_negatives(
    spark, monkeypatch, n_words, most_passing
):
    monkeypatch.setattr(frames, "SIEVE_WORDS", n_words)
    df = spark.range(1001).selectExpr("int(nullif(id, 1000)) AS id")
    candidate_ids, excluded_ids = (
        {row.id for row in split_df.collect()}
        for split_df in frames.split_by_join_candidacy(
            df, spark.range(0, 1000, 10), "id"
        )
    )
    assert (
        set(range(0, 1000, 10)) <= candidate_ids and len(candidate_ids) <= most_passing
    )
    assert candidate_ids ^ excluded_ids == {*range(1000), None}


def test_relay_retains_only_latest_checkpoint(spark):
    with frames.relay(spark) as checkpoint:
        first_df = checkpoint(spark.range(5))
        second_df = checkpoint(first_df.filter("id > 1"))
        paths = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        assert second_df.count() == 3 and list(map(Path.exists, paths)) == [False, True]
    assert not paths[1].exists()
