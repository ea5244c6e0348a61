from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from scholarflow.llm.host_reputation import fit_reputation
from scholarflow.llm.reputation_files import read_reputation, write_reputation
from scholarflow.llm.url_filter import classify_urls
from tests.building import collect_sorted_rows, create_df

# The hosts and their labels are synthetic test data.
OUTCOMES = [
    *[(f"{name}.spam.shop.test", True) for name in "abc"] * 20,
    *[(f"{name}.fine.shop.test", False) for name in "abc"] * 20,
    (None, True),
]
URLS = [
    "https://a.spam.shop.test/",
    "https://a.fine.shop.test/",
    "https://new.spam.shop.test/",
    "//x.invalid",
    None,
]


@pytest.mark.parametrize(
    ("outcomes", "verdicts"), [(OUTCOMES, ["block", "allow"]), ([], ["allow", "allow"])]
)
def test_reputation_round_trip_preserves_classifications(
    spark, tmp_path, outcomes, verdicts
):
    model_dir = str(tmp_path / "a [crawl]")
    pages_df = create_df(spark, "page_id long, url string", enumerate(URLS))
    fitted_model = fit_reputation(
        create_df(spark, "host string, bad boolean", outcomes), suffixes=("shop.test",)
    )
    write_reputation(fitted_model, model_dir)
    loaded_model = read_reputation(spark, model_dir)
    assert replace(loaded_model, posteriors={}) == replace(fitted_model, posteriors={})
    classified_df = classify_urls(pages_df, loaded_model)
    assert collect_sorted_rows(classified_df) == collect_sorted_rows(
        classify_urls(pages_df, fitted_model)
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict")[:2] == list(
        enumerate(verdicts)
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_reputation(fitted_model, model_dir)

    partial_write_dir = str(tmp_path / "stopped")
    with pytest.raises(KeyError):
        write_reputation(
            replace(
                fitted_model, posteriors={"suffix": fitted_model.posteriors["suffix"]}
            ),
            partial_write_dir,
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_reputation(spark, partial_write_dir)
