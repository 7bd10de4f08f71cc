"""Tests that models produce identical scores after a save/load round trip."""

import pytest

from shelfcast.llm.quality import QualityModel
from shelfcast.llm.secret_scan import SecretScanner
from shelfcast.llm.toxicity import ToxicityModel
from tests.llm.corpus import make_documents, collect_by_doc_id, generate_text


@pytest.mark.parametrize("kind", [QualityModel, ToxicityModel])
@pytest.mark.parametrize("n_labels", [0, 40])
def test_classifier_round_trip_preserves_scores(spark, out_dir, kind, n_labels):
    # The uppercase word is a synthetic marker for the positive class.
    docs = make_documents(
        spark,
        [
            generate_text(80, doc_id) + " FLUMPHEAD!" * 3 * (doc_id % 2)
            for doc_id in range(40)
        ]
        + [None],
    )
    labels = spark.range(n_labels).selectExpr("id AS doc_id", "id % 2 AS label")
    model = kind.fit(docs, labels)
    model.save(spark, f"{out_dir}/model.json")
    scores = collect_by_doc_id(kind.load(spark, f"{out_dir}/model.json").score(docs))
    assert scores == collect_by_doc_id(model.score(docs))
    assert (scores[1].score > scores[0].score + 0.5) == bool(n_labels)


def test_secret_scanner_round_trip(spark, out_dir):
    scanner = SecretScanner("IF(x[0] <= 20.5D, 0D, 1D)", ("clé", "token"))
    scanner.save(spark, f"{out_dir}/model.json")
    assert SecretScanner.load(spark, f"{out_dir}/model.json") == scanner


def test_load_raises_on_missing_file_or_wrong_model_type(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        ToxicityModel.load(spark, f"{out_dir}/model.json")
    SecretScanner("1D").save(spark, f"{out_dir}/model.json")
    with pytest.raises(ValueError, match="ToxicityModel"):
        ToxicityModel.load(spark, f"{out_dir}/model.json")
