"""Models produce identical predictions after a save/load round trip."""

import pytest
from pyspark.errors import AnalysisException

from ratewright.llm.extraction import MainTextExtractor, label_by_markup
from ratewright.llm.kernels import blocks
from ratewright.llm.kernels.ftrl import HashedNgrams
from ratewright.llm.kernels.hypervectors import HypervectorEncoder
from ratewright.llm.languages import LanguageModel
from ratewright.llm.quality import QualityModel
from ratewright.llm.tables import read_table
from ratewright.llm.toxicity import ToxicityModel
from tests.helpers import collect_sorted


@pytest.mark.parametrize("training_dir", ["small_dir", "empty_corpus_dir"])
def test_all_models_round_trip_through_shared_directory(
    spark, request, training_dir, small_dir, tmp_path
):
    data_dir = request.getfixturevalue(training_dir)
    model_dir = str(tmp_path)
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    toxicity_model = ToxicityModel.fit(docs, labels, n_trees=2)
    assert (toxicity_model.scorer is None) == docs.isEmpty()
    cases = [
        (toxicity_model, ToxicityModel.score, "documents"),
        (
            QualityModel.fit(docs, labels, HashedNgrams(12, 3)),
            QualityModel.score,
            "documents",
        ),
        (
            LanguageModel.fit(docs, HypervectorEncoder(256, 2, seed=7)),
            LanguageModel.predict,
            "documents",
        ),
        (
            MainTextExtractor.fit(label_by_markup(pages)),
            MainTextExtractor.extract,
            "pages",
        ),
    ]
    for model, predict, table in cases:
        model.save(spark, model_dir)
        df = read_table(spark, small_dir, table)
        assert collect_sorted(
            predict(model.load(spark, model_dir), df)
        ) == collect_sorted(predict(model, df))


def test_rejects_overwrite_and_feature_mismatch(
    spark, small_dir, tmp_path, monkeypatch
):
    extractor = MainTextExtractor.fit(
        label_by_markup(read_table(spark, small_dir, "pages"))
    )
    extractor.save(spark, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        extractor.save(spark, str(tmp_path))
    monkeypatch.setattr(blocks, "FEATURES", blocks.FEATURES[::-1])
    with pytest.raises(ValueError, match="other features"):
        MainTextExtractor.load(spark, str(tmp_path))
