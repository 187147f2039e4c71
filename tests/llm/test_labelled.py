"""What the classifiers learn from.  All texts and labels are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from arealkit.llm.labelled import labelled_sample
from arealkit.llm.quality import features, fit_quality

LABELS = "doc_id long, label int"


def test_labels_of_absent_documents_change_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 10 else None) for i in range(200)] + [(7, "a copy"), (None, "no id")], "doc_id long, text string")
    own = [(i, i % 2) for i in range(200)] + [(3, 1), (4, None), (None, 1)]
    alone, label = labelled_sample(docs, spark.createDataFrame(own, LABELS), 250)
    more = spark.createDataFrame(own + [(i, 1) for i in range(1000, 21_000)], LABELS)
    texts, same = labelled_sample(docs, more, 250)
    assert texts == alone and same.tolist() == label.tolist() and len(texts) == 180
    assert len(labelled_sample(docs, more, 50)[0]) == 50


@pytest.mark.parametrize("one_bad_in", [2, 300])
def test_quality_is_learned_from_every_labelled_text(spark, one_bad_in):
    texts = [f"text {i} " + ("|| ## " * (i % 7 + 1) if i % one_bad_in == 0 else "of plain words " * (i % 5 + 1)) for i in range(12_600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % one_bad_in > 0)) for i in range(len(texts))], LABELS)
    model, rows = fit_quality(docs, labels), np.array([features(t) for t in texts])
    assert np.allclose(model.centre, rows.mean(0), rtol=1e-9) and np.allclose(model.spread, rows.std(0) + 1e-6, atol=1e-8)
    assert [s >= 0.5 for s in model.score(texts)] == [i % one_bad_in > 0 for i in range(len(texts))]
