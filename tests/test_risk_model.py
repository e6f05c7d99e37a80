"""The revisit risk model: held-out accuracy and complete scoring."""

from __future__ import annotations

from pyspark.sql import functions as F

from carepath.plans import emergency as em
from carepath.plans import risk_model as rm


def test_model_beats_chance_on_heldout_patients_and_scores_every_visit(spark, sf001):
    frame = rm.model_frame(spark, sf001).checkpoint()
    train_patients = frame.where(F.col("split") == "train").select("VisitLink").distinct()
    held_patients = frame.where(F.col("split") == "heldout").select("VisitLink").distinct()
    assert train_patients.join(held_patients, "VisitLink").count() == 0
    model = rm.train(frame)
    auc = rm.heldout_auc(model, frame)
    assert auc > 0.6, auc
    scored = rm.score(model, frame)
    assert scored.count() == em.flag_revisits(spark, sf001).count()
    bad = scored.where((F.col("revisit_probability") < 0) | (F.col("revisit_probability") > 1)).count()
    assert bad == 0
