"""Star predictions on made-up reviews with planted tendencies."""

from __future__ import annotations

import datetime as dt

from reviewlens.plans import predictions

EARLY, LATE = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)


def test_predictions_follow_planted_tendencies(spark, scratch):
    rows = [(f"u{u}", f"b{b}", str(3.0 + (u % 2) - (b % 3 == 0)), EARLY) for u in range(12) for b in range(12) if (u + b) % 5]
    rows += [(f"u{u}", f"b{b}", str(3.0 + (u % 2) - (b % 3 == 0)), LATE) for u in range(12) for b in range(12) if not (u + b) % 5]
    rows += [("new", "b1", "bad", LATE), (None, "b1", "4.0", LATE), ("u1", None, "4.0", EARLY), ("u1", "b1", None, LATE)]
    reviews = spark.createDataFrame(rows, "user_id string, business_id string, stars string, reviewed_at timestamp")
    model = predictions.learn_tendencies(reviews.where("reviewed_at < '2026-10-01'")).stored(f"{scratch}/model")
    found = {(r.user_id, r.business_id): r.predicted_stars for r in model.predict(predictions.new_pairs(reviews)).collect()}
    assert len(found) == sum(not (u + b) % 5 for u in range(12) for b in range(12)) + 1
    assert found["u1", "b4"] > found["u2", "b8"] > found["u2", "b3"]
    errors = predictions.held_out_errors(model, reviews).first()
    assert errors.model_error < 0.5 * errors.mean_error


def test_no_reviews_predict_nothing(spark):
    reviews = spark.createDataFrame([], "user_id string, business_id string, stars string, reviewed_at timestamp")
    model = predictions.learn_tendencies(reviews)
    assert model.mean.first().mean == 3.0
    assert model.predict(predictions.new_pairs(reviews)).count() == 0
