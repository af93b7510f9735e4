"""The title classifier on titles it never saw: unmatched titles that contain
the names of one category's jobs must mostly be placed in that category."""

import os

from jobtide.plans import similarity

from helpers import data_root


def test_unmatched_titles_land_in_their_implied_category(spark):
    folder = os.path.join(data_root(), "sf0.01")
    agreement, n = similarity.title_model_agreement(spark, folder)
    assert n > 50
    assert agreement >= 0.9


def test_every_unmatched_title_gets_one_prediction(spark):
    folder = os.path.join(data_root(), "sf0.01")
    _, unmatched = similarity.title_training_set(spark, folder)
    got = similarity.title_category_model(spark, folder)
    assert got.count() == unmatched.count() == got.select("job_title").distinct().count()
    assert got.filter("category IS NULL OR confidence IS NULL").count() == 0
