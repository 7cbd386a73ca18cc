"""Hotel profiles of a dataset folder."""

import numpy as np

from reviewlens.operators import ids, items
from reviewlens.plans import jobs


def test_reviews_are_aggregated_before_hotels_get_their_ids(spark, sf0001, monkeypatch):
    encoded = items.review_vectors(jobs._encoded(spark, sf0001), jobs.lexicon(spark, sf0001))
    expected = {r.hotel_id: r for r in items.hotel_profiles(encoded).collect()}
    monkeypatch.setattr(ids, "with_ids", None)  # it would join every review with its ids
    found = jobs.hotel_profiles(spark, sf0001).collect()
    assert sorted(r.hotel_id for r in found) == sorted(expected)
    for r in found:
        assert r.n_reviews == expected[r.hotel_id].n_reviews
        assert np.allclose(np.array(r.profile, float), np.array(expected[r.hotel_id].profile, float), equal_nan=True)
