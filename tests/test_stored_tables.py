"""Jobs that own a table store it, and running them again changes nothing."""

from __future__ import annotations

import os

import pytest
from marketlens.plans import search


def _rows(df):
    return sorted(map(repr, df.drop("processed_at").collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_search_finds_nine_in_ten(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    exact = {(r.call_id, r.article_id) for r in search.similarity_search(spark, data).collect()}
    found = {(r.call_id, r.article_id) for r in search.approx_similarity_search(spark, data).collect()}
    assert exact and len(exact & found) >= 0.9 * len(exact)
