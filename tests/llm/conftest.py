"""Documents that the tests of this folder share."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, kept string, row int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs; two extra columns carry names
    that the operators also use."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "mine", 7) for i, t in rows], COLUMNS)
    return build
