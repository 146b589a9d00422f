import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shingle string, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) or (doc_id, text, lang), with extra
    columns whose names the operators also use inside."""

    def build(rows):
        full = [(*row, None)[:3] for row in rows]
        return spark.createDataFrame([(*row, "s", len(row[1] or ""), "x", "y") for row in full], SCHEMA)

    return build
