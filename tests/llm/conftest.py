"""Builders of small document tables."""

import pytest


@pytest.fixture
def make_docs(spark):
    def make(rows, extra=False):
        """Rows of (doc_id, text); with `extra`, columns whose names the operators use themselves."""
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        if extra:
            docs = docs.selectExpr("'x' as id", "7 as n_words", "doc_id", "text", "'en' as lang", "1 as twin", "'s' as source", "2 as n_lines", "3 as component_id")
        return docs

    return make
