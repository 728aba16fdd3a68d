"""Corpus queries that SQL can state agree with it, on the small and on the odd tables."""

import os

import pytest

from tests.sql_compare import diff, duck
from ticketflow.llm import exact_dedup, language_id


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copies(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    problems = diff(exact_dedup.document_copies(spark, tables), duck(tables), exact_dedup.DOCUMENT_COPIES_SQL)
    assert not problems, problems


def test_languages_agree_with_the_markup(spark, data_root):
    pages = language_id.page_languages(spark, os.path.join(data_root, "sf0.001")).collect()
    assert sum(p.lang == p.declared for p in pages) >= 0.95 * len(pages)
