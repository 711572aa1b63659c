"""Which documents the two quality classifiers teach each other."""

import pytest

from scoreline.llm import quality


def scores(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text_quality double, page_quality double")


def lessons(spark, rows, share=0.2):
    found = quality.choose_lessons(scores(spark, rows), share).collect()
    return {row.doc_id: (row.text_lesson, row.page_lesson) for row in found}


def test_each_teaches_the_other_what_it_is_sure_of(spark):
    # Made-up scores: the text view is sure at both ends, the page view only about good documents.
    rows = [(at, at / 99, 0.5 + (99 - at) / 200) for at in range(100)]
    found = lessons(spark, rows)
    assert {at for at, (_, page) in found.items() if page == 0.0} == set(range(20))
    assert {at for at, (_, page) in found.items() if page == 1.0} == set(range(79, 100))
    assert {at for at, (text, _) in found.items() if text == 1.0} == set(range(21))
    assert not [at for at, (text, _) in found.items() if text == 0.0]


def test_unsure_classifiers_and_empty_tables_teach_nothing(spark):
    assert lessons(spark, [(at, 0.5, 0.6) for at in range(50)]) == {}
    assert lessons(spark, []) == {}


def test_lessons_are_drawn_from_the_whole_table(spark, monkeypatch):
    monkeypatch.setattr(quality, "LESSON_ROWS", 200)
    # Made-up ties: half of the documents are surely good, the others surely bad.
    rows = [(at, float(at % 2), 0.5) for at in range(20_000)]
    found = lessons(spark, rows)
    good = [at for at, (_, page) in found.items() if page == 1.0]
    assert len(good) == pytest.approx(200, abs=60) and len(found) - len(good) == pytest.approx(200, abs=60)
    assert min(found) < 1000 and max(found) > 19_000
    assert all(at % 2 == page for at, (_, page) in found.items())
