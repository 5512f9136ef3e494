import random

import pytest

from medbuy.llm.main_text import extract_main_text, leaf_blocks, train
from medbuy.llm.page_examples import labelled_page, labelled_pages


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_unseen_pages(model):
    right = total = 0
    for page, main in (labelled_page(random.Random(1000 + i)) for i in range(200)):
        blocks = leaf_blocks(page)
        right += sum((b[0] in main) == label for b, label in zip(blocks, model.main_blocks(blocks), strict=True))
        total += len(blocks)
    assert right / total > 0.97


def test_blocks_of_broken_markup():
    page = "a<b>c &amp; d</b><p x=\"1>2\">e&nbsp;\n f<!-- no --> <a href='x>y'>l</a><li>z<li>y < 3<br>4<script>bad</p>"
    assert [b[0] for b in leaf_blocks(page)] == ["ac & d", "e f l", "z", "y < 3 4"]


def test_odd_rows(spark, model):
    # Invented pages.
    rows = [(1, None), (2, ""), (3, "<p>"), (4, "<nav><a href=x>Home</a></nav><article><h1>T</h1><p>One &lt; two.<p>Three</article><footer>c</footer>"), (None, "<" * 50000)]
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, score string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, model).collect()}
    assert (got[1], got[2], got[3], got[4]) == ("", "", "", "T\nOne < two.\nThree") and len(got) == 5
    assert extract_main_text(pages.limit(0), model).count() == 0
