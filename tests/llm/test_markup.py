"""Pages with markup that breaks the rules; all of them are made up."""

import time

import pytest

from pricebook.llm.main_text import blocks


@pytest.mark.parametrize("page, texts", [
    ("<p>one<p title=it's>two</p><p>three's</p>", ["one", "two", "three's"]),
    ('<p class="a"">Hello there</p>', ["Hello there"]),
    ("<p>before</p><svg/><p>after</p>", ["before", "after"]),
    ("<p>before</p><svg><title>x</title></svg><p>after</p>", ["before", "after"]),
    ("<p title='a > b'>one</p><p title = \"<b>\">two</p>", ["one", "two"]),
    ("<p>1 < 2</p><p>end <b", ["1 < 2", "end"]),
])
def test_texts_of_blocks(page, texts):
    assert [text for _, text, _ in blocks(page)] == texts


@pytest.mark.parametrize("start", ["<a ", "<!", "<svg ", "<a b='", '<p class="', "<!--"])
def test_unclosed_tags_are_read_once(start):
    began = time.perf_counter()
    blocks("<p>text</p>" + start * 100_000)
    assert time.perf_counter() - began < 1
