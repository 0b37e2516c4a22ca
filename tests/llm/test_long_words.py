"""Texts with words, or white space, longer than the sequences that are hashed at once."""

import numpy as np

from pricebook.llm import main_text
from pricebook.llm.rolling import LONGEST
from pricebook.llm.shingles import shingle_sets, word_hashes

LONG = b"ab" * LONGEST


def hashes(text: bytes) -> list[int]:
    return word_hashes(np.frombuffer(text, np.uint8))[0].tolist()


def test_long_words_are_hashed_by_their_whole_content():
    one, long, two = hashes(b"one " + LONG + b" two")
    assert [one, two] == hashes(b"one two") and [long] == hashes(LONG.upper())
    assert len({long, *hashes(LONG[:-1] + b"c"), *hashes(b"c" + LONG[1:]), *hashes(LONG[:-2]), *hashes(LONG[:LONGEST])}) == 5


def test_white_space_alone_has_no_words():
    assert hashes(b" " * (LONGEST + 5)) == [] and hashes(b"a" + b" " * (2 * LONGEST) + b"a") == 2 * hashes(b"a")
    assert shingle_sets([b" " * (LONGEST + 5), b"a b", LONG], 5)[1].tolist() == [0, 1, 1]


def test_blocks_of_pages_may_hold_long_words():
    assert np.isfinite(main_text.features([("html body p.p", LONG.decode(), 0.0)])).all()
