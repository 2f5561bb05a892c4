"""Word and stem pairs for the analysis chain."""

from __future__ import annotations

import pytest

from cinesync.functions.stemmers import porter_stem, russian_stem
from cinesync.functions.text import term_of

PORTER = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "digitizer": "digit", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "triplicate": "triplic", "formative": "form", "formalize": "formal", "electrical": "electr",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "communism": "commun", "activate": "activ", "homologous": "homolog", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas", "controlling": "control",
}

RUSSIAN = {
    "вагнера": "вагнер", "важнейшие": "важн", "важной": "важн", "ванной": "ван", "ведь": "вед",
    "ведомости": "ведом", "красивейший": "красив", "книги": "книг", "стала": "стал",
    "бегавшись": "бега", "звёзды": "звезд", "корабли": "корабл",
}


@pytest.mark.parametrize("word,stem", sorted(PORTER.items()))
def test_porter(word, stem):
    assert porter_stem(word) == stem


@pytest.mark.parametrize("word,stem", sorted(RUSSIAN.items()))
def test_russian(word, stem):
    assert russian_stem(word) == stem


def test_languages_leave_each_other_alone():
    assert russian_stem("ships") == "ships"
    assert porter_stem("корабли") == "корабли"


def test_chain_order_possessive_after_stemming_and_russian_stop():
    # Porter removes the final s first, so the possessive step sees no 's left.
    assert term_of("captain's") == "captain'"
    assert term_of("ships") == "ship"
    assert term_of("когда") is None
