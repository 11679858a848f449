import re

import pytest

from comparo.llm.licenses import FULL_TEXTS, PHRASES, TEMPLATES, Automaton, license_matches
from comparo.llm.text import plain_words
from tests.llm.helpers import documents, with_clashing_columns


def found(markup, text):
    return [(first, n) for _, first, n in Automaton({markup: "x"}).matches(plain_words(text.encode()))]


def test_mandatory_words_must_all_be_there():
    assert found("use of this is free", "Use of THIS, is free; use of that is free.") == [(0, 5)]
    assert found("a b", "a a b a b b") == [(1, 2), (3, 2)]


def test_optional_and_replaceable_regions():
    markup = "licensed <<beginOptional>>by <<var;words=1-2>> <<endOptional>>under terms<<beginOptional>> below<<endOptional>>"
    assert found(markup, "licensed under terms below") == [(0, 4)]
    assert found(markup, "licensed by us under terms") == [(0, 5)]
    assert found(markup, "licensed by our own firm under terms") == []
    assert found(markup, "licensed by under terms") == []
    assert found("from <<var;words=0-2>> to", "from to, from a b to, from a b c to") == [(0, 2), (2, 4)]


def test_matches_equal_those_of_a_regular_expression():
    import random

    r = random.Random(4)
    markup = "a <<beginOptional>>b <<endOptional>>c <<var;words=0-2>> a"
    pattern = re.compile(r"(?=(a (?:b )?c (?:\w ){0,2}a)\b)")
    for _ in range(300):
        text = " ".join(r.choice("abc") for _ in range(14))
        expected = [(m.start() // 2, len(m[1].split())) for m in pattern.finditer(text)]
        assert found(markup, text) == expected, text


@pytest.mark.parametrize("markup", ["", "<<var;words=1-2>>", "a <<beginOptional>>b"])
def test_templates_without_fixed_words_are_refused(markup):
    with pytest.raises(ValueError):
        Automaton({markup: "x"})


def test_notices_in_documents(spark):
    texts = [None, "", "Apache License, Version 2.0 or CC-BY-NC", "This work is licensed under the GNU General Public License, version 3.", "Released under the MIT License. Émile", "license"]
    out = license_matches(with_clashing_columns(documents(spark, texts), "matches"), PHRASES | TEMPLATES).collect()
    labels = {r.doc_id: {m.label for m in r.matches} for r in out}
    assert labels == {0: set(), 1: set(), 2: {"apache-2", "cc-by-nc"}, 3: {"gpl-3"}, 4: {"mit"}, 5: set()}
    assert {r.doc_id: (r.n_words, r.covered) for r in out}[4] == (6, 5)
    assert license_matches(documents(spark, []), PHRASES).count() == 0


def test_full_texts_count_only_to_their_last_word():
    automaton = Automaton(TEMPLATES)

    def labels(text):
        return {automaton.labels[i] for i, _, _ in automaton.matches(plain_words(text.encode()))}

    for markup, label in FULL_TEXTS.items():
        text = re.sub(r"<<var.*?>>", "the authors", re.sub(r"<<(begin|end)Optional>>", " ", markup))
        assert label in labels(f"Copyright. {text} int main")
        words = text.split()
        assert label not in labels(" ".join(words[:-1]))
        assert label not in labels(" ".join([*words[:-20], "unless", "sold,", *words[-20:]]))


@pytest.mark.parametrize("version", [2, 3])
def test_standard_notice_of_the_gpl(version):
    text = f"""you can redistribute it and/or modify it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
    automaton = Automaton(TEMPLATES)
    assert [automaton.labels[i] for i, *_ in automaton.matches(plain_words(text.encode()))] == [f"gpl-{version}"]
