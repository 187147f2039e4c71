"""Licence notices whose wording repeats itself.  The notice and the texts are made up for the tests."""

from __future__ import annotations

import random

from arealkit.llm.licences import Automaton, scan_licences

NOTICE = ("you may copy the work and give it away if you keep the work and its name as they are "
          "and name the work and the authors in each copy")


def spans(spark, texts: list[str]) -> list[list[tuple]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = scan_licences(docs, {}, {"own": [NOTICE]}).orderBy("doc_id").collect()
    return [[(s.first_word, s.last_word, round(s.coverage, 3)) for s in r.spans] for r in rows]


def test_repeated_wording_is_found_at_its_place(spark):
    words = NOTICE.split()
    around = NOTICE.replace("copy the work and give", "copy now the work and also give")
    assert spans(spark, [NOTICE, around, f"x {around} y"]) == [
        [(0, len(words) - 1, 1.0)], [(0, len(words) + 1, 1.0)], [(1, len(words) + 2, 1.0)]]


def test_one_inserted_word_never_hides_a_notice(spark):
    words = NOTICE.split()
    texts = [" ".join([*words[:at], "inserted", *words[at:]]) for at in range(1, len(words))]
    for at, found in enumerate(spans(spark, texts), 1):
        # Up to two words at either side of the insertion are too few to count as a match.
        assert len(found) == 1 and found[0][2] >= 1 - 2 / len(words) - 0.001, (at, found)


def test_every_place_of_every_run_is_known():
    rng = random.Random(4)
    templates = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 14))] for _ in range(12)]
    automaton = Automaton(templates)
    for text in templates:
        ids = [automaton.ids[w] for w in text]
        for at, (state, length) in enumerate(automaton.matches(ids), 1):
            run = text[at - length : at]
            assert length == at
            for number, words in enumerate(templates):
                places = {e for e in range(length, len(words) + 1) if words[e - length : e] == run}
                assert automaton.ends[state].get(number, set()) == places
