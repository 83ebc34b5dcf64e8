import random
import re

import pytest
from pyspark.sql import functions as F

from gatewise.llm.licenses import NOTICES, license_notices, templates_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall((text or "").lower())
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def fits_better(own, one, other):
    """Whether the text holds more of what only the other notice has, or nothing that only this one has."""
    here, there = one - other, other - one
    share = len(own & here) / len(here) if here else 1
    return share == 0 or (bool(there) and len(own & there) / len(there) > share)


def brute(text):
    """Licenses with a notice whose shingles lie at least 80% in the text, where no similar or longer notice fits better."""
    own = set(shingles(text))
    notices = [(name, set(shingles(notice))) for name, notice in NOTICES]
    fit = [(name, notice) for name, notice in notices if len(own & notice) >= 0.8 * len(notice)
           and not any(fits_better(own, notice, other) for rival, other in notices
                       if rival != name and 2 * len(notice & other) >= len(notice) and notice - other)]
    return sorted({name for name, notice in fit if not any(rival != name and notice < other for rival, other in fit)})


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice("lorem ipsum dolor under the license is permitted".split()) for _ in range(n))
    rows = [(i, f"{filler(rng.randint(0, 90))}. {text if i % 2 else text.upper().replace(' ', chr(10))} {filler(rng.randint(0, 90))}")
            for i, text in enumerate([t for _, t in NOTICES] * 6)]
    for i, (_, text) in enumerate(NOTICES * 4):  # one changed word, and half a notice
        words = text.split()
        rows.append((1000 + i, " ".join([filler(30), *words[:-1], "changed"])))
        rows.append((2000 + i, " ".join(words[:len(words) // 2])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for r in docs.select("text", license_notices(docs).alias("found")).collect():
        assert [n.license for n in r.found] == brute(r.text), r.text
        assert all(0.8 <= n.containment <= 1 for n in r.found)


def test_versions_are_told_apart(spark):
    line = "This work is licensed under the GNU General Public License, version {}."
    far = " and other words in between" * 40
    cases = [(line.format(3), ["GPL-3.0"]), (line.format(2), ["GPL-2.0"]), (line.format(1), []),
             (f"{line.format(2)} {line.format(3)}", ["GPL-2.0", "GPL-3.0"]),
             (line.format(3) + far + line.format(2), ["GPL-2.0", "GPL-3.0"])]
    docs = spark.createDataFrame(cases, "text string, want array<string>")
    for r in docs.select("text", "want", license_notices(docs).alias("found")).collect():
        assert [n.license for n in r.found] == r.want, r.text


def test_usual_notices_give_their_own_license(spark):
    gnu = ("{} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version. "
           "It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met:\n{0} Redistributions of source code must retain the above copyright notice, this list "
           "of conditions and the following disclaimer.\n{1} Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
           "with the distribution.\n{2}\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"")
    names = ("{} Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.")
    cases = [(gnu.format(subject, kind, version), [name]) for subject in ("This program", "This library", "Some Tool")
             for kind, version, name in [("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"),
                                         ("Affero General", "3", "AGPL-3.0"), ("Library General", "2", "LGPL-2.0"),
                                         ("Lesser General", "2.1", "LGPL-2.1"), ("Lesser General", "3", "LGPL-3.0")]]
    for marks in ("***", "123"):
        cases += [(bsd.format(*marks[:2], ""), ["BSD-2-Clause"]),
                  (bsd.format(*marks[:2], names.format(marks[2], "the copyright holder")), ["BSD-3-Clause"]),
                  (bsd.format(*marks[:2], names.format(marks[2], "Some Company Inc.")), ["BSD-3-Clause"])]
    cases += [(bsd[:150], ["BSD-3-Clause"]),
              ("To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
               "to this software to the public domain worldwide. This software is distributed without any warranty.", ["CC0-1.0"]),
              ("To the extent possible under law, Some Person has waived all copyright and related or neighboring rights to "
               "Some Work.", ["CC0-1.0"]),
              ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
               ["CC-BY-NC-4.0"]),
              (gnu.format("This program", "General", "2") + " " + gnu.format("This library", "Lesser General", "3"),
               ["GPL-2.0", "LGPL-3.0"])]
    docs = spark.createDataFrame(cases, "text string, want array<string>")
    for r in docs.select("text", "want", license_notices(docs).alias("found")).collect():
        assert [n.license for n in r.found] == r.want, r.text


def test_stored_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = docs.select("text", license_notices(docs).alias("found")).collect()
    assert [[n.license for n in r.found] for r in rows] == [brute(r.text) for r in rows]
    assert any(r.found for r in rows)


def test_odd_rows_and_empty_tables(crowded, no_docs):
    assert crowded.select(license_notices(crowded).alias("f")).filter(F.size("f") == 0).count() == crowded.count()
    assert no_docs.select(license_notices(no_docs)).count() == 0
    with pytest.raises(ValueError):
        templates_of([("X", "too short")])


def test_short_notices_give_their_own_license(spark):
    """Made-up sentences around usual notices: each names one license and no neighbour."""
    notices = {"licensed under the MIT License": "MIT", "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0",
               "licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
               "licensed under CC BY-NC 4.0": "CC-BY-NC-4.0", "licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
               "Distributed under the Boost Software License, Version 1.0": "BSL-1.0",
               "you can redistribute it under the terms of the GNU General Public License as published by the Free Software "
               "Foundation; version 2 of the License": "GPL-2.0"}
    docs = spark.createDataFrame([(f"Some words stand here before it. {notice}. Other words follow after the end.",)
                                  for notice in notices], "text string")
    found = {r.text: {n.license for n in r.n} for r in docs.select("text", license_notices(docs).alias("n")).collect()}
    assert {notice: found[text] for notice in notices for text in found if f" {notice}. " in text} \
        == {notice: {name} for notice, name in notices.items()}
