"""Licence sentences are found across lines, and rules match their order."""

from __future__ import annotations

import textwrap

import pytest

from candlewick.llm import license_rules
from candlewick.llm.license_rules import RULES, SENTENCES


def test_every_known_sentence_is_found_wrapped_and_in_prose():
    for key, sentence in SENTENCES.items():
        assert any(cue in sentence.lower() for cue in license_rules.CUES)
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(sentence, 40))
        for text in (f"{sentence}.", f"some words\n{sentence.upper()}.\nmore", f"End. {wrapped};\n more"):
            assert license_rules.known_sentences(text) == [key]


def test_every_rule_gives_its_licence():
    for name, rule in RULES:
        assert license_rules.match_rules(list(rule)) == [name]
    assert license_rules.match_rules(["bsd-grant", "bsd-source", "mit-name", "mit-name", "mpl-2"]) == ["MIT", "MPL-2.0"]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
GNU = """This %s is free software; you can redistribute it and/or
modify it under the terms of the GNU %s General Public
License as published by the Free Software Foundation; either
version %s of the License, or (at your option) any later version."""


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("This work is licensed under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License. "
         "To view a copy of this license, visit the site.", ["CC-BY-NC-ND-3.0"]),
        (GNU % ("library", "Lesser", "2.1"), ["LGPL-2.1-or-later"]),
        (GNU % ("program", "Affero", "3"), ["AGPL-3.0-or-later"]),
        ("To the extent possible under law, Example Labs, Inc. has waived all copyright and related or\n"
         "neighboring rights to this work. Released under the MIT License.", ["CC0-1.0", "MIT"]),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy.", ["Unlicense"]),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", ["GPL-2.0-only", "MIT"]),
        (BSD + "3. Neither the name of Example Inc. nor the names of its\n   contributors may be used to endorse or promote "
         "products derived from\n   this software without specific prior written permission.", ["BSD-3-Clause"]),
        (BSD, ["BSD-2-Clause"]),
        ("The name of the game is patience. It has no license.", []),
    ],
)
def test_notices_as_they_stand_in_documents(text, licenses):
    assert license_rules.match_rules(license_rules.known_sentences(text)) == licenses


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
        ("This software is released under the MIT License", ["MIT"]),
        ("MIT License\n\nCopyright (c) 2020 Example", ["MIT"]),
        ("Licensed under MIT.\nUse it wisely.", ["MIT"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("Dual-licensed under MIT or\nApache 2.0", ["MIT", "Apache-2.0"]),
        ("                                 Apache License\n                           Version 2.0, January 2004", ["Apache-2.0"]),
        ("Made available under the Apache License 2.0 unless noted", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0-only"]),
        ("The project is licensed under GPLv3.", ["GPL-3.0-only"]),
        ("Released under GPLv2 or later", ["GPL-2.0-or-later"]),
        ("Released under the terms of the GNU General Public License.", ["GPL-1.0-or-later"]),
        ("It is distributed under the terms of the GNU Lesser General Public\nLicense v2.1.", ["LGPL-2.1-only"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
        ("This code is available under the 3-clause BSD license.", ["BSD-3-Clause"]),
        ('{"license": "MIT", "name": "example"}', ["MIT"]),
        ("All content is available under CC BY-NC-SA 4.0 unless noted", ["CC-BY-NC-SA-4.0"]),
        ("The album was released under the Boost label.", []),
        ("The beer is licensed under state law. MIT is a school.", []),
        ("A license is needed to park at MIT. It was published under the title MIT license to kill.", []),
    ],
)
def test_everyday_notices_name_their_licences(text, licenses):
    assert license_rules.match_rules(license_rules.known_sentences(text)) == licenses


def test_documents(spark, tables):
    rows = [
        (1, "Text.\nReleased under the MIT License.\nThis is licensed to nobody."),
        (2, "All about the license to drive."),
        (3, None),
        (3, None),
        (None, "Licensed under CC BY-NC 4.0."),
    ]
    found = {(r.doc_id, *r.licenses) for r in license_rules.document_licenses(spark, tables(rows)).collect()}
    assert found == {(1, "MIT"), (2,), (3,), (None, "CC-BY-NC-4.0")}
    assert license_rules.document_licenses(spark, tables([])).count() == 0
