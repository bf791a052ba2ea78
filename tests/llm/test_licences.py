"""Licence statements in whole texts."""

import textwrap

import pytest

from fundlens.llm.licences import SENTENCES, licence_matches, scan_licences
from tests.llm.rows import documents


def found(text):
    return [(m.licence, m.form, text[m.start:m.end]) for m in licence_matches(text)]


def test_notices_between_other_text():
    text = "Some words here.\nLicensed under CC BY-NC 4.0.\nMore. Released under the  MIT license. End"
    assert found(text) == [("CC-BY-NC-4.0", "notice", "Licensed under CC BY-NC 4.0."),
                           ("MIT", "notice", "Released under the  MIT license.")]


def test_ordered_rules_tell_similar_licences_apart():
    parts = [SENTENCES[k][0] + "." for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    wrapped = "\n".join(f"{i}. " + p.replace(" are ", "\n are ") for i, p in enumerate(parts, 1))
    assert [m[:2] for m in found(wrapped)] == [("BSD-3-Clause", "text")]
    assert [m[:2] for m in found("\n".join(parts[:3]))] == [("BSD-2-Clause", "text")]
    assert found("\n".join([parts[2], parts[1], parts[0]])) == []


@pytest.mark.parametrize("text, licences", [
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
     "following conditions are\nmet:\n\n   * Redistributions of source code must retain the above copyright\nnotice, this "
     "list of conditions and the following disclaimer.\n   * Redistributions in binary form must reproduce the above\n"
     "copyright notice, this list of conditions and the following disclaimer\nin the documentation and/or other materials "
     "provided with the\ndistribution.\n   * Neither the name of Google Inc. nor the names of its\ncontributors may be used "
     "to endorse or promote products derived from\nthis software without specific prior written permission.",
     ["BSD-3-Clause"]),
    ("This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public "
     "License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later "
     "version.", ["GPL-2.0-or-later"]),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
     "License version 2 as published by the Free Software Foundation.", ["GPL-2.0-only"]),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
     "any later version.", ["LGPL-2.1-or-later"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version.\nYou should have received a copy of the GNU Affero General Public License along with this program.",
     ["AGPL-3.0-or-later"]),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was "
     "not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", ["MPL-2.0"]),
    ("All rights reserved. This program and the accompanying materials\nare made available under the terms of the Eclipse "
     "Public License v1.0\nwhich accompanies this distribution.", ["EPL-1.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to Maps.",
     ["CC0-1.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.",
     ["CC-BY-NC-SA-3.0"]),
    ("The photos are licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
    ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */", ["GPL-2.0-only", "BSD-3-Clause"]),
    ("// SPDX-License-Identifier: OFL-1.1\nint x;", ["OFL-1.1"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nEveryone may copy.\n" + "A term. " * 50
     + "\nEND OF TERMS AND CONDITIONS\n", ["GPL-2.0-only"]),
    ("The GPL was discussed. It is not licensed under the MIT License.", []),
])
def test_common_licences_in_their_own_words(text, licences):
    assert [m.licence for m in licence_matches(text)] == licences


@pytest.mark.parametrize("width", range(20, 121, 4))
@pytest.mark.parametrize("licence, keys", [
    ("MIT", ["mit-grant", "mit-notice"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0-or-later", ["gpl-redistribute", "gpl-copy"]),
])
def test_any_line_width(licence, keys, width):
    text = "\n\n".join(" * " + "\n * ".join(textwrap.wrap(SENTENCES[k][0] + ".", width)) for k in keys)
    assert found(f"/*\n{text}\n */\nint x;") == [(licence, "header" if "GPL" in licence else "text", text[1:])]


def test_free_texts_and_odd_rows(spark):
    long = "word " * 100_000 + "\nLicensed under the Apache License, Version 2.0."
    texts = [None, "", "The license fee is due.", long, long]
    rows = scan_licences(documents(spark, texts, extra="licence")).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == [(3, "Apache-2.0"), (4, "Apache-2.0")]
    assert scan_licences(documents(spark, [])).count() == 0
