"""Tests for license detection based on sentence patterns and their order. All copyright holders are fictional."""

import textwrap
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    Doc,
    as_doc,
    collect_and_check,
    documents,
    generate_text,
)
from timepoint.llm.license_rules import SENTENCE_PATTERNS
from timepoint.llm.license_scan import scan_licenses

# Sentences from common licenses, some abridged.
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. All advertising materials mentioning features or use of this software must display this. Made by Example.",
    "4. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation; either version {} of the License, or (at your option)"
    " any later version."
)
APACHE = [
    "Apache License Version 2.0, January 2004",
    "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
]
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is granted."
ZLIB = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications."
    " The origin of this software must not be misrepresented."
)


def format_block_comment(*sentences):
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(sentence, 50), " * ") for sentence in sentences
    )


def make_gnu_license(name, version, terms=""):
    """Build a minimal GNU license file whose appendix quotes an example license notice."""
    header = format_block_comment(
        f"GNU {name.upper()} PUBLIC LICENSE Version {version}, 29 June 2007",
        "Copyright (C) 2007 Example, Inc. Everyone is permitted to copy and distribute verbatim copies of this"
        " license document, but changing it is not allowed.",
    )
    appendix = format_block_comment(
        GNU.format(name, version),
        f"You should have received a copy of the GNU {name} Public License.",
    )
    return f"{header}\n\n{terms}\n\n{appendix}\n\n"


CASES = {
    make_gnu_license("General", 3, LONG_TEXT): (["GPL-3.0"], "copyleft"),
    make_gnu_license("Lesser General", 2.1): (["LGPL-2.1"], "copyleft"),
    make_gnu_license("Affero General", 3)
    + GNU.format("General", 2): (["AGPL-3.0", "GPL-2.0-or-later"], "copyleft"),
    format_block_comment(*APACHE): (["Apache-2.0"], "permissive"),
    "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives them.": (
        ["CC0-1.0"],
        "public-domain",
    ),
    "Photo by Example, https://creativecommons.org/licenses/by-nc-sa/4.0/": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "http://creativecommons.org/licenses/by/2.5/deed.en": (["CC-BY-2.5"], "permissive"),
    "Data: https://creativecommons.org/publicdomain/zero/1.0/": (
        ["CC0-1.0"],
        "public-domain",
    ),
    "Choose one at https://creativecommons.org/licenses/": ([], "none"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    format_block_comment(GNU.format("General", 2)): (["GPL-2.0-or-later"], "copyleft"),
    format_block_comment(GNU.format("Lesser General", 2.1)): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "Available under AGPLv3+": (["AGPL-3.0-or-later"], "copyleft"),
    "# SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Distributed under the Eclipse Public Licence.": (["EPL"], "copyleft"),
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!": (["MIT"], "permissive"),
    format_block_comment("Copyright (c) 2020 Example", *MIT): (["MIT"], "permissive"),
    format_block_comment(MIT[0], MIT[2]): (["MIT-0"], "permissive"),
    format_block_comment(ISC, MIT[2]): (["ISC"], "permissive"),
    ZLIB: (["Zlib"], "permissive"),
    format_block_comment("All rights reserved.", *BSD[:3]): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    format_block_comment(*BSD[:3], BSD[4]): (["BSD-3-Clause"], "permissive"),
    format_block_comment(*BSD): (["BSD-4-Clause"], "permissive"),
    format_block_comment(*BSD[2::-1]): ([], "unknown"),
    format_block_comment(MIT[0], generate_text(1, 60), MIT[1]): ([], "unknown"),
    "License: ISC. License: BSD-3-Clause. Released under the 2-clause BSD licence. License: ISC.": (
        ["ISC", "BSD-3-Clause", "BSD-2-Clause"],
        "permissive",
    ),
    "Released under the MIT License.\nLicensed under CC BY-NC 4.0.": (
        ["MIT", "CC-BY-NC-4.0"],
        "restricted",
    ),
    "Published under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Licensed under CC-BY 4.0. Licensed under CC BY-ND.": (
        ["CC-BY-4.0", "CC-BY-ND"],
        "restricted",
    ),
    "License: CC-BY-NC-SA-2.5. License: CC-BY-NC-ND-4.0": (
        ["CC-BY-NC-SA-2.5", "CC-BY-NC-ND-4.0"],
        "restricted",
    ),
    "Released under CC0.": (["CC0-1.0"], "public-domain"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public-domain",
    ),
    "This map is in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    f"{LONG_TEXT}\nAll rights reserved.": ([], "reserved"),
    "This is not licensed under the MIT License.": ([], "none"),
    "We compared the GNU General Public License with the MIT License. Released under Mitchell.": (
        [],
        "none",
    ),
}


def test_detects_licenses_and_terms_with_edge_cases(spark):
    docs = [*EDGE_CASE_DOCS, *(Doc(*row) for row in enumerate(CASES))]
    rows = collect_and_check(scan_licenses(documents(spark, docs)))
    assert Counter(map(as_doc, rows)) == Counter(docs)
    for row in rows:
        assert (row["licenses"], row["terms"]) == CASES.get(
            row["text"], ([], "none")
        ), row["license_sentences"]
    assert {name for row in rows for name in row["license_sentences"]} == set(
        SENTENCE_PATTERNS
    )


def test_empty_input(spark):
    assert collect_and_check(scan_licenses(documents(spark, []))) == []
