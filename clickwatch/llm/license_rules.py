"""Signature rules for licence notices, written over a text's words in lower case.

Four forms of notice are told apart, the surest first: a machine-readable tag, the
wording of the licence's own text or header, a grant ("licensed under the ..."), and
the bare name. Most licences stand in source files as their text, without their name.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Label: names as regular expressions without versions, and the versions in use.
LICENSES = {
    "gpl": (["gnu general public license", "general public license", "gnu gpl", "gpl"], ["1 0", "2 0", "3 0"]),
    "lgpl": (["gnu lesser general public license", "gnu library general public license", "lgpl"], ["2 0", "2 1", "3 0"]),
    "agpl": (["gnu affero general public license", "affero general public license", "agpl"], ["1 0", "3 0"]),
    "gfdl": (["gnu free documentation license", "gfdl"], ["1 1", "1 2", "1 3"]),
    "apache": (["apache license", "apache software license", "apache"], ["1 0", "1 1", "2 0"]),
    "mit": (["mit license", "expat license", "mit"], []),
    "x11": (["x11 license", "x11"], []),
    "isc": (["isc license", "isc"], []),
    "bsd": (["bsd license", "bsd style license", "bsd"], []),
    "0bsd": (["bsd zero clause license", "0bsd"], []),
    "bsd-2-clause": (["bsd 2 clause", "simplified bsd license", "freebsd license"], []),
    "bsd-3-clause": (["bsd 3 clause", "new bsd license", "modified bsd license"], []),
    "bsd-4-clause": (["bsd 4 clause", "original bsd license"], []),
    "mpl": (["mozilla public license", "mpl"], ["1 0", "1 1", "2 0"]),
    "epl": (["eclipse public license", "epl"], ["1 0", "2 0"]),
    "cpl": (["common public license", "cpl"], ["1 0"]),
    "cddl": (["common development and distribution license", "cddl"], ["1 0", "1 1"]),
    "eupl": (["european union public licence", "european union public license", "eupl"], ["1 0", "1 1", "1 2"]),
    "osl": (["open software license", "osl"], ["1 0", "2 0", "2 1", "3 0"]),
    "afl": (["academic free license", "afl"], ["1 1", "2 0", "2 1", "3 0"]),
    "artistic": (["artistic license", "artistic"], ["1 0", "2 0"]),
    "ecl": (["educational community license", "ecl"], ["1 0", "2 0"]),
    "upl": (["universal permissive license", "upl"], ["1 0"]),
    "ncsa": (["university of illinois ncsa open source license", "ncsa"], []),
    "zlib": (["zlib license", "zlib"], []),
    "libpng": (["libpng license", "libpng"], ["2 0"]),
    "unlicense": (["the unlicense", "unlicense"], []),
    "wtfpl": (["do what the fuck you want to public license", "wtfpl"], []),
    "boost": (["boost software license", "bsl"], ["1 0"]),
    "psf": (["python software foundation license", "psf license"], ["2 0"]),
    "php": (["php license"], ["3 0", "3 01"]),
    "ruby": (["ruby license"], []),
    "vim": (["vim license"], []),
    "postgresql": (["postgresql license"], []),
    "openssl": (["openssl license"], []),
    "w3c": (["w3c software notice and license", "w3c license"], []),
    "ms-pl": (["microsoft public license", "ms pl"], []),
    "ms-rl": (["microsoft reciprocal license", "ms rl"], []),
    "lppl": (["latex project public license", "lppl"], ["1 0", "1 2", "1 3"]),
    "ofl": (["sil open font license", "open font license", "ofl"], ["1 0", "1 1"]),
    "sspl": (["server side public license", "sspl"], ["1 0"]),
    "busl": (["business source license", "busl"], ["1 1"]),
    "elastic": (["elastic license"], ["1 0", "2 0"]),
    "odbl": (["open database license", "odbl"], ["1 0"]),
    "odc-by": (["open data commons attribution license", "odc by"], ["1 0"]),
    "pddl": (["public domain dedication and license", "pddl"], ["1 0"]),
    "cc0": (["cc0", "creative commons zero", "creativecommons org publicdomain zero"], ["1 0"]),
}
# The Creative Commons licences combine their terms by one rule.
_TERMS = {"by": "attribution", "sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
for _terms in (["by"], ["by", "sa"], ["by", "nc"], ["by", "nd"], ["by", "nc", "sa"], ["by", "nc", "nd"]):
    _short, _long = " ".join(_terms), " ".join(_TERMS[t] for t in _terms)
    LICENSES["-".join(["cc", *_terms])] = (
        [f"cc {_short}", f"creative commons {_long}", f"creativecommons org licenses {_short}"],
        ["1 0", "2 0", "2 5", "3 0", "4 0"],
    )

# Sentences that only this licence has, as words in lower case. " * " stands for up to six words in between.
# Clauses that several licences share are left out, or taken with the words around them that tell these apart.
WORDINGS = {
    "mit": [
        "furnished to do so subject to the following conditions the above copyright notice and this permission notice",
    ],
    "mit-0": ["furnished to do so the software is provided as is without warranty of any kind"],
    "x11": ["except as contained in this notice the name * shall not be used in advertising or otherwise to promote the sale"],
    "json": ["the software shall be used for good not evil"],
    "ncsa": ["to deal with the software without restriction including without limitation the rights to use copy modify"],
    "isc": [
        "with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "0bsd": ["for any purpose with or without fee is hereby granted the software is provided as is"],
    "hpnd": [
        "permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee",
        "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted",
    ],
    "postgresql": ["documentation for any purpose without fee and without a written agreement is hereby granted"],
    "bsd-2-clause": ["or other materials provided with the distribution this software is provided"],
    "bsd-3-clause": [
        "or other materials provided with the distribution * neither the name",
        "or other materials provided with the distribution * the name of the author may not",
        "or other materials provided with the distribution * the names of",
    ],
    "bsd-4-clause": ["must display the following acknowledgement this product includes software developed by"],
    "openssl": [
        "this product includes software developed by the openssl project",
        "this product includes cryptographic software written by eric young",
    ],
    "apache-1.0": ["this product includes software developed by the apache group"],
    "apache-1.1": ["this product includes software developed by the apache software foundation"],
    "apache-2.0": [
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
    ],
    "gpl-1.0": ["the license agreements of most software companies try to keep users at the mercy of those companies"],
    "gpl-2.0": [
        "gnu general public license version 2 as published by the free software foundation",
        "freedom to share and change it by contrast the gnu general public license is intended",
    ],
    "gpl-2.0-or-later": ["gnu general public license as published by the free software foundation either version 2 of the license or"],
    "gpl-3.0": [
        "gnu general public license version 3 as published by the free software foundation",
        "freedom to share and change the works by contrast the gnu general public license is intended",
    ],
    "gpl-3.0-or-later": ["gnu general public license as published by the free software foundation either version 3 of the license or"],
    "lgpl-2.0-or-later": [
        "gnu library general public license as published by the free software foundation either version 2 of the license or",
    ],
    "lgpl-2.1": ["this license the lesser general public license applies to some specially designated software packages"],
    "lgpl-2.1-or-later": [
        "gnu lesser general public license as published by the free software foundation either version 2 1 of the license or",
    ],
    "lgpl-3.0": ["license incorporates the terms and conditions of version 3 of the gnu general public license"],
    "lgpl-3.0-or-later": [
        "gnu lesser general public license as published by the free software foundation either version 3 of the license or",
    ],
    "agpl-3.0": [
        "must prominently offer all users interacting with it remotely through a computer network",
        "freedom to share and change the works by contrast our general public licenses are intended",
    ],
    "agpl-3.0-or-later": [
        "gnu affero general public license as published by the free software foundation either version 3 of the license or",
    ],
    "gfdl": ["the purpose of this license is to make a manual textbook or other functional and useful document free"],
    "gfdl-1.1": ["modify this document under the terms of the gnu free documentation license version 1 1"],
    "gfdl-1.2": ["modify this document under the terms of the gnu free documentation license version 1 2"],
    "gfdl-1.3": ["modify this document under the terms of the gnu free documentation license version 1 3"],
    "mpl-1.0": ["the contents of this file are subject to the mozilla public license version 1 0"],
    "mpl-1.1": ["the contents of this file are subject to the mozilla public license version 1 1"],
    "mpl-2.0": [
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "source code form to which the initial contributor has attached the notice in exhibit a",
    ],
    "epl": ["the accompanying program is provided under the terms of this eclipse public license"],
    "epl-1.0": ["made available under the terms of the eclipse public license v1 0"],
    "epl-2.0": ["made available under the terms of the eclipse public license 2 0"],
    "cpl": ["the accompanying program is provided under the terms of this common public license"],
    "cddl": ["the contents of this file are subject to the terms of the common development and distribution license"],
    "eupl": ["this european union public licence the eupl applies to the work"],
    "osl": ["this open software license the license applies to any original work of authorship"],
    "afl": ["this academic free license the license applies to any original work of authorship"],
    "zlib": [
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    ],
    "libpng": ["the png reference library is supplied as is"],
    "boost-1.0": ["obtaining a copy of the software and accompanying documentation covered by this license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "wtfpl": ["copies of this license document and changing it is allowed as long as the name is changed"],
    "beerware": ["as long as you retain this notice you can do whatever you want with this stuff"],
    "blessing": ["the author disclaims copyright to this source code in place of a legal notice here is a blessing"],
    "public-domain": [
        "has been placed in the public domain",
        "is hereby placed in the public domain",
        "is hereby released into the public domain",
    ],
    "cc0-1.0": [
        "has dedicated the work to the public domain by waiving all of his or her rights",
        "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders",
    ],
    "cc-by-4.0": ["conditions of this creative commons attribution 4 0 international public license"],
    "cc-by-sa-4.0": ["conditions of this creative commons attribution sharealike 4 0 international public license"],
    "cc-by-nc-4.0": ["conditions of this creative commons attribution noncommercial 4 0 international public license"],
    "cc-by-nd-4.0": ["conditions of this creative commons attribution noderivatives 4 0 international public license"],
    "cc-by-nc-sa-4.0": ["conditions of this creative commons attribution noncommercial sharealike 4 0 international public license"],
    "cc-by-nc-nd-4.0": ["conditions of this creative commons attribution noncommercial noderivatives 4 0 international public license"],
    "ofl-1.1": [
        "obtaining a copy of the font software to use study copy merge embed modify redistribute and sell",
        "nor any of its individual components in original or modified versions may be sold by itself",
    ],
    "artistic-1.0": ["such that the copyright holder maintains some semblance of artistic control over the development of the package"],
    "artistic-2.0": ["establishes the terms under which a given free software package may be copied modified distributed"],
    "perl": ["under the same terms as perl itself", "under the same terms as the perl 5 programming language"],
    "ruby": ["you may make and give away verbatim copies of the source form of the software without restriction"],
    "upl-1.0": ["obtaining a copy of this software associated documentation and or data"],
    "psf-2.0": ["psf hereby grants licensee a nonexclusive royalty free world wide license"],
    "php": ["this product includes php software freely available from"],
    "vim": ["there are no restrictions on distributing unmodified copies of vim"],
    "w3c": ["with or without modification for any purpose and without fee or royalty is hereby granted"],
    "unicode": ["obtaining a copy of the unicode data files and any associated documentation"],
    "ms-pl": ["conditions and limitations a no trademark license"],
    "ms-rl": ["conditions and limitations a reciprocal grants"],
    "lppl": ["distributed and or modified under the conditions of the latex project public license"],
    "cecill": ["this software is governed by the cecill license under french law"],
    "ijg": ["this software is based in part on the work of the independent jpeg group"],
    "sspl-1.0": ["available to third parties as a service you must make the service source code available"],
    "busl-1.1": ["create derivative works redistribute and make non production use of the licensed work"],
    "elastic-2.0": ["you may not provide the software to third parties as a hosted or managed service"],
    "commons-clause": ["the license does not grant to you the right to sell the software"],
    "odbl-1.0": ["is made available under the open database license"],
    "odc-by-1.0": ["is made available under the open data commons attribution license"],
    "openrail": ["you agree not to use the model or derivatives of the model"],
    "proprietary": ["unauthorized copying of this file via any medium is strictly prohibited"],
}
GAP = r" (?:\S{1,20} ){0,6}?"

# A single short word names a licence only within a tag or a grant.
_GRANT = "(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?"
_TAG = "spdx license identifier "
SCORES = {4: 1.0, 3: 0.95, 2: 0.9, 1: 0.6}


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds ``label`` in " word word "; ``keywords`` are phrases of which one must be there."""

    label: str
    priority: int
    pattern: re.Pattern
    keywords: tuple[str, ...]


def rules() -> list[Rule]:
    """All rules, the highest priority first; one per wording, and one per name, version and form."""
    found = []
    for label, wordings in WORDINGS.items():
        for wording in wordings:
            parts = wording.split(" * ")
            found.append(Rule(label, 3, re.compile(f"(?<= ){GAP.join(parts)}(?= )"), (max(parts, key=len),)))
    for label, (names, versions) in LICENSES.items():
        full = [name for name in names if " " in name] or names
        for version in ["", *versions]:
            number = re.sub(" 0$", "(?: 0)?", version)
            suffix = f"(?: license)?,?(?: version| v)? v?{number}" if version else ""
            named = f"{label}-{version.replace(' ', '.')}" if version else label
            for priority, lead, known in ((4, _TAG, names), (2, _GRANT, names), (1, "", full)):
                pattern = re.compile(f"(?<= ){lead}(?:{'|'.join(known)}){suffix}(?= )")
                found.append(Rule(named, priority, pattern, tuple(known)))
    return sorted(found, key=lambda rule: -rule.priority)
